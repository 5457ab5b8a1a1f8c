"""Exceptions that callers may want to handle separately from invalid arguments."""


class DataQualityError(RuntimeError):
    """Raised when the input violates a data quality rule the job is configured to enforce."""
