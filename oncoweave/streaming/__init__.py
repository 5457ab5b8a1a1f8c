"""Streaming jobs that incrementally update stored tables as new files land in the study tables."""
