"""Options for Spark's ``load`` and ``save``, keyed by file extension."""

from __future__ import annotations

from typing import Any

# Standard CSV handling. Spark's defaults would trim whitespace, escape quotes with a backslash,
# write empty strings as "" and split records on quoted newlines.
_DELIMITED_OPTIONS = {
    "format": "csv",
    "header": True,
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "multiLine": True,
    "enforceSchema": False,
}
DELIMITED_FORMATS = {
    "csv": {**_DELIMITED_OPTIONS, "sep": ","},
    "tsv": {**_DELIMITED_OPTIONS, "sep": "\t"},
}
FILE_FORMATS = {
    "parquet": {"format": "parquet"},
    "orc": {"format": "orc"},
    **DELIMITED_FORMATS,
}


def get_delimited_options(name: str) -> dict[str, Any]:
    """Return the read/write options for CSV or TSV. The format name is case-insensitive."""
    if name.lower() not in DELIMITED_FORMATS:
        raise ValueError(
            f"Unknown format {name!r}; use one of: {', '.join(DELIMITED_FORMATS)}"
        )
    return dict(DELIMITED_FORMATS[name.lower()])
