"""Parsers for participant ids and dates, which the study tables store as free text.

Timestamps are timezone-naive. Results do not depend on the session time zone or on ANSI mode.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoweave.functions.names import column
from oncoweave.functions.text import is_blank

PARTICIPANT_PATTERN = r"\A *[0-9]{1,18} *\z"
# yyyy-MM-dd or yyyy/MM/dd in the years 1900 to 2199, optionally with a time after a space or T.
DATE_PATTERN = r"\A *(?:19|20|21)\d\d(?:-\d\d-|/\d\d/)\d\d(?:[ T]\d\d:\d\d:\d\d)? *\z"

MISSING = "missing"
MALFORMED = "malformed"


def participant_number(text: Column | str, strict: bool = False) -> Column:
    """Parse a participant id as a long, ignoring surrounding spaces and leading zeros.

    Invalid ids return null, or fail the query if ``strict`` is set.
    """
    text = column(text)
    parsed_id = F.when(text.rlike(PARTICIPANT_PATTERN), text.try_cast("long"))
    return (
        F.coalesce(parsed_id, _raise_invalid_key("participant id", text))
        if strict
        else parsed_id
    )


def id_range_pushdown_filter(text: Column | str, low: int, high: int) -> Column:
    """Build a Parquet pushdown predicate on raw ids that matches a superset of ``[low, high)``.

    Ids with leading spaces or zeros sort before ``1``. For the rest, lexicographic order matches
    numeric order when the digit counts are equal, and trailing spaces sort before ``!``.
    """
    text = column(text)
    min_id = str(max(low, 0))
    max_id = str(max(high - 1, 0))
    at_least_min = text >= min_id
    at_most_max = text < f"{max_id}!"
    if len(min_id) == len(max_id):
        return (text < "1") | (at_least_min & at_most_max)
    return (
        at_least_min | at_most_max
        if len(max_id) == len(min_id) + 1
        else text.isNotNull()
    )


def parse_date(
    text: Column | str, extra_formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse a date string as a timestamp, preserving the time of day.

    ``extra_formats`` are Spark datetime patterns to try after the study's own formats. Unparseable
    text returns null, or fails the query if ``strict`` is set. Blank text always returns null.
    """
    text = column(text)
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    candidates = [
        F.when(text.rlike(DATE_PATTERN), normalized.try_cast("timestamp_ntz"))
    ]
    candidates += [_parse_timestamp(text, pattern) for pattern in extra_formats]
    if strict:
        candidates.append(F.when(~is_blank(text), _raise_invalid_key("date", text)))
    return F.coalesce(*candidates)


def classify_key_error(text: Column | str, parsed: Column | str) -> Column:
    """Classify a parse failure as ``missing`` or ``malformed``; null if parsing succeeded."""
    return F.when(
        column(parsed).isNull(), F.when(is_blank(text), MISSING).otherwise(MALFORMED)
    )


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar days from ``start`` to ``end``, ignoring the time of day."""
    return F.datediff(column(end), column(start))


def _parse_timestamp(text: Column, pattern: str) -> Column:
    # Parse as UTC so that DST gaps in the session time zone cannot shift the value.
    utc_timestamp = F.try_to_timestamp(
        F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )
    epoch = F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    return F.timestamp_add("microsecond", F.unix_micros(utc_timestamp), epoch)


def _raise_invalid_key(key_type: str, text: Column) -> Column:
    return F.raise_error(F.format_string(f"Not a valid {key_type}: '%s'", text))
