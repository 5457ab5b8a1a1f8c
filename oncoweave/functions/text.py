"""String expressions that do not depend on locale or Unicode case mappings."""

from __future__ import annotations

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from oncoweave.functions.names import column


def text_array(values: Sequence[str | None]) -> Column:
    """Build a constant string array, sent to Spark as one literal instead of one per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def position_in(values: Sequence[str], text: Column | str) -> Column:
    """Return the 1-based index of ``text`` in ``values``, or 0 if it is not found."""
    return F.array_position(text_array(values), column(text)).cast("int")


def is_blank(text: Column | str) -> Column:
    """Return whether ``text`` is null, empty or contains only spaces."""
    text = column(text)
    return text.isNull() | (F.trim(text) == "")


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters and leave all other characters unchanged."""
    return F.translate(column(text), ascii_lowercase, ascii_uppercase)


def parse_whole_number(text: Column | str) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a long. Any other input returns null."""
    text = column(text)
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("long"))


def parse_lookup_code(text: Column | str) -> Column:
    """Parse a lookup code in canonical decimal form: ``7`` is valid, ``07`` returns null."""
    text = column(text)
    code = text.try_cast("long")
    return F.when(code.cast("string") == text, code)


def closest_term(text: Column | str, terms: Sequence[str], max_edits: int) -> Column:
    """Return the closest term by Levenshtein distance, ignoring surrounding spaces and ASCII case.

    Ties go to the earlier term. Returns null if no term is within ``max_edits``.
    """
    normalized = ascii_upper(F.trim(column(text)))
    candidates = F.transform(
        text_array(terms),
        lambda term, index: F.struct(
            F.levenshtein(normalized, ascii_upper(term)).alias("edits"),
            index.alias("place"),
            term.alias("term"),
        ),
    )
    return F.array_min(F.filter(candidates, lambda x: x["edits"] <= max_edits))["term"]


def safe_folder_name(text: Column | str) -> Column:
    """Convert any string to a unique, filesystem-safe directory name.

    Safe names are unchanged. Others are sanitized, because file systems differ in what they
    accept, and suffixed with a hash of the full string to avoid collisions.
    """
    text = column(text).cast("string")
    prefix = F.substring(F.regexp_replace(text, r"[^\w-]", "_"), 1, 60)
    return F.when(text.rlike(r"\A[\w-]{1,100}\z"), text).otherwise(
        F.concat_ws(".", prefix, F.md5(text))
    )
