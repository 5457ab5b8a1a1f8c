"""Detect the licenses declared in a document using sentence matching.

Each normalized sentence is mapped to the IDs of known license sentences, and ordered rules are
matched against the ID sequence (German, Manabe and Inoue, "A Sentence-Matching Method for Automatic
License Identification of Source Code Files", 2010). The implementation uses only row-wise column
expressions, with no shuffle and no Python on the executors.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.llm.corpus import let, sanitized_text
from oncoweave.llm.license_rules import (
    CATEGORIES,
    LICENSE_KEYWORDS,
    GRANTED,
    GRANTED_NAME_PATTERN,
    NOTICE_PATTERNS,
    PHRASE_PATTERNS,
    RESERVED,
    RULES,
    LicenseRule,
)

UNKNOWN = "?"
# Maximum number of other sentences allowed between consecutive sentences of a rule.
MAX_GAP = 2
# Split on terminal punctuation or blank lines, but not on line wraps or the period in "v. 2.0".
SENTENCE_END_PATTERN = r"(?<!\b[vV])[.!?]\s|\n[ \t\r#*/;-]*\n"
# Matches a license field in package metadata or a file header, such as "License: MIT".
LICENSE_FIELD_PATTERN = r"""(?im)^[^\w\n]{0,16}licen[cs]e["']? *[:=]"""
KEYWORD_PATTERN = f"(?i){'|'.join(LICENSE_KEYWORDS)}"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Add ``sentence_ids``, ``licenses`` and ``license_category``, overwriting existing columns.

    ``sentence_ids`` lists the known sentences in the full text in order, and ``licenses`` is sorted.
    The category is that of the most restrictive license. It is ``unknown`` if known sentences match
    no rule, and ``none`` if there are no known sentences, as with null or empty text. All rows are
    preserved, including duplicates. "All rights reserved" immediately before a license is treated
    as part of that license. Every license in a list is reported, even if they are alternatives.
    """
    sentences = F.filter(
        F.split(sanitized_text(), SENTENCE_END_PATTERN),
        lambda part: part.rlike(r"\p{L}"),
    )
    sentence_ids = F.flatten(F.transform(sentences, _match_sentence_ids))
    id_sequence = F.when(
        sanitized_text().rlike(KEYWORD_PATTERN), sentence_ids
    ).otherwise(_empty_string_array())
    known_ids = F.array_remove("sentence_ids", UNKNOWN)
    licenses = F.when(F.size(known_ids) > 0, _apply_rules(F.col("sentence_ids"), rules))
    return (
        docs.withColumn("sentence_ids", id_sequence)
        .withColumn("licenses", licenses.otherwise(_empty_string_array()))
        .withColumn("sentence_ids", known_ids)
        .withColumn("license_category", _license_category(rules))
    )


def normalize(sentence: Column) -> Column:
    """Normalize a sentence to lowercase alphanumeric words, each preceded by a single space.

    Spelling is converted to American, license fields are rewritten as grant phrases, and the plus
    in ``GPLv3+`` becomes "or later". Each granted license name is then prefixed with ``GRANTED``.
    """
    expanded = F.regexp_replace(sentence, LICENSE_FIELD_PATTERN, " licensed under ")
    expanded = F.concat(
        F.lit(" "), F.regexp_replace(expanded, r"(?<=\d)\+", " or later ")
    )
    normalized = F.lower(F.regexp_replace(expanded, "[^A-Za-z0-9]+", " "))
    normalized = F.regexp_replace(
        F.regexp_replace(normalized, "licenc", "licens"), "authoris", "authoriz"
    )
    return F.regexp_replace(normalized, GRANTED_NAME_PATTERN, f"$1 {GRANTED} $2")


def _find_match_positions(normalized: Column, patterns: Mapping[str, str]) -> Column:
    """Return the position (``at``) and ``id`` of each pattern found in ``normalized``."""
    positions = (
        F.struct(
            F.regexp_instr(normalized, F.lit(rf" {pattern}\b")), F.lit(sentence_id)
        )
        for sentence_id, pattern in patterns.items()
    )
    position_array = F.array(*positions).cast("array<struct<at: int, id: string>>")
    return F.filter(position_array, lambda position: position["at"] > 0)


def _match_sentence_ids(sentence: Column) -> Column:
    """Return the IDs a sentence matches, ordered by position, or ``[UNKNOWN]`` if none match."""

    def match_patterns(normalized: Column) -> Column:
        notices = F.when(
            normalized.contains(GRANTED),
            _find_match_positions(normalized, NOTICE_PATTERNS),
        ).otherwise(F.array())
        return F.sort_array(
            F.concat(notices, _find_match_positions(normalized, PHRASE_PATTERNS))
        )["id"]

    matched_ids = F.when(
        sentence.rlike(KEYWORD_PATTERN), let(normalize(sentence), match_patterns)
    )
    return let(
        matched_ids,
        lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.array(F.lit(UNKNOWN))),
    )


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = F.regexp_replace(acc["rest"], rule["pattern"], rule["leftover"])
        licenses = F.array_append(acc["found"], rule["license"])
        updated = F.struct(remaining.alias("rest"), licenses.alias("found"))
        return F.when(F.rlike(acc["rest"], rule["pattern"]), updated).otherwise(acc)

    joined_ids = F.concat(F.lit(" "), F.array_join(sentence_ids, " "))
    initial = F.struct(joined_ids.alias("rest"), _empty_string_array().alias("found"))
    schema = "array<struct<license: string, first: string, pattern: string, leftover: string>>"
    compiled_rules = F.from_json(
        F.lit(json.dumps([_compile_rule(rule) for rule in rules])), schema
    )
    candidate_rules = F.filter(
        compiled_rules, lambda rule: F.array_contains(sentence_ids, rule["first"])
    )
    return F.sort_array(
        F.array_distinct(F.aggregate(candidate_rules, initial, apply_rule)["found"])
    )


def _compile_rule(rule: LicenseRule) -> dict[str, str]:
    """Compile a rule to a regex over space-separated IDs and a replacement that keeps the gaps."""
    gap = rf"((?: \S+){{0,{MAX_GAP}}}?)"
    sequence_pattern = gap.join(
        rf" {re.escape(sentence_id)}(?!\S)" for sentence_id in rule.sentences
    )
    replacement = "".join(
        f" {UNKNOWN}${group}" for group in range(1, len(rule.sentences))
    )
    return {
        "license": rule.license,
        "first": rule.sentences[0],
        "pattern": f"(?: {RESERVED})?{sequence_pattern}",
        "leftover": f"{replacement} {UNKNOWN}",
    }


def _license_category(rules: Sequence[LicenseRule]) -> Column:
    category = F.when(F.size("sentence_ids") > 0, "unknown").otherwise("none")
    for name in CATEGORIES:
        license_ids = F.lit([rule.license for rule in rules if rule.category == name])
        category = F.when(F.arrays_overlap("licenses", license_ids), name).otherwise(
            category
        )
    return category


def _empty_string_array() -> Column:
    return F.array().cast("array<string>")
