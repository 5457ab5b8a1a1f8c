"""Convert chat and instruction records with mixed layouts into training text with a loss mask.

A record's schema *fingerprint*, the hash of its nested field paths, selects the layout used to
extract its turns. A template then wraps each turn in delimiters, escaping any delimiters in the
content to prevent turn injection. Both steps are row-wise and require no shuffle.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import product
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_hexdigest

from oncoweave.llm.batches import map_column
from oncoweave.llm.chat_layouts import LAYOUTS, Layout, field_paths

TURN_LIST_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
TURNS_PER_PART = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters for formatting a turn as ``begin + role + body + text + end``.

    Roles and texts are escaped by doubling backslashes and replacing the delimiters with
    ``\\0``, ``\\1`` and ``\\2``.
    """

    begin: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        suffixes = [
            marker[offset:] for marker in markers for offset in range(1, len(marker))
        ]
        pairs = [
            (a, b) for (i, a), (j, b) in product(enumerate(markers), repeat=2) if i != j
        ]
        if any(
            a.startswith(b) or b.startswith(a)
            for a, b in [*pairs, *product(suffixes, markers)]
        ):
            raise ValueError("Markers must not overlap each other or themselves")
        if any("\\" in marker or marker[0].isdigit() for marker in markers):
            raise ValueError("Markers must not hold a backslash or start with a digit")

    def escape(self, text: Column) -> Column:
        text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
        for code, marker in enumerate(astuple(self)):
            text = F.replace(text, F.lit(marker), F.lit(f"\\{code}"))
        return text

    def unescape(self, text: str) -> str:
        replacements = {"\\": "\\", "0": self.begin, "1": self.body, "2": self.end}
        return re.sub(r"\\([\\012])", lambda match: replacements[match[1]], text)

    def parse(self, formatted: str) -> list[tuple[str, str]]:
        """Parse a formatted conversation into ``(role, text)`` pairs."""
        turns = re.findall(
            "(.*?)".join(map(re.escape, astuple(self))), formatted, re.DOTALL
        )
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]


def parse_chat_records(
    records: DataFrame,
    layouts: Sequence[Layout] = LAYOUTS,
    keep_cols: Sequence[str] = ("conv_id",),
) -> DataFrame:
    """Parse each JSON ``record`` into ``fingerprint``, ``layout`` and ``turns`` columns.

    ``keep_cols`` are passed through, and all rows are preserved, including duplicates. ``layout``
    and ``turns`` are null for records that match no layout; count those by fingerprint to find
    missing layouts. They are also null for records that are null, invalid JSON or nested hundreds
    of levels deep. Null or missing roles and texts become empty strings, and unmapped fields are
    ignored.
    """

    def parse_batch(batch: pa.Array) -> list[pa.Array]:
        layout_cache: dict[str, Layout | None] = {}
        fingerprints, layout_names, turns = [], [], []
        for record, paths in map(_parse_record, batch.to_pylist()):
            fingerprint = xxh3_64_hexdigest(json.dumps(sorted(paths)).encode())
            if fingerprint not in layout_cache:
                matches = (
                    layout for layout in layouts if paths.issuperset(layout.required)
                )
                layout_cache[fingerprint] = next(matches, None)
            layout = layout_cache[fingerprint]
            fingerprints.append(fingerprint)
            layout_names.append(layout and layout.name)
            turns.append(layout and layout.read(record))
        return [
            pa.array(fingerprints),
            pa.array(layout_names, pa.string()),
            pa.array(turns, TURN_LIST_TYPE),
        ]

    output_schema = "fingerprint string, layout string, turns array<struct<role: string, text: string>>"
    return map_column(
        records, F.make_valid_utf8("record"), parse_batch, output_schema, keep_cols
    )


def format_turns(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Render ``turns`` into ``formatted`` and ``loss_spans`` columns, overwriting existing ones.

    Each span covers only the escaped text of a turn whose role is in ``trained_roles``. Its
    ``start`` and exclusive ``end`` are code point offsets. An empty ``turns`` array produces an
    empty string, and null produces null.
    """

    def escape_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.begin), template.escape(turn["role"]), F.lit(template.body)
        )
        text = template.escape(turn["text"])
        is_trained = turn["role"].isin(*trained_roles)
        return F.struct(
            header.alias("head"), text.alias("text"), is_trained.alias("trained")
        )

    def accumulate_spans(acc: Column, turn: Column) -> Column:
        start = acc["length"] + F.length(turn["head"])
        end = start + F.length(turn["text"])
        appended = F.array_append(
            acc["spans"], F.struct(start.alias("start"), end.alias("end"))
        )
        spans = F.when(turn["trained"], appended).otherwise(acc["spans"])
        return F.struct((end + len(template.end)).alias("length"), spans.alias("spans"))

    turns = F.transform("turns", escape_turn)
    end = F.lit(template.end)
    texts = F.transform(turns, lambda turn: F.concat(turn["head"], turn["text"], end))
    empty_spans = F.array().cast("array<struct<start: long, end: long>>").alias("spans")
    spans = F.aggregate(
        turns, F.struct(F.expr("0L AS length"), empty_spans), accumulate_spans
    )["spans"]
    return conversations.withColumns(
        {"formatted": F.array_join(texts, ""), "loss_spans": spans}
    )


def collect_turns(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Aggregate a table with one row per turn into ``conv_id``, ``part`` and ``turns``.

    Conversations are split into parts of at most ``turns_per_part`` turns to bound row size;
    formatted parts can be concatenated in ``part`` order. Rows with the same ``turn`` are all kept,
    ordered by role and text. Rows with a null ``turn`` sort last, and rows with a null ``conv_id``
    form a single conversation. Null roles and texts become empty strings.
    """
    row_number = F.row_number().over(
        Window.partitionBy("conv_id", "span").orderBy("turn", "said")
    )
    return (
        _with_turn_span(turns_df, turns_per_part)
        .withColumn("place", row_number)
        .groupBy(
            "conv_id", "span", F.expr(f"(place - 1) DIV {turns_per_part} AS overflow")
        )
        .agg(F.expr("sort_array(collect_list(struct(place, said))).said AS turns"))
        .selectExpr("conv_id", "struct(span, overflow) AS part", "turns")
    )


def find_long_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return the ``conv_id`` of each conversation that :func:`collect_turns` splits into parts.

    Only these need another shuffle to be reassembled. The lookup does not read the text column.
    """
    is_multipart = F.expr(
        f"min(span) < max(span) OR count(1) > {turns_per_part} AS several"
    )
    flagged_df = (
        _with_turn_span(turns_df, turns_per_part).groupBy("conv_id").agg(is_multipart)
    )
    return flagged_df.filter("several").select("conv_id")


def _with_turn_span(turns_df: DataFrame, turns_per_part: int) -> DataFrame:
    max_long = (1 << 63) - 1
    normalized_df = turns_df.selectExpr(
        "conv_id",
        f"coalesce(turn, {max_long}) AS turn",
        "struct(coalesce(role, '') AS role, coalesce(text, '') AS text) AS said",
    )
    return normalized_df.withColumn("span", F.expr(f"turn DIV {turns_per_part}"))


def _parse_record(text: str | None) -> tuple[Any, set[str]]:
    try:
        record = json.loads(text or "null")
        return record, field_paths(record)
    except (ValueError, RecursionError):
        return None, set()
