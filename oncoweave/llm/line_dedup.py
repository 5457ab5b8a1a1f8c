"""Deduplicate lines that appear in many documents, such as footers and cookie notices.

Duplicates are detected by 128-bit hash and recorded in a small bitmap per document, which can be
stored, inspected and applied later. The implementation uses only DataFrame operations.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoweave.llm.corpus import apply_revisions, sanitized_text
from oncoweave.workspace import materialize, materialize_with_count, task_count

ASCII_WHITESPACE = " \t\n\v\f\r"
WORD_BITS = 64
# A line is a hot key if it would fill HOT_SHARE of a task and occurs at least HOT_ROWS times.
HOT_SHARE, HOT_ROWS = 0.25, 200
# Expected number of sampled occurrences of a line right at the hot key threshold.
HOT_LINE_SAMPLE_COUNT = 50
HASH_COLUMNS = ["hash_high", "hash_low"]
DOCUMENT_KEYS = ["doc_id", "text_hash"]


@dataclass(frozen=True)
class LineDedupRule:
    """Criteria for dropping duplicate lines.

    The deduplication key is the line with ASCII whitespace trimmed and A-Z lowercased. A key of at
    least ``min_chars`` code points that occurs in at least ``min_documents`` documents is kept only
    in its owner, the document with the largest ID (or the smallest if ``keep_largest_id`` is
    false). All occurrences within that document are kept.
    """

    min_chars: int = 40
    min_documents: int = 5
    keep_largest_id: bool = True


def build_keep_bitmaps(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with lines to drop.

    Line ``n`` is kept if bit ``n % 64`` of ``keep[n // 64]`` is set. Words with all bits set are
    omitted from the map. Rows with the same ID count as one document, and ``text_hash``
    distinguishes their texts. Rows with a null ID are ignored.

    Hashes are range-partitioned and sorted by document and position so that each line's owner comes
    first. Hot lines would skew the partitions, so their owners are computed by aggregation instead.
    """
    lines, total_lines = materialize_with_count(_line_occurrences(docs, rule))
    hot_lines = F.broadcast(_find_hot_lines(lines, total_lines, rule))
    doc_order = F.desc("doc_id") if rule.keep_largest_id else F.asc("doc_id")
    line_window = Window.partitionBy(*HASH_COLUMNS)
    non_hot_duplicates = (
        lines.join(hot_lines, HASH_COLUMNS, "left_anti")
        .repartitionByRange(*HASH_COLUMNS)
        .sortWithinPartitions(*HASH_COLUMNS, doc_order, "position")
        .withColumn("nth", F.dense_rank().over(line_window.orderBy(doc_order)))
        .withColumn("documents", F.max("nth").over(line_window))
        .filter("nth > 1")
    )
    duplicates = non_hot_duplicates.unionByName(
        lines.join(hot_lines, HASH_COLUMNS).filter("doc_id <> owner"),
        allowMissingColumns=True,
    )
    return (
        duplicates.filter(F.col("documents") >= rule.min_documents)
        .groupBy(*DOCUMENT_KEYS, F.expr(f"int(position DIV {WORD_BITS}) AS word"))
        .agg(F.expr(f"~bit_or(shiftleft(1L, position % {WORD_BITS})) AS bits"))
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.expr(
                "map_from_entries(sort_array(collect_list(struct(word, bits)))) AS keep"
            )
        )
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``n_lines``, ``n_dropped`` and ``kept_text``.

    Null or empty text counts as one empty line. ``kept_text`` is empty if all lines are dropped.
    """
    keyed_df = docs.select(F.struct("*").alias("doc"), "doc_id", _text_hash())
    joined_df = keyed_df.join(bitmaps, DOCUMENT_KEYS, "left").selectExpr(
        "doc", "keep", r"split(coalesce(doc.text, ''), '\n') AS lines"
    )
    bitmap_words_sql = f"transform(sequence(0, int(size(lines) DIV {WORD_BITS})), n -> coalesce(keep[n], -1L))"
    kept_lines_sql = f"""flatten(transform({bitmap_words_sql}, (bits, word) -> filter(
        slice(lines, word * {WORD_BITS} + 1, {WORD_BITS}), (line, n) -> getbit(bits, n) = 1)))"""
    dropped_count_sql = (
        "aggregate(map_values(keep), 0L, (n, bits) -> n + bit_count(~bits))"
    )
    return joined_df.selectExpr(
        "doc",
        "bigint(size(lines)) AS n_lines",
        f"coalesce({dropped_count_sql}, 0) AS n_dropped",
        rf"IF(keep IS NULL, coalesce(doc.text, ''), array_join({kept_lines_sql}, '\n')) AS kept_text",
    )


def drop_duplicate_lines(
    docs: DataFrame, rule: LineDedupRule = LineDedupRule()
) -> DataFrame:
    """Remove duplicate lines from ``docs``, keeping all rows and columns. Null text stays null."""
    deduped_df = apply_bitmaps(docs, build_keep_bitmaps(docs, rule))
    return apply_revisions(
        deduped_df.selectExpr("doc", "IF(n_dropped > 0, kept_text, NULL) revised")
    )


def _text_hash() -> Column:
    return F.xxhash64(sanitized_text()).alias("text_hash")


def _line_occurrences(docs: DataFrame, rule: LineDedupRule) -> DataFrame:
    texts = (
        docs.filter("doc_id IS NOT NULL")
        .select("doc_id", _text_hash(), "text")
        .fillna("")
    )
    lines = texts.select(
        *DOCUMENT_KEYS, F.posexplode(F.split("text", "\n")).alias("position", "raw")
    )
    line = F.btrim("raw", F.lit(ASCII_WHITESPACE))
    # lower() is much faster than translate(), but is only equivalent for ASCII input.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    )
    keyed_df = lines.filter(F.length(line) >= rule.min_chars).withColumn("key", key)
    hash_exprs = (F.xxhash64(F.lit(name), "key").alias(name) for name in HASH_COLUMNS)
    return keyed_df.select(*hash_exprs, *DOCUMENT_KEYS, "position")


def _find_hot_lines(
    lines: DataFrame, total_lines: int, rule: LineDedupRule
) -> DataFrame:
    """Return the exact ``owner`` and ``documents`` count for hot lines, up to eight per task.

    Hot lines are detected by sampling, which affects how a line is processed but never the result.
    """
    num_tasks = task_count(lines.sparkSession)
    hot_threshold = max(HOT_ROWS, HOT_SHARE * total_lines / num_tasks)
    sample_counts = (
        lines.sample(HOT_LINE_SAMPLE_COUNT / hot_threshold, seed=0)
        .groupBy(*HASH_COLUMNS)
        .count()
    )
    candidates = sample_counts.filter(F.col("count") >= HOT_LINE_SAMPLE_COUNT / 2)
    hot_keys = (
        candidates.orderBy(F.desc("count"))
        .limit(int(2 * num_tasks / HOT_SHARE))
        .select(*HASH_COLUMNS)
    )
    owner = F.max("doc_id") if rule.keep_largest_id else F.min("doc_id")
    return materialize(
        lines.join(F.broadcast(hot_keys), HASH_COLUMNS, "left_semi")
        .groupBy(*HASH_COLUMNS)
        .agg(owner.alias("owner"), F.count_distinct("doc_id").alias("documents"))
    )
