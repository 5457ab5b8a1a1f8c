"""Pack documents into fixed-capacity training sequences using batched best-fit bin packing.

Packing runs in supersteps. Each one opens only as many sequences as are provably needed,
range-sorts the pending chunks together with the gaps (free space) by descending size, and assigns
each chunk the tightest gap not taken by an earlier chunk. Gap sizes are then updated for the next
superstep. The largest pending size decreases in every superstep, by half or more on real corpora.

Only per-size counts are collected to the driver, at most twice the capacity in rows. The same bound
applies to every group of rows, no matter how many chunks have the same length.
"""

from __future__ import annotations

import logging
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncoweave.llm.batches import map_batches, lengths_to_offsets, concat_ranges
from oncoweave.llm.bpe import Tokenizer
from oncoweave.llm.corpus import number_array, sanitized_text
from oncoweave.llm.ordering import add_row_index
from oncoweave.operators.joins import join_on, semi_join
from oncoweave.workspace import materialize

log = logging.getLogger(__name__)

CAPACITY = 2048
ID_TYPE = np.dtype("<u4")


def chunk_documents(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY, eos_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_id``, and split it only if it exceeds ``capacity``.

    The result has ``doc_id``, ``piece`` (zero-based chunk index), ``start``, ``length`` and ``ids``
    as little-endian uint32 values. A null or empty text yields one chunk containing only
    ``eos_id``. Duplicate rows and rows with a null id are chunked like any other.
    """
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def chunk_batch(doc_ids: pa.Array, texts: pa.Array) -> list[pa.Array]:
        encoded = broadcast_tokenizer.value.encode(texts)
        token_counts = encoded.value_lengths().to_numpy().astype(np.int64)
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(token_counts), eos_id
        ).astype(ID_TYPE)
        chunk_counts = token_counts // capacity + 1
        row_idx = np.repeat(np.arange(len(texts)), chunk_counts)
        chunk_idx = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
        lengths = np.minimum(capacity, token_counts[row_idx] + 1 - chunk_idx * capacity)
        byte_offsets = (lengths_to_offsets(lengths) * ID_TYPE.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        content = pa.Array.from_buffers(pa.binary(), len(row_idx), buffers)
        return [
            doc_ids.take(row_idx),
            chunk_idx.astype(np.int32),
            chunk_idx * capacity,
            lengths,
            content,
        ]

    texts = docs.select(F.col("doc_id").cast("long"), sanitized_text())
    return map_batches(
        texts,
        chunk_batch,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in it, replacing columns of those names.

    ``chunks`` has ``doc_id``, ``piece``, ``length`` and any other columns, which are shuffled once.
    Sequences are numbered from 0 and filled contiguously from offset 0. Every row is assigned once,
    including duplicates; ties in length are broken by ``doc_id`` and ``piece``. Empty input yields
    no sequences. Raises ``ValueError`` if a length is null or outside 1 to ``capacity``.
    """
    spark = chunks.sparkSession
    unassigned = chunks.drop("sequence_id", "offset")
    rows = materialize(
        unassigned.selectExpr("struct(*) row", "monotonically_increasing_id() tag")
    )
    sizes = rows.selectExpr(
        "bigint(row.length) AS size", "row.doc_id", "row.piece", "tag"
    )
    ranked = add_row_index(sizes, [F.desc("size"), "doc_id", "piece"], "id")
    items = ranked.selectExpr("true AS is_piece", "id", "size")

    # All sequences start empty, so the best fit for the n-th largest chunk is the n-th sequence.
    num_sequences = _min_new_sequences(*_count_sizes(items, capacity))
    initial_chunks = items.filter(f"id < {num_sequences}")
    assignments = [initial_chunks.selectExpr("id", "id AS sequence_id")]
    items = items.filter(f"id >= {num_sequences}").union(
        initial_chunks.selectExpr("false", "id", f"{capacity} - size")
    )
    while True:
        pending_counts, gap_counts = _count_sizes(items, capacity)
        if not pending_counts.any():
            break
        num_new = _min_new_sequences(pending_counts, gap_counts)
        new_gaps = spark.range(num_sequences, num_sequences + num_new).selectExpr(
            "false", "id", f"{capacity}L"
        )
        gap_counts[capacity] += num_new
        num_sequences += num_new
        log.info(
            "%d pieces wait for room in %d sequences",
            pending_counts.sum(),
            num_sequences,
        )
        matched = materialize(
            _superstep(items.union(new_gaps), pending_counts, gap_counts)
        )
        assignments.append(
            matched.filter("sequence_id IS NOT NULL").select("id", "sequence_id")
        )
        items = matched.filter("sequence_id IS NULL").drop("sequence_id")

    cumulative_size = F.sum("size").over(
        Window.partitionBy("sequence_id").orderBy("id")
    )
    placements = ranked.join(reduce(DataFrame.union, assignments), "id").select(
        "tag", "sequence_id", (cumulative_size - F.col("size")).alias("offset")
    )
    return rows.join(placements, "tag").select("row.*", "sequence_id", "offset")


def plan_sequences(
    docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Chunk and pack ``docs``, replacing each chunk's tokens with the checksum ``ids_crc32``."""
    chunks = chunk_documents(docs, tokenizer, capacity)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with ``ids`` and per-chunk ``doc_ids`` and ``offsets``."""
    sorted_chunks = F.expr(
        "sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def materialize_plan(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer, capacity: int = CAPACITY
) -> DataFrame:
    """Build sequences from a stored :func:`plan_sequences` result via :func:`assemble_sequences`.

    A partial plan yields only its own sequences, and an empty plan yields none. Evaluating the
    result fails if a planned chunk is missing from ``docs`` or its tokens have changed. Duplicate
    rows and null ids are handled like any other.
    """
    join_keys = ["doc_id", "piece", "length", "ids_crc32"]
    planned_docs = semi_join(
        docs.select("doc_id", "text"), plan, ["doc_id"], null_safe=True
    )
    chunks = chunk_documents(planned_docs, tokenizer, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    joined = join_on(
        plan.select(*join_keys, "sequence_id", "offset"),
        chunks.select(*join_keys, "ids").dropDuplicates(join_keys),
        join_keys,
        "left",
        null_safe=True,
    )
    mismatch_error = F.raise_error(
        F.format_string("Document %s does not fit the plan", "doc_id")
    )
    return assemble_sequences(
        joined.withColumn("ids", F.coalesce("ids", mismatch_error))
    )


def _count_sizes(items: DataFrame, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return histograms of chunk sizes and gap sizes."""
    chunk_counts, gap_counts = np.zeros((2, capacity + 1), np.int64)
    size = F.expr(f"IF(size BETWEEN int(is_piece) AND {capacity}, size, NULL)")
    for is_chunk, size, count in items.groupBy("is_piece", size).count().collect():
        if size is None:
            raise ValueError(
                f"{count} pieces do not have a length from 1 to {capacity}"
            )
        (chunk_counts if is_chunk else gap_counts)[size] = count
    return chunk_counts, gap_counts


def _reverse_cumsum(values: np.ndarray) -> np.ndarray:
    return np.cumsum(values[::-1])[::-1]


def _min_new_sequences(chunk_counts: np.ndarray, gap_counts: np.ndarray) -> int:
    """Return a lower bound on the number of new sequences needed.

    For every size, chunks at least that large need both enough total space and enough slots.
    """
    capacity = len(chunk_counts) - 1
    sizes = np.arange(len(chunk_counts))
    lower_bound = -(
        -_reverse_cumsum((chunk_counts - gap_counts) * sizes).max() // capacity
    )
    chunks_at_least = _reverse_cumsum(chunk_counts)
    gaps_at_least = _reverse_cumsum(gap_counts)
    for size in np.flatnonzero(chunk_counts):
        slot_deficit = chunks_at_least[size] - gaps_at_least[size::size].sum()
        lower_bound = max(lower_bound, -(-slot_deficit // (capacity // size)))
    return max(int(lower_bound), 0)


def _split_gaps(
    items: DataFrame, chunk_counts: np.ndarray, gap_counts: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Split gaps that can fit several of the largest chunks into multiple slots.

    Otherwise, each short document in a sequence would need its own superstep. Gaps too small for
    any chunk are dropped. Returns the slots and a histogram of their sizes.
    """
    smallest, largest = np.flatnonzero(chunk_counts)[[0, -1]]
    sizes = np.arange(smallest, len(gap_counts))
    chunks_per_gap, max_slots = sizes // largest, 1
    while (
        max_slots < chunks_per_gap[-1]
        and gap_counts[sizes] @ np.minimum(chunks_per_gap, max_slots)
        < chunk_counts.sum()
    ):
        max_slots *= 2
    extra_slots = np.clip(chunks_per_gap, 1, max_slots) - 1
    slot_counts = np.zeros_like(gap_counts)
    np.add.at(slot_counts, sizes - extra_slots * largest, gap_counts[sizes])
    slot_counts[largest] += gap_counts[sizes] @ extra_slots

    usable_gaps = items.filter(f"NOT is_piece AND size >= {smallest}").withColumn(
        "extra", F.expr(f"int(least(greatest(size DIV {largest}, 1), {max_slots})) - 1")
    )
    split_expr = (
        f"array_append(array_repeat({largest}L, extra), size - extra * {largest})"
    )
    return (
        usable_gaps.selectExpr("is_piece", "id", f"explode({split_expr}) AS size"),
        slot_counts,
    )


def _superstep(
    items: DataFrame, chunk_counts: np.ndarray, gap_counts: np.ndarray
) -> DataFrame:
    """Return each chunk with its ``sequence_id``, if assigned, and each gap with its size left.

    This is equivalent to a scan in descending size order that pushes slots onto a stack and pops
    the top one, the tightest fit, for each chunk. The stack height can be derived from a row's rank
    alone, and a chunk takes the last slot pushed at its height, so each height is processed as an
    independent window partition.
    """
    slots, slot_counts = _split_gaps(items, chunk_counts, gap_counts)
    ranked = add_row_index(
        items.filter("is_piece").union(slots),
        [F.desc("size"), "is_piece", "id"],
        "rank",
    )
    is_chunk = F.col("is_piece")
    size = F.col("size")
    rank = F.col("rank")
    slots_before = number_array(_reverse_cumsum(slot_counts))[size.cast("int")]
    chunks_before = number_array(_reverse_cumsum(chunk_counts) - chunk_counts)[
        size.cast("int")
    ]
    height = F.when(is_chunk, 2 * slots_before - rank).otherwise(
        rank + 1 - 2 * chunks_before
    )
    window = Window.partitionBy("height").orderBy("rank")
    matched = ranked.withColumn("height", height).select(
        "is_piece",
        "id",
        F.when(is_chunk, size)
        .otherwise(size - F.lead(size, 1, 0).over(window))
        .alias("size"),
        F.when(is_chunk, F.lag("id").over(window)).alias("sequence_id"),
    )
    return matched.groupBy("is_piece", "id").agg(
        F.sum("size").alias("size"), F.max("sequence_id").alias("sequence_id")
    )
