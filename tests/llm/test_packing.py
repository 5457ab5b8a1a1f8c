"""Tests that sequence packing is lossless, valid and about as efficient as sequential best fit."""

import logging
import os
import random
import zlib
from bisect import bisect_left, insort
from collections import Counter
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
import tokenizers
from pyspark.sql import functions as F

from oncoweave.llm import packing
from oncoweave.llm.bpe import DEFAULT_FILE, load_tokenizer
from oncoweave.llm.ordering import add_row_index
from oncoweave.llm.queries import packing_plan
from tests.comparison import assert_rows
from tests.llm.corpora import documents, random_text, with_conflicting_columns


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
    )


def make_pieces_df(spark, lengths):
    pandas_df = pd.DataFrame(
        {"doc_id": range(len(lengths)), "piece": 0, "length": lengths}
    )
    return spark.createDataFrame(pandas_df, "doc_id long, piece int, length long")


def sequential_best_fit(lengths: list[int], capacity: int) -> int:
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else capacity) - length,
        )
    return len(free_space)


def count_valid_sequences(rows, capacity: int) -> int:
    sequence_lengths = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return len(sequence_lengths)


def test_row_index_is_global_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    indexed_df = add_row_index(spark.range(5000), [F.desc("id")], "place")
    assert indexed_df.where("id + place = 4999").count() == 5000


def test_superstep_runs_one_best_fit_pass(spark):
    free_space = {100: 9, 101: 6, 102: 6, 103: 4, 104: 1}
    chunks = {1: 10, 2: 6, 3: 5, 4: 5, 5: 5, 6: 2}
    rows = [(False, *entry) for entry in free_space.items()] + [
        (True, *chunk) for chunk in chunks.items()
    ]
    items_df = spark.createDataFrame(rows, "is_piece boolean, id long, size long")
    result = packing._superstep(items_df, *packing._count_sizes(items_df, 10)).collect()
    assignments = {row.id: row.sequence_id for row in result if row.is_piece}
    assert assignments == {1: None, 2: 102, 3: 101, 4: 100, 5: None, 6: 103}
    remaining_space = {row.id: row.size for row in result if not row.is_piece}
    assert remaining_space == {100: 4, 101: 1, 102: 0, 103: 2}


@pytest.mark.parametrize(
    "length",
    [
        lambda rng: min(int(rng.lognormvariate(6, 1)) + 1, 2048),
        lambda rng: rng.choice([1, 1, 2, 30]),
        lambda rng: rng.choice([700, 700, 1025, rng.randint(1, 2048)]),
    ],
    ids=["skewed", "tiny", "hot"],
)
def test_packing_is_efficient_and_converges_in_few_supersteps(spark, caplog, length):
    rng = random.Random(1)
    lengths = [length(rng) for _ in range(4000)]
    with caplog.at_level(logging.INFO, packing.log.name):
        rows = packing.pack_chunks(make_pieces_df(spark, lengths)).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert count_valid_sequences(rows, 2048) <= 1.005 * sequential_best_fit(
        lengths, 2048
    )
    assert len(caplog.records) <= 10


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark, library):
    texts = [
        None,
        "",
        "a " * 63,
        "a " * 64,
        "twice",
        random_text(random.Random(2), 20_000),
    ]
    rows = [*enumerate(texts), (4, "twice"), (None, "no id")]
    docs_df = with_conflicting_columns(documents(spark, rows))
    chunks_df = with_conflicting_columns(
        packing.chunk_documents(docs_df, load_tokenizer(), capacity=64)
    )
    packed_df = packing.pack_chunks(chunks_df, capacity=64)
    placements = packed_df.collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert count_valid_sequences(placements, 64) == len(sequences)
    actual = Counter(
        (row.doc_id, row.start, *sequences[row.sequence_id][row.offset :][: row.length])
        for row in placements
    )
    encoded = [
        (n, [*library.encode(text or "", add_special_tokens=False).ids, 0])
        for n, text in rows
    ]
    assert actual == Counter(
        (n, start, *ids[start : start + 64])
        for n, ids in encoded
        for start in range(0, len(ids), 64)
    )


def test_handles_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        packing.plan_sequences(documents(spark, []), load_tokenizer()).collect() == []
    )
    chunks_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, explode(array(0, 5, 11, NULL)) AS length"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        packing.pack_chunks(chunks_df, capacity=10)


def test_sample_corpus_plan_matches_reference(spark, samples, library):
    docs = pd.read_parquet(samples / "sf0.001" / "documents.parquet")
    expected = []
    for doc_id, text in zip(docs.doc_id, docs.text):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for chunk_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    plan_df = packing_plan(spark, str(samples / "sf0.001"))
    assert_rows(plan_df.drop("sequence_id", "offset"), expected)
    best_fit_count = sequential_best_fit([row[3] for row in expected], 2048)
    assert count_valid_sequences(plan_df.collect(), 2048) <= best_fit_count + 1
