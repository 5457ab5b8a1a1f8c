"""Tests for materializing a stored packing plan into token sequences and rejecting stale plans."""

import random

import numpy as np
import pytest
from pyspark.errors import PySparkException

from oncoweave.llm.bpe import load_tokenizer
from oncoweave.llm.packing import (
    ID_TYPE,
    chunk_documents,
    materialize_plan,
    plan_sequences,
)
from oncoweave.workspace import materialize
from tests.llm.corpora import documents, random_text, with_conflicting_columns

CAPACITY = 64
ROWS = [
    (1, random_text(random.Random(1), 500)),
    (2, None),
    (3, "twice"),
    (3, "twice"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return load_tokenizer()


@pytest.fixture(scope="module")
def plan(spark, tokenizer):
    return materialize(plan_sequences(documents(spark, ROWS), tokenizer, CAPACITY))


def test_each_chunk_is_at_its_planned_offset(spark, tokenizer, plan):
    docs_df = documents(spark, ROWS)
    sequence_rows = materialize_plan(
        plan, with_conflicting_columns(docs_df), tokenizer, CAPACITY
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE) for row in sequence_rows
    }
    chunks = {
        row[:2]: row.ids
        for row in chunk_documents(docs_df, tokenizer, CAPACITY).collect()
    }
    placements = plan.collect()
    assert sum(map(len, sequences.values())) == sum(
        placement.length for placement in placements
    )
    for placement in placements:
        actual = sequences[placement.sequence_id][
            placement.offset : placement.offset + placement.length
        ]
        assert actual.tobytes() == chunks[placement.doc_id, placement.piece]
    assert materialize_plan(plan.limit(0), docs_df, tokenizer, CAPACITY).collect() == []


def test_rejects_text_changed_after_planning(spark, tokenizer, plan):
    changed_df = documents(spark, [(n, "once" if n == 3 else text) for n, text in ROWS])
    with pytest.raises(PySparkException, match="Document 3 does not fit the plan"):
        materialize_plan(plan, changed_df, tokenizer, CAPACITY).collect()
