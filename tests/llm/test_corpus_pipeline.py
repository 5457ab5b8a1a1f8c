"""Tests that each stage's output feeds the next. The toxic term and credential are synthetic."""

import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from oncoweave import workspace
from tests.llm.corpora import replace_random_words, random_text

FOOTER = "Subscribe to our newsletter for more stories like this"
COLUMNS = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "score": pa.string(),
    "n_chars": pa.int64(),
}


def write_corpus(directory, rows: list[tuple], labels: dict[int, int]) -> str:
    docs = [{"doc_id": n, "text": text, "n_chars": len(text or "")} for n, text in rows]
    pq.write_table(
        pa.Table.from_pylist(docs, pa.schema(COLUMNS)), directory / "documents.parquet"
    )
    label_columns = {
        "doc_id": pa.array(labels, pa.int64()),
        "toxic": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(label_columns), directory / "labels.parquet")
    return str(directory)


@pytest.fixture
def losing_executors(spark, monkeypatch):
    """Simulate executor loss: drop all shuffle output and cached blocks before each table write."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_shared_folder = workspace.shared_folder

    def simulate_executor_loss(session):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd in spark._jsc.getPersistentRDDs().values():
            rdd.unpersist(True)
        return original_shared_folder(session)

    monkeypatch.setattr(workspace, "shared_folder", simulate_executor_loss)


@pytest.mark.usefixtures("losing_executors")
def test_handles_injected_cases_and_preserves_clean_documents(spark, tmp_path, out):
    rng = random.Random(1)
    clean = {n: random_text(rng, 100) for n in range(100)} | {
        100: None,
        101: "",
        102: random_text(rng, 30_000),
    }
    toxic = {n: random_text(rng, 100) + " xorbish" for n in range(200, 230)}
    footer_doc_bodies = {n: random_text(rng, 50) for n in range(300, 306)}
    duplicates = {400: clean[1], 401: replace_random_words(rng, clean[2], 1)}
    rows = [
        *(clean | toxic | duplicates).items(),
        (5, clean[5]),
        (500, "my password=made-up-123 here"),
    ]
    rows += [(n, f"{text}\n{FOOTER}") for n, text in footer_doc_bodies.items()]
    labels = dict.fromkeys(range(80), 0) | dict.fromkeys(range(200, 220), 1)

    plan = corpus_pipeline.run(
        spark, write_corpus(tmp_path, rows, labels), str(out)
    ).toPandas()

    stage_outputs = {
        name: pd.read_parquet(out / name) for name, _ in corpus_pipeline.STAGES[:-1]
    }
    assert all(list(table.columns) == list(COLUMNS) for table in stage_outputs.values())
    assert [len(rows) - len(table) for table in stage_outputs.values()] == [
        30,
        30,
        33,
        33,
    ]
    expected = (
        clean
        | footer_doc_bodies
        | {305: f"{footer_doc_bodies[305]}\n{FOOTER}", 500: "my password=[SECRET] here"}
    )
    final_docs = stage_outputs["secret_scan"]
    assert dict(zip(final_docs.doc_id, final_docs.text)) == expected
    assert final_docs.n_chars.tolist() == [len(text or "") for text in final_docs.text]
    assert sorted(plan[plan.piece == 0].doc_id) == sorted(expected)
    lengths = plan.groupby("sequence_id").length.sum()
    assert lengths.max() == 2048
    sequences = corpus_pipeline.training_sequences(spark, str(out)).collect()
    assert {
        row.sequence_id: len(row.ids) // 4 for row in sequences
    } == lengths.to_dict()


def test_empty_corpus_returns_empty_plan(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], {})).collect() == []
