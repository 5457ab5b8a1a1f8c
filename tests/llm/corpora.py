"""Small synthetic corpora and edge-case inputs that every operator must handle."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.sql import load_statement
from tests.comparison import SPARK_TYPES, assert_rows

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc key hub size id row class nth lines keep text_hash score terms spans signature licenses "
    "sentence_ids token_ids position node component kept rank shard vector turns offset a.b"
).split()
SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiouä"]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, DOCUMENT_SCHEMA)
    ).repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        F.lit(name).alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    )
    return df.select("*", *extra_cols)


def random_words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def assert_matches_statement(df: DataFrame, corpus_dir: Path, name: str) -> None:
    """Assert ``df`` matches the schema and rows of SQL statement ``name`` run on the corpus."""
    with duckdb.connect() as connection:
        connection.read_parquet(str(corpus_dir / "documents.parquet")).to_view(
            "documents"
        )
        relation = connection.sql(load_statement(name))
        types = [SPARK_TYPES[str(duckdb_type)] for duckdb_type in relation.types]
        assert df.dtypes == list(zip(relation.columns, types))
        assert_rows(df, relation.fetchall())


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not [
        node for node in ("Python", "Pandas", "Arrow") if node in physical_plan(df)
    ]
