"""Corpus table readers and column helpers shared by all corpus operators."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.session import default_settings

# A Parquet file below this size usually has one row group, which only one task can read.
ROW_GROUP_BYTES = 128 << 20
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(corpus_dir, f"{name}.parquet"))


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning a single small file to use all cores."""
    docs = read_table(spark, corpus_dir, "documents")
    paths = docs.inputFiles()
    if len(paths) == 1 and files.size(spark, paths[0]) < ROW_GROUP_BYTES:
        return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each step's shuffle files after writing its table."""
    return default_settings(spark, {SHUFFLE_CLEANUP_SETTING: "true"})


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def apply_revisions(df: DataFrame) -> DataFrame:
    """Flatten the ``doc`` struct, replacing ``text`` with ``revised`` where that is not null.

    ``n_chars``, if present, is recomputed for revised rows. All other rows are unchanged.
    """
    doc_schema = df.schema["doc"].dataType
    revised = F.col("revised")
    updates = {"text": revised, "n_chars": F.length(revised)}
    columns = {name: F.col("doc")[name] for name in doc_schema.names}
    for name in columns.keys() & updates.keys():
        columns[name] = F.coalesce(
            updates[name].cast(doc_schema[name].dataType), columns[name]
        )
    return df.select(*(column.alias(name) for name, column in columns.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def number_array(numbers: Iterable[int]) -> Column:
    """Build an array literal from a single JSON string to avoid one JVM call per element."""
    return F.from_json(
        F.lit(json.dumps([int(number) for number in numbers])), "array<long>"
    )
