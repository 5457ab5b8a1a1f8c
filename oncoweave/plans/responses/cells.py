"""Export saved responses using their embedded column metadata, and track schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncoweave.sinks.tables import publish_table
from oncoweave.sources.responses import (
    describe_responses,
    parse_responses,
    response_rows,
    row_value,
    get_invalid_responses,
)
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SAVED_RESPONSES
from oncoweave.workspace import run_concurrently, resolve_output_folder

# A response's distinct column definitions, plus a null sentinel used to count the response itself.
_CELL_FORMATS_EXPR = """array_append(
    array_distinct(transform(
        filter(columns, c -> c.data_index IS NOT NULL AND c.caption IS NOT NULL),
        c -> struct(c.data_index, c.caption, c.hidden))),
    NULL)"""


def export_saved_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten saved responses into decoded cells using each response's own column metadata.

    Schemas vary between responses, so the output is in long format: one row per response, row and
    visible column. It is written to ``cells.parquet``, partitioned by source table. Invalid
    responses are written to ``quarantine.parquet``.
    """
    study = Study(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "export_saved_responses")
    parsed = parse_responses(study.read(SAVED_RESPONSES))
    with_visible_columns = parsed.withColumn(
        "shown", F.expr("filter(columns, c -> NOT c.hidden)")
    )
    cells = (
        response_rows(with_visible_columns, "shown")
        .selectExpr("*", "posexplode(shown) AS (place, c)")
        .withColumn("cell", row_value(F.col("c.data_index")))
    )
    decoded = study.lookups.decode_by_row(cells, "cell", F.col("c.lookup")).selectExpr(
        "response_id",
        "source_table",
        "row_no",
        "place + 1 AS column_no",
        "c.caption",
        "cell",
    )
    published_cells, _ = run_concurrently(
        spark,
        [
            lambda: publish_table(decoded, folder, "cells", split_by="source_table"),
            lambda: publish_table(get_invalid_responses(parsed), folder, "quarantine"),
        ],
    )
    return published_cells


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each column's caption and visibility variants, with counts and first/last seen times.

    ``share`` is relative to all valid responses for the source table.
    """
    parsed = describe_responses(Study(spark, data_dir).read(SAVED_RESPONSES))
    column_variants = (
        parsed.filter("sound")
        .selectExpr("source_table", "fetched_at", f"inline({_CELL_FORMATS_EXPR})")
        .groupBy("source_table", "data_index", "caption", "hidden")
        .agg(
            F.count("*").alias("responses"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    total_responses = F.max("responses").over(Window.partitionBy("source_table"))
    return column_variants.select(
        "source_table",
        "data_index",
        "caption",
        "hidden",
        "responses",
        (F.col("responses") / total_responses).alias("share"),
        "first_seen",
        "last_seen",
    ).filter("data_index IS NOT NULL")
