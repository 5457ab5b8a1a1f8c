"""Convert saved responses into study tables for use by downstream jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oncoweave.functions.text import parse_lookup_code
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.sequences import Ordering
from oncoweave.plans.responses.ingest import responses_of
from oncoweave.sources.responses import (
    describe_responses,
    parse_responses,
    response_rows,
    row_value,
)
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SAVED_RESPONSES
from oncoweave.specs import Lookup


def ingest_envelopes(
    spark: SparkSession,
    data_dir: str,
    table: str = "copy_number_calls",
    json_dir: str | None = None,
) -> DataFrame:
    """Read the rows of a table's saved responses and cast them to the study table's schema.

    Missing keys and values that cannot be cast become null. ``row_ord`` follows fetch order. Set
    ``json_dir`` to read a folder of JSON files instead of ``saved_responses``.
    """
    study = Study(spark, data_dir)
    typed_columns = [
        row_value(field.name).try_cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(study.find(table).schema)
        if field.name != "row_ord"
    ]
    return _number_rows_in_fetch_order(responses_of(study, table, json_dir)).select(
        "row_ord", *typed_columns
    )


def response_column_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ``column_models`` from the column metadata in each table's latest valid response.

    ``row_ord`` is ordered by table name, then by column position.
    """
    parsed = describe_responses(Study(spark, data_dir).read(SAVED_RESPONSES))
    valid_responses = parsed.filter("sound").withColumn(
        "fetch", F.struct("fetched_at", "response_id")
    )
    # A single partition is safe: there is one row per table column, regardless of response count.
    global_window = Window.partitionBy(F.lit(0)).orderBy("source_table", "place")
    return (
        keep_last(valid_responses, ["source_table"], "fetch")
        .selectExpr("source_table", "posexplode(columns) AS (place, c)")
        .filter("c.data_index IS NOT NULL AND c.caption IS NOT NULL")
        .withColumn("row_ord", F.row_number().over(global_window).cast("long"))
        .selectExpr(
            "row_ord",
            "source_table",
            "c.data_index",
            "c.caption",
            "c.hidden",
            "c.lookup.list_schema AS lookup_schema",
            "c.lookup.list_name AS lookup_list",
            "c.lookup.key AS lookup_key",
        )
    )


def build_lookup_entries(responses: DataFrame, lookup: Lookup) -> DataFrame:
    """Convert the saved ``responses`` of an integer-keyed list into ``lookup_entries`` rows."""
    return build_lookup_table(responses, lookup).select(
        "row_ord",
        F.lit(lookup.schema).alias("list_schema"),
        F.lit(lookup.list_name).alias("list_name"),
        F.lit(lookup.key_column).alias("key_column"),
        parse_lookup_code(lookup.key_column).alias("code"),
        "has_label",
        "display_name",
    )


def build_lookup_table(responses: DataFrame, lookup: Lookup) -> DataFrame:
    """Convert a lookup list's saved ``responses`` into a standalone table. Keys may be strings."""
    return _number_rows_in_fetch_order(responses).select(
        "row_ord",
        row_value(lookup.key_column).alias(lookup.key_column),
        F.map_contains_key("row", "display_name").alias("has_label"),
        row_value("display_name").alias("display_name"),
    )


def _number_rows_in_fetch_order(responses: DataFrame) -> DataFrame:
    """Number rows from 1, using cumulative response row counts as offsets to avoid a row sort."""
    parsed = parse_responses(responses).filter("sound")
    row_counts = parsed.selectExpr(
        "source_table",
        "response_id",
        "struct(fetched_at, response_id) AS fetch",
        "size(rows) AS n",
    )
    segment_key = F.expr(
        "struct(date(fetch.fetched_at), IF(fetch.fetched_at IS NULL, response_id DIV 65536, 0))"
    )
    end_offsets = Ordering(["source_table"], "fetch", segment_key).apply(
        row_counts,
        lambda df, ordering: ordering.running_total(df, "last_row", F.col("n")),
    )
    with_offsets = parsed.join(
        end_offsets.selectExpr("response_id", "last_row - n AS before"), "response_id"
    )
    return response_rows(with_offsets, "before").withColumn(
        "row_ord", F.expr("before + row_no")
    )
