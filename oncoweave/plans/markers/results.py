"""Cleaned marker results in long format: the current snapshot and the full version history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.status import STANDARD_VOCABULARY
from oncoweave.operators.sequences import Ordering, order_by_number
from oncoweave.plans.views.observations import get_marker_results
from oncoweave.plans.views.statuses import RESULT_KEY, get_recoded_results
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.workspace import resolve_output_folder


def get_latest_results(results: DataFrame) -> DataFrame:
    """Deduplicate raw results to the latest per biopsy and marker. Supports streaming input."""
    return (
        results.groupBy(*RESULT_KEY)
        .agg(
            F.max_by("status", "row_ord").alias("raw_status"),
            F.max("row_ord").alias("row_ord"),
            F.count("*").alias("versions"),
        )
        .select(
            *RESULT_KEY,
            STANDARD_VOCABULARY.recode("raw_status").alias("status"),
            "raw_status",
            "row_ord",
            "versions",
        )
    )


def current_marker_results(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest result per biopsy and marker, with typed keys and a recoded status.

    A later null overwrites an earlier status. ``versions`` counts the rows entered for the result.
    """
    latest_results = get_latest_results(get_marker_results(Study(spark, data_dir)))
    table_name = "current_marker_results"
    return publish_table(
        latest_results, resolve_output_folder(spark, output_dir, table_name), table_name
    )


def marker_result_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of each marker result, for auditing earlier reports.

    A version is a run of consecutive rows with the same recoded status. It is valid from
    ``from_row`` until ``to_row`` (exclusive), which is null for the current version.
    """
    results = get_recoded_results(Study(spark, data_dir))
    statuses = results.select(*RESULT_KEY, "status", "row_ord", "entered_at")
    history = order_by_number(RESULT_KEY, "row_ord").apply(
        statuses, _build_version_history
    )
    table_name = "marker_result_history"
    return publish_table(
        history, resolve_output_folder(spark, output_dir, table_name), table_name
    )


def _build_version_history(rows: DataFrame, entry_order: Ordering) -> DataFrame:
    rows = entry_order.previous(rows, "before", "status")
    changes = rows.filter("before IS NULL OR NOT before.status <=> status").drop(
        "before"
    )
    changes = entry_order.following(
        entry_order.running_count(changes, "version_no"), "next"
    )
    return changes.selectExpr(
        *RESULT_KEY,
        "int(version_no) AS version_no",
        "status",
        "row_ord AS from_row",
        "next.row_ord AS to_row",
        "entered_at",
    )
