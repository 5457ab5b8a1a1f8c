"""A copy of the study optimized for reports that filter by participant."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.operators.columns import sort_rows, stack_tables
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    filter_valid_biopsy,
    get_invalid_key_rows,
    with_key_validation,
)
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    COHORT_MEMBERS,
    COLUMN_MODELS,
    LOOKUP_ENTRIES,
    OBSERVATION_TABLES,
)
from oncoweave.specs import TableSpec
from oncoweave.workspace import run_concurrently, resolve_output_folder, task_count

# Reference tables that reports need in addition to the observations.
COMPANION_TABLES = (LOOKUP_ENTRIES, COLUMN_MODELS, COHORT_MEMBERS)


def publish_participant_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    range_size: int = 100,
) -> DataFrame:
    """Write the observation tables sorted by typed keys, and return statistics per id range.

    The output folder is itself a study and can be passed to a report as ``data_dir``. Reports on an
    id range or one participant then skip unrelated row groups and avoid parsing ids and dates. All
    columns are kept; rows without a valid biopsy key go to ``quarantine.parquet``. A rerun
    overwrites all output.
    """
    study = Study(spark, data_dir)
    study.check_columns(OBSERVATION_TABLES)
    folder = resolve_output_folder(spark, output_dir, "participant_store")

    def write_sorted_table(table: TableSpec) -> DataFrame:
        valid_df = filter_valid_biopsy(
            study.read(study.current(table.name, columns=table.columns)), table
        )
        # Including the row number in the sort key lets a skewed participant span several files.
        ordered = sort_rows(valid_df, [*BIOPSY_KEY, "row_ord"], task_count(spark))
        published = publish_table(ordered, folder, table.name)
        return published.select(
            F.lit(table.name).alias("source_table"), *BIOPSY_KEY, "row_ord"
        )

    extra_tables = {
        table.name: study.read(table) for table in COMPANION_TABLES if study.has(table)
    }
    extra_tables["quarantine"] = stack_tables(
        get_invalid_key_rows(with_key_validation(study.read(table), table), table)
        for table in OBSERVATION_TABLES
    )
    writes = [partial(write_sorted_table, table) for table in OBSERVATION_TABLES]
    writes += [
        partial(publish_table, df, folder, name) for name, df in extra_tables.items()
    ]
    published = stack_tables(run_concurrently(spark, writes)[: len(OBSERVATION_TABLES)])
    return (
        published.groupBy("source_table", *BIOPSY_KEY)
        .agg(F.count("*").alias("rows"), F.max("row_ord").alias("row_ord"))
        .groupBy(
            "source_table",
            F.expr(f"participant - participant % {range_size} AS range_start"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.count_distinct("participant").alias("participants"),
            F.count("*").alias("biopsies"),
            F.min("biopsy_date").alias("earliest_date"),
            F.max("biopsy_date").alias("latest_date"),
            F.max("row_ord").alias("last_row_ord"),
        )
    )
