"""Streaming jobs over marker results, copy-number calls and variants.

None of these jobs uses a watermark, so late data is never dropped. Each job writes its tables and
checkpoint to the output directory, resumes from there, and returns the table it maintains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.keys import days_between
from oncoweave.operators.columns import all_not_null, stack_tables
from oncoweave.operators.filters import filter_reported
from oncoweave.plans.markers.results import get_latest_results
from oncoweave.plans.summary.builder import SummaryBuilder
from oncoweave.plans.summary.refresh import StoredSummary
from oncoweave.plans.summary.settings import SummarySettings
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    LOCUS_COLUMNS,
    VARIANT_KEY,
    VARIANT_PANEL,
    filter_valid_biopsy,
    filter_by_gene,
    filter_by_marker,
    with_typed_keys,
)
from oncoweave.plans.views.statuses import RESULT_KEY
from oncoweave.sinks.store import Store
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    OBSERVATION_TABLES,
    RECEPTOR_RESULTS,
    SEQUENCE_VARIANTS,
)
from oncoweave.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_store,
)
from oncoweave.workspace import resolve_output_folder


def stream_participant_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: SummarySettings | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the participant summary report in the ``summary`` table."""
    study = Study(spark, data_dir)
    builder = SummaryBuilder.for_study(study, settings)
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_participant_summary")
    )
    summary = StoredSummary(store, builder)
    observations_df = builder.observations(
        lambda table: study.stream(table, pace.max_files)
    )
    write_stream_to_store(observations_df, store, summary.merge, pace)
    return summary.read()


def stream_current_marker_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest status for each biopsy and marker into the ``results`` table.

    An out-of-order row is counted in ``versions`` but does not overwrite a newer row.
    """
    study = Study(spark, data_dir)
    results_df = filter_by_marker(
        study.stream(RECEPTOR_RESULTS, pace.max_files), study.lookups
    )
    latest_df = get_latest_results(
        filter_valid_biopsy(results_df, RECEPTOR_RESULTS)
    ).drop("raw_status")
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_current_marker_results")
    )
    write_stream_to_store(
        latest_df, store, lambda batch: store.merge("results", batch, RESULT_KEY), pace
    )
    return store.read("results")


def stream_daily_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overdue_days: int = 90,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert row counts per source table and entry date into the ``intake`` table.

    A row is faulty if any part of its biopsy key is null, and overdue if it was entered more than
    ``overdue_days`` after its biopsy date. Rows with a null ``entered_at`` are excluded.
    """
    study = Study(spark, data_dir)
    has_biopsy = all_not_null(BIOPSY_KEY)
    is_overdue = days_between("biopsy_date", "entered_at") > overdue_days
    entries_df = stack_tables(
        with_typed_keys(study.stream(table, pace.max_files), table)
        .filter("entered_at IS NOT NULL")
        .select(
            F.lit(table.name).alias("source_table"),
            F.col("entered_at").cast("date").alias("entry_day"),
            (~has_biopsy).alias("faulty"),
            (has_biopsy & is_overdue).alias("overdue"),
        )
        for table in OBSERVATION_TABLES
    )
    group_keys = ["source_table", "entry_day"]
    counts_df = entries_df.groupBy(*group_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if("faulty").alias("faulty_rows"),
        F.count_if("overdue").alias("overdue_rows"),
    )
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_daily_intake")
    )
    store.require_setting("overdue_days", str(overdue_days))
    write_stream_to_store(
        counts_df, store, lambda batch: store.merge("intake", batch, group_keys), pace
    )
    return store.read("intake")


def stream_new_variant_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    genes: Sequence[str] = VARIANT_PANEL,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append a row to ``alerts`` the first time each panel variant is reported for a participant.

    The alert references the earliest call in the micro-batch where the variant first appeared.
    """
    study = Study(spark, data_dir)
    calls_df = filter_reported(study.stream(SEQUENCE_VARIANTS, pace.max_files))
    valid_calls_df = filter_by_gene(calls_df, study.lookups, genes).filter(
        all_not_null(LOCUS_COLUMNS)
    )
    # Unlike dropDuplicates, an aggregation combines heavily duplicated variants map-side, before
    # the shuffle. In a stream, current_timestamp is the batch timestamp and is stable on replay.
    alerts_df = (
        filter_valid_biopsy(valid_calls_df, SEQUENCE_VARIANTS)
        .withColumn("batch", F.current_timestamp())
        .groupBy("participant", *VARIANT_KEY)
        .agg(
            F.min("row_ord").alias("row_ord"),
            F.min_by("biopsy_date", "row_ord").alias("biopsy_date"),
            (F.min("batch") == F.max("batch")).alias("is_new"),
        )
        .filter("is_new")
        .drop("is_new")
    )
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_new_variant_alerts")
    )
    write_stream_to_store(
        alerts_df, store, lambda batch: store.append("alerts", batch), pace
    )
    return store.read("alerts")
