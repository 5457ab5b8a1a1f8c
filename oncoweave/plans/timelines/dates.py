"""Matching records of the same procedure whose dates differ by a few days."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.keys import days_between
from oncoweave.operators.columns import stack_tables
from oncoweave.operators.filters import filter_reported
from oncoweave.operators.joins import align_outer
from oncoweave.operators.sequences import Ordering, order_by_time
from oncoweave.plans.views.observations import (
    ASSAY_COUNT_COLUMNS,
    BIOPSY_KEY,
    count_assay_rows,
    filter_valid_biopsy,
)
from oncoweave.plans.views.statuses import typed_biopsies
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    COPY_NUMBER_CALLS,
    DOC_TYPE,
    DOCUMENT_STORE,
    RECEPTOR_RESULTS,
    SEQUENCE_VARIANTS,
)


def nearest_marker_date(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Match each biopsy with a reported call to the nearest marker date with a known subtype.

    The marker date may be up to ``max_days`` before or after, and ties go to the earlier date. Both
    kinds of date share one timeline, so only the previous and next marker dates are compared.
    """
    study = Study(spark, data_dir)
    sequenced = stack_tables(
        filter_valid_biopsy(filter_reported(study.read(table)), table).select(
            *BIOPSY_KEY
        )
        for table in (COPY_NUMBER_CALLS, SEQUENCE_VARIANTS)
    ).withColumn("called", F.lit(True))
    has_subtype = F.col("subtype").isNotNull()

    def add_adjacent_subtypes(df: DataFrame, timeline: Ordering) -> DataFrame:
        df = timeline.previous(df, "before", "subtype", among=has_subtype)
        return timeline.following(df, "after", "subtype", among=has_subtype)

    dates = align_outer([sequenced.distinct(), typed_biopsies(study)], BIOPSY_KEY)
    neighbors = order_by_time(["participant"], "biopsy_date").apply(
        dates, add_adjacent_subtypes
    )

    biopsy_date = F.col("biopsy_date")
    before, after = (
        F.when(
            F.abs(days_between(biopsy_date, F.col(f"{side}.biopsy_date"))) <= max_days,
            F.col(side),
        )
        for side in ("before", "after")
    )
    nearest = (
        F.when(has_subtype, F.struct("biopsy_date", "subtype"))
        .when(
            after["biopsy_date"] - biopsy_date < biopsy_date - before["biopsy_date"],
            after,
        )
        .otherwise(F.coalesce(before, after))
    )
    return (
        neighbors.filter("called")
        .withColumn("nearest", nearest)
        .selectExpr(
            *BIOPSY_KEY, "nearest.biopsy_date AS marker_date", "nearest.subtype"
        )
        .withColumn("days_apart", days_between("biopsy_date", "marker_date"))
    )


def biopsy_episodes(
    spark: SparkSession, data_dir: str, max_gap_days: int = 14
) -> DataFrame:
    """Sessionize each participant's biopsy dates into episodes and count the rows per assay.

    A gap of more than ``max_gap_days`` since the previous date starts a new episode.
    """

    def assign_episode_numbers(df: DataFrame, timeline: Ordering) -> DataFrame:
        gap = days_between(F.col("before.biopsy_date"), "biopsy_date")
        df = timeline.previous(df, "before")
        return timeline.running_count(
            df, "episode_no", among=gap.isNull() | (gap > max_gap_days)
        )

    assay_counts = count_assay_rows(Study(spark, data_dir))
    numbered = order_by_time(["participant"], "biopsy_date").apply(
        assay_counts, assign_episode_numbers
    )
    return numbered.groupBy("participant", F.expr("int(episode_no) AS episode_no")).agg(
        F.min("biopsy_date").alias("start_date"),
        F.max("biopsy_date").alias("end_date"),
        F.count("*").alias("date_count"),
        *(F.sum(column).alias(column) for column in ASSAY_COUNT_COLUMNS),
    )


def biopsies_without_report(
    spark: SparkSession, data_dir: str, max_days: int = 30
) -> DataFrame:
    """Find biopsies with marker results but no pathology report to verify them against.

    A report matches if it is dated from the day of the biopsy to ``max_days`` later.
    ``next_report_date`` is the date of the participant's first report after that window, if any.
    """
    study = Study(spark, data_dir)
    results = filter_valid_biopsy(study.read(RECEPTOR_RESULTS), RECEPTOR_RESULTS)
    biopsies = results.groupBy(*BIOPSY_KEY).agg(F.count("*").alias("result_rows"))
    documents = study.read(DOCUMENT_STORE)
    reports = study.lookups.where_label(
        documents, "doc_type_id", DOC_TYPE, ["Pathology Report"]
    )
    report_dates = (
        filter_valid_biopsy(reports, DOCUMENT_STORE).select(*BIOPSY_KEY).distinct()
    )

    # Within a day, reports sort after biopsies, because a report covers its whole day.
    is_report = F.col("result_rows").isNull()
    day = F.col("biopsy_date").cast("date")
    sort_key = F.struct(day.alias("day"), is_report.alias("is_report"), "biopsy_date")
    events = stack_tables([biopsies, report_dates]).withColumn("place", sort_key)
    with_next_report = Ordering(["participant"], "place", segment=day).apply(
        events, lambda df, timeline: timeline.following(df, "report", among=is_report)
    )
    report_date = F.col("report.place.biopsy_date")
    is_unmatched = report_date.isNull() | (
        days_between("biopsy_date", report_date) > max_days
    )
    return with_next_report.filter(~is_report & is_unmatched).select(
        *BIOPSY_KEY, "result_rows", report_date.alias("next_report_date")
    )
