"""Detect changes between a participant's consecutive biopsies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.keys import days_between
from oncoweave.functions.status import POSITIVE, is_positive_or_negative
from oncoweave.operators.columns import all_not_null
from oncoweave.operators.joins import join_on
from oncoweave.operators.sequences import order_by_time
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    LOCUS_COLUMNS,
    VARIANT_KEY,
    filter_valid_biopsy,
    get_reported_calls,
)
from oncoweave.plans.views.statuses import RECEPTORS, get_long_statuses, typed_biopsies
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SEQUENCE_VARIANTS


def subtype_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subtype transitions within participants and compute the median days between biopsies.

    Biopsies without a known subtype are skipped. The median is exact: Spark keeps one counter per
    distinct number of days, so the aggregation state is bounded by the date range.
    """
    lagged_df = order_by_time(["participant"], "biopsy_date").apply(
        typed_biopsies(Study(spark, data_dir)),
        lambda df, timeline: timeline.previous(df, "before", "subtype"),
    )
    return (
        lagged_df.filter("before IS NOT NULL")
        .groupBy(
            F.expr("before.subtype AS from_subtype"), F.expr("subtype AS to_subtype")
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("participant").alias("participants"),
            F.median(days_between(F.col("before.biopsy_date"), "biopsy_date")).alias(
                "median_days"
            ),
        )
    )


def receptor_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each change in a participant's ER, PR or HER2 status between consecutive biopsies.

    Only Positive and Negative statuses are considered. A ``gain`` is a change to Positive and a
    ``loss`` is a change to Negative.
    """
    lagged_df = order_by_time(["participant", "marker"], "biopsy_date").apply(
        get_long_statuses(Study(spark, data_dir), RECEPTORS).filter(
            is_positive_or_negative("status")
        ),
        lambda df, timeline: timeline.previous(df, "before", "status"),
    )
    previous_date = F.col("before.biopsy_date")
    return lagged_df.filter("before.status <> status").select(
        "participant",
        "marker",
        "biopsy_date",
        previous_date.alias("previous_date"),
        F.when(F.col("status") == POSITIVE, "gain")
        .otherwise("loss")
        .alias("direction"),
        days_between(previous_date, "biopsy_date").alias("days_between"),
    )


def variant_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reported variants gained, lost and retained since the previous sequenced biopsy.

    ``new_genes`` lists the genes that had no variant in the previous biopsy. To avoid collecting a
    biopsy's variants into an array, each variant is emitted for both its own biopsy and the next
    one, and the rows are matched in an aggregation.
    """
    calls_df = get_reported_calls(Study(spark, data_dir), SEQUENCE_VARIANTS).filter(
        all_not_null(LOCUS_COLUMNS)
    )
    variants_df = filter_valid_biopsy(calls_df, SEQUENCE_VARIANTS).select(
        *BIOPSY_KEY, *VARIANT_KEY
    )
    biopsies_df = order_by_time(["participant"], "biopsy_date").apply(
        variants_df.select(*BIOPSY_KEY).distinct(),
        lambda df, timeline: timeline.following(df, "next"),
    )
    expanded_df = join_on(variants_df, biopsies_df, BIOPSY_KEY).selectExpr(
        "participant",
        *VARIANT_KEY,
        """stack(2, biopsy_date, true, NULL, next.biopsy_date, false, biopsy_date)
           AS (biopsy_date, now, previous_date)""",
    )
    previous_date = F.max("previous_date").alias("previous_date")
    return (
        expanded_df.filter("biopsy_date IS NOT NULL")
        .groupBy(*BIOPSY_KEY, *VARIANT_KEY)
        .agg(F.max("now").alias("now"), previous_date)
        .groupBy(*BIOPSY_KEY, "gene")
        .agg(
            previous_date,
            F.expr("count_if(now AND previous_date IS NULL) AS gained"),
            F.expr("count_if(NOT now) AS lost"),
            F.expr("count_if(now AND previous_date IS NOT NULL) AS retained"),
        )
        .groupBy(*BIOPSY_KEY)
        .agg(
            previous_date,
            *(F.sum(name).alias(name) for name in ("gained", "lost", "retained")),
            F.expr(
                "sort_array(collect_list(IF(previous_date IS NULL, gene, NULL))) AS new_genes"
            ),
        )
        .filter("previous_date IS NOT NULL")
    )
