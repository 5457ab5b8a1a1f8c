"""Tumor subtype classification, audits and summary statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncoweave.errors import DataQualityError
from oncoweave.functions.subtypes import Receptors
from oncoweave.operators.sequences import Ordering
from oncoweave.plans.views.observations import BIOPSY_KEY, get_cohort_memberships
from oncoweave.plans.views.statuses import (
    RECEPTOR_COLUMNS,
    get_classified_biopsies,
    get_wide_statuses,
)
from oncoweave.sources.study import Study
from oncoweave.workspace import materialize_with_metrics


def classify_biopsy_subtypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each biopsy's six marker statuses into columns and classify its tumor subtype."""
    return get_classified_biopsies(Study(spark, data_dir))


def classify_receptor_group(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Classify each biopsy as HER2, HR Positive or Triple Negative, in that order of precedence.

    A biopsy that fits none has a null group, or fails the job if ``strict``.
    """
    statuses = get_wide_statuses(Study(spark, data_dir))
    classified = statuses.withColumn("receptor_group", Receptors().receptor_group())
    if strict:
        classified, metrics = materialize_with_metrics(
            classified, open=F.expr("count_if(receptor_group IS NULL)")
        )
        if metrics["open"]:
            raise DataQualityError(f"{metrics['open']} biopsies fit no receptor group")
    return classified


def audit_unclassified(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the biopsies behind the main report's warning about too little information.

    These are neither ER or PR positive nor triple negative.
    """
    biopsies = get_classified_biopsies(Study(spark, data_dir))
    return biopsies.filter(Receptors().lacks_information()).select(
        *BIOPSY_KEY, *RECEPTOR_COLUMNS
    )


def subtype_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count biopsies and participants per cohort, year and subtype, plus an ``all`` period rollup.

    ``share`` is the subtype's fraction of the biopsies in that cohort and period.
    """
    study = Study(spark, data_dir)
    # Pre-aggregate to a few rows per participant and year before joining with the cohorts.
    participant_counts = (
        get_classified_biopsies(study)
        .selectExpr("*", "explode(array(string(year(biopsy_date)), 'all')) AS period")
        .groupBy("participant", "period", "subtype")
        .count()
    )
    period_total = F.sum("biopsies").over(Window.partitionBy("cohort", "period"))
    return (
        participant_counts.join(get_cohort_memberships(study), "participant")
        .groupBy("cohort", "period", "subtype")
        .agg(F.sum("count").alias("biopsies"), F.count("*").alias("participants"))
        .withColumn("share", F.col("biopsies") / period_total)
    )


def stratified_review_sample(
    spark: SparkSession, data_dir: str, size: int = 50
) -> DataFrame:
    """Deterministically sample ``size`` biopsies per subtype for manual review of the rules.

    Selects the lowest SHA-256 hashes of ``<participant>|<date>``, so the sample is independent of
    row order and largely stable as the study grows. For sizes up to 1,000 (by default), Spark's
    window group limit keeps only each task's top rows; larger samples are ranked in segments.
    """
    biopsies = get_classified_biopsies(Study(spark, data_dir))
    key_hash = F.expr("sha2(concat(participant, '|', string(biopsy_date)), 256)")
    if size <= int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        sample_rank = F.row_number().over(
            Window.partitionBy("subtype").orderBy(key_hash)
        )
        ranked = biopsies.withColumn("draw_no", sample_rank)
    else:
        ranked = Ordering(["subtype"], "ticket", F.substring("ticket", 1, 4)).apply(
            biopsies.withColumn("ticket", key_hash),
            lambda df, ordering: ordering.running_count(df, "draw_no"),
        )
    sampled = ranked.filter(F.col("draw_no") <= size).withColumn(
        "draw_no", F.expr("int(draw_no)")
    )
    stratum_sizes = biopsies.groupBy("subtype").agg(F.count("*").alias("stratum_size"))
    return sampled.join(F.broadcast(stratum_sizes), "subtype").select(
        "subtype", "draw_no", *BIOPSY_KEY, "stratum_size"
    )
