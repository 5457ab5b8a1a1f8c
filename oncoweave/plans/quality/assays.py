"""Coverage and concordance checks across the three assays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncoweave.functions.status import is_positive_or_negative
from oncoweave.operators.dedupe import keep_last
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    count_assay_rows,
    filter_valid_biopsy,
    get_reported_calls,
)
from oncoweave.plans.views.statuses import get_wide_statuses
from oncoweave.sources.study import Study
from oncoweave.sources.tables import COPY_NUMBER_CALLS


def assay_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count biopsies by year and available assays, matching on the exact biopsy date and time."""
    coverage_groups = count_assay_rows(Study(spark, data_dir)).groupBy(
        F.expr("year(biopsy_date) AS biopsy_year"),
        F.expr("marker_rows > 0 AS has_markers"),
        F.expr("copy_number_rows > 0 AS has_copy_numbers"),
        F.expr("variant_rows > 0 AS has_variants"),
    )
    return coverage_groups.agg(
        F.count("*").alias("biopsies"),
        F.count_distinct("participant").alias("participants"),
    )


def her2_erbb2_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate HER2 staining against the copy number of its gene, ERBB2, in the same biopsy.

    ``share`` sums to 1 within each HER2 status.
    """
    study = Study(spark, data_dir)
    her2_statuses = get_wide_statuses(study, ["HER2"]).filter(
        is_positive_or_negative("her2")
    )
    calls = filter_valid_biopsy(
        get_reported_calls(study, COPY_NUMBER_CALLS, ["ERBB2"]), COPY_NUMBER_CALLS
    )
    latest_calls = keep_last(calls, BIOPSY_KEY).filter("copy_number_result IS NOT NULL")
    status_total = F.sum("biopsies").over(Window.partitionBy("her2_status"))
    return (
        her2_statuses.join(latest_calls, list(BIOPSY_KEY))
        .groupBy(
            F.expr("her2 AS her2_status"), F.expr("copy_number_result AS erbb2_result")
        )
        .agg(F.count("*").alias("biopsies"))
        .withColumn("share", F.col("biopsies") / status_total)
    )
