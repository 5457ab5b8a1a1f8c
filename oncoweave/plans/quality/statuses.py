"""Data quality checks for marker statuses: unmapped values, conflicts and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.keys import participant_number
from oncoweave.functions.status import (
    NEGATIVE,
    POSITIVE,
    STANDARD_VOCABULARY,
    Vocabulary,
)
from oncoweave.functions.text import closest_term
from oncoweave.plans.views.statuses import (
    RESULT_KEY,
    get_long_statuses,
    get_recoded_results,
)
from oncoweave.sources.study import Study
from oncoweave.sources.tables import RECEPTOR_RESULTS


def unmapped_status_values(
    spark: SparkSession,
    data_dir: str,
    max_edits: int = 2,
    vocabulary: Vocabulary = STANDARD_VOCABULARY,
) -> DataFrame:
    """List status values not in the vocabulary, suggesting the closest term by edit distance."""
    terms = [*vocabulary.positive, *vocabulary.negative]
    results = Study(spark, data_dir).read(RECEPTOR_RESULTS).filter("status IS NOT NULL")
    return (
        results.filter(~F.col("status").isin(*terms, *vocabulary.missing))
        .groupBy("status")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct(participant_number("participant_id")).alias(
                "participants"
            ),
        )
        .withColumn("suggestion", closest_term("status", terms, max_edits))
    )


def conflicting_marker_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """List biopsy markers with both positive and negative results, and their latest status."""
    status = F.col("status")
    positive_count = F.count_if(status == POSITIVE)
    negative_count = F.count_if(status == NEGATIVE)
    return (
        get_recoded_results(Study(spark, data_dir))
        .groupBy(*RESULT_KEY)
        .agg(
            positive_count.alias("positive_rows"),
            negative_count.alias("negative_rows"),
            (F.count("*") - positive_count - negative_count).alias("other_rows"),
            F.max_by("status", "row_ord").alias("final_status"),
            F.max("row_ord").alias("final_row"),
        )
        .filter("positive_rows > 0 AND negative_rows > 0")
    )


def marker_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute status counts and the positive rate of current results per marker and year."""
    status = F.col("status")
    is_missing = status.isNull() | status.isin(*STANDARD_VOCABULARY.missing)
    return (
        get_long_statuses(Study(spark, data_dir))
        .groupBy("marker", F.year("biopsy_date").alias("biopsy_year"))
        .agg(
            F.count("*").alias("results"),
            F.count_if(status == POSITIVE).alias("positive"),
            F.count_if(status == NEGATIVE).alias("negative"),
            F.count_if(is_missing).alias("missing"),
        )
        .selectExpr(
            "*",
            "results - positive - negative - missing AS unmapped",
            "try_divide(positive, positive + negative) AS positive_rate",
        )
    )
