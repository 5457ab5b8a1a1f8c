"""Single-pass approximate aggregations over all variant calls using fixed-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.operators.columns import all_not_null
from oncoweave.operators.sketches import HLL_PRECISION, tree_aggregate
from oncoweave.plans.views.observations import (
    LOCUS_COLUMNS,
    VARIANT_KEY,
    filter_valid_biopsy,
    filter_by_gene,
    get_reported_calls,
)
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SEQUENCE_VARIANTS
from oncoweave.workspace import resolve_output_folder


def approx_gene_carriers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct participants with a reported variant by gene, per year and for ``all``.

    One HLL sketch per gene and year is written to ``carrier_sketches.parquet``, which lets
    :func:`estimate_carriers_between` query any year range without rescanning the calls.
    """
    calls = get_reported_calls(Study(spark, data_dir), SEQUENCE_VARIANTS)
    yearly_sketches = (
        filter_valid_biopsy(calls, SEQUENCE_VARIANTS)
        .groupBy("gene", F.year("biopsy_date").alias("year"))
        .agg(
            F.count("*").alias("call_rows"),
            F.hll_sketch_agg("participant", HLL_PRECISION).alias("carriers"),
        )
    )
    folder = resolve_output_folder(spark, output_dir, "approx_gene_carriers")
    sketches = publish_table(yearly_sketches, folder, "carrier_sketches")
    period_sketches = sketches.selectExpr(
        "*", "explode(array(string(year), 'all')) AS period"
    )
    return _merge_sketches(period_sketches, "gene", "period")


def estimate_carriers_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate the number of distinct carriers per gene over an inclusive year range."""
    return _merge_sketches(
        sketches.filter(F.col("year").between(first_year, last_year)), "gene"
    )


def approx_allele_fraction_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of allele fractions per gene and result type.

    Fractions outside [0, 1] are excluded. The rank error is at most 0.2% of the group size.
    """
    study = Study(spark, data_dir)
    calls = filter_by_gene(study.read(SEQUENCE_VARIANTS), study.lookups)
    return (
        calls.filter("result_type IS NOT NULL AND allele_fraction BETWEEN 0 AND 1")
        .groupBy("gene", "result_type")
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx("allele_fraction", [0.1, 0.5, 0.9], accuracy=500).alias(
                "q"
            ),
        )
        .selectExpr(
            "gene", "result_type", "n", "q[0] AS p10", "q[1] AS p50", "q[2] AS p90"
        )
    )


def approx_frequent_variants(
    spark: SparkSession, data_dir: str, min_share: float = 0.001
) -> DataFrame:
    """Find the most frequently called variants as candidate artifacts or common variants.

    Every variant accounting for at least ``min_share`` of all complete calls is returned.
    Frequencies are never underestimated, and are overestimated by less than ``min_share / 2``.
    Only sketches are shuffled.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError("min_share must lie between 0.0001 and 1")
    study = Study(spark, data_dir)
    calls = filter_by_gene(study.read(SEQUENCE_VARIANTS), study.lookups).filter(
        all_not_null(LOCUS_COLUMNS)
    )
    variants = calls.select(*VARIANT_KEY)
    # A sketch that tracks m items overestimates by at most 3.5 / m of all rows.
    max_tracked = math.ceil(10 / min_share)
    top_k = math.ceil(2 / min_share)
    sketch = tree_aggregate(
        variants.select(F.to_json(F.struct("*")).alias("item")),
        partial=[
            "count(1) AS calls",
            f"approx_top_k_accumulate(item, {max_tracked}) AS sketch",
        ],
        final=[
            "sum(calls) AS calls",
            f"approx_top_k_combine(sketch, {max_tracked}) AS sketch",
        ],
    )
    return (
        sketch.selectExpr("calls", f"inline(approx_top_k_estimate(sketch, {top_k}))")
        .filter(F.col("count") / F.col("calls") >= min_share)
        .select(F.from_json("item", variants.schema).alias("variant"), "count")
        .selectExpr("variant.*", "count AS rows_estimate")
    )


def _merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
    return sketches.groupBy(*keys).agg(
        F.sum("call_rows").alias("call_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("carriers")).alias("carriers_estimate"),
    )
