"""Frequency and co-occurrence statistics for genes and variants."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oncoweave.functions.text import text_array
from oncoweave.operators.columns import all_not_null
from oncoweave.operators.itemsets import frequent_itemsets
from oncoweave.plans.views.alterations import participant_alterations
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    LOCUS_COLUMNS,
    VARIANT_KEY,
    filter_valid_biopsy,
    filter_valid_participant,
    get_reported_calls,
)
from oncoweave.plans.views.statuses import typed_biopsies
from oncoweave.sources.study import Study
from oncoweave.sources.tables import GENE, SEQUENCE_VARIANTS
from oncoweave.workspace import materialize_with_count


def gene_prevalence_by_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of sequenced biopsies with a reported variant, by subtype and gene."""
    study = Study(spark, data_dir)
    calls = filter_valid_biopsy(study.read(SEQUENCE_VARIANTS), SEQUENCE_VARIANTS)
    # The size of each collected set is bounded by the number of genes.
    tested_biopsies = (
        study.lookups.label(calls, "gene_id", GENE, "gene")
        .groupBy(*BIOPSY_KEY)
        .agg(F.expr("collect_set(IF(reported, gene, NULL)) AS genes"))
    )
    # Append a null gene to every biopsy so that each subtype's maximum count is its biopsy total.
    return (
        tested_biopsies.join(typed_biopsies(study), list(BIOPSY_KEY))
        .selectExpr("subtype", "explode(array_append(genes, NULL)) AS gene")
        .groupBy("subtype", "gene")
        .agg(F.count("*").alias("mutated"))
        .withColumn("tested", F.max("mutated").over(Window.partitionBy("subtype")))
        .filter("gene IS NOT NULL")
        .withColumn("prevalence", F.expr("mutated / tested"))
    )


def variant_hotspots(
    spark: SparkSession, data_dir: str, per_gene: int = 5, min_carriers: int = 2
) -> DataFrame:
    """Return the top somatic variants per gene, ranked by distinct participant count.

    ``share`` is relative to all participants with a complete somatic variant in the gene.
    """
    calls = _somatic_calls(Study(spark, data_dir)).filter(all_not_null(LOCUS_COLUMNS))
    carrier_count = F.count_distinct("participant")
    rank_window = Window.partitionBy("gene").orderBy(F.desc("carriers"), *LOCUS_COLUMNS)
    hotspots = (
        calls.groupBy(*VARIANT_KEY)
        .agg(carrier_count.alias("carriers"))
        .filter(F.col("carriers") >= min_carriers)
        .withColumn("hotspot_no", F.row_number().over(rank_window))
        .filter(F.col("hotspot_no") <= per_gene)
    )
    gene_counts = calls.groupBy("gene").agg(carrier_count.alias("gene_carriers"))
    return hotspots.join(gene_counts, "gene").selectExpr(
        "gene",
        "hotspot_no",
        *LOCUS_COLUMNS,
        "carriers",
        "carriers / gene_carriers AS share",
    )


def gene_cooccurrence(
    spark: SparkSession, data_dir: str, min_carriers: int = 3
) -> DataFrame:
    """Find gene pairs whose somatic mutations co-occur more or less often than expected by chance.

    The population is all participants with a somatic variant. The odds ratio adds 0.5 to each count.

    To avoid generating gene pairs per participant, each gene's row of the co-occurrence matrix is
    computed by summing its carriers' gene vectors, with partial aggregation before the shuffle.
    """
    grouped_calls = _somatic_calls(Study(spark, data_dir)).groupBy("participant")
    profiles, participant_count = materialize_with_count(
        grouped_calls.agg(F.collect_set("gene").alias("genes"))
    )
    gene_counts = (
        profiles.select(F.explode("genes").alias("gene")).groupBy("gene").count()
    )
    # Safe to collect: the row count is bounded by the number of genes, regardless of study size.
    carriers_by_gene = dict(gene_counts.collect())
    genes = sorted(carriers_by_gene) or [""]
    encoder = CountVectorizerModel.from_vocabulary(
        genes, inputCol="genes", outputCol="profile"
    )
    matrix = (
        encoder.transform(profiles)
        .select(F.explode("genes").alias("gene_a"), "profile")
        .groupBy("gene_a")
        .agg(
            F.count("*").alias("n_a"),
            Summarizer.numNonZeros(F.col("profile")).alias("together"),
        )
    )
    totals = text_array([str(carriers_by_gene.get(gene, 0)) for gene in genes]).cast(
        "array<bigint>"
    )
    return (
        matrix.select("gene_a", "n_a", F.posexplode(vector_to_array("together")))
        .select(
            "gene_a",
            F.get(text_array(genes), "pos").alias("gene_b"),
            F.col("col").cast("long").alias("n_both"),
            "n_a",
            F.get(totals, "pos").alias("n_b"),
        )
        .filter((F.col("gene_a") < F.col("gene_b")) & (F.col("n_both") >= min_carriers))
        .selectExpr(
            "gene_a",
            "gene_b",
            "n_both",
            "n_a - n_both AS n_only_a",
            "n_b - n_both AS n_only_b",
            f"{participant_count} - n_a - n_b + n_both AS n_neither",
        )
        .withColumn(
            "odds_ratio",
            F.expr(
                "(n_both + .5D) * (n_neither + .5D) / ((n_only_a + .5D) * (n_only_b + .5D))"
            ),
        )
    )


def frequent_alteration_sets(
    spark: SparkSession,
    data_dir: str,
    min_participants: int = 10,
    min_support: float = 0.01,
) -> DataFrame:
    """Find all frequent itemsets of two or more gene alterations across participants.

    An itemset must meet both ``min_participants`` and ``min_support``, a fraction of all
    participants with an alteration. Its items are sorted in ascending order and joined by ``;``.
    """
    profiles, participant_count = materialize_with_count(
        participant_alterations(Study(spark, data_dir))
    )
    min_count = max(
        min_participants, math.ceil(Fraction(str(min_support)) * participant_count), 1
    )
    itemsets = frequent_itemsets(profiles, "alterations", min_count)
    return itemsets.filter("size(alterations) > 1").selectExpr(
        "array_join(alterations, ';') AS alterations",
        "size(alterations) AS set_size",
        "count AS participants",
        f"count / {participant_count} AS support",
    )


def _somatic_calls(study: Study) -> DataFrame:
    calls = get_reported_calls(study, SEQUENCE_VARIANTS).filter(
        "result_type = 'Somatic'"
    )
    return filter_valid_participant(calls)
