"""Participant-level jobs: latest known profile and cohort selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave import files
from oncoweave.functions.status import STANDARD_VOCABULARY, is_positive_or_negative
from oncoweave.functions.subtypes import TRIPLE_NEGATIVE
from oncoweave.operators.dedupe import last_non_null_value
from oncoweave.operators.joins import align_outer
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    VARIANT_PANEL,
    filter_valid_biopsy,
    filter_valid_participant,
    get_reported_calls,
)
from oncoweave.plans.views.statuses import (
    RECEPTOR_COLUMNS,
    RECEPTORS,
    pivot_statuses,
    typed_biopsies,
)
from oncoweave.sinks.tables import publish_table
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    COHORT_MEMBERS,
    COPY_NUMBER_CALLS,
    GENE,
    MARKER,
    RECEPTOR_RESULTS,
    SEQUENCE_VARIANTS,
)
from oncoweave.workspace import resolve_output_folder


def latest_participant_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each participant's latest known receptor statuses and the panel genes ever mutated.

    Each status comes from the latest biopsy where it is Positive or Negative, so the three may come
    from different dates. ``biopsies`` counts the biopsies with any marker result or variant call.
    """
    study = Study(spark, data_dir)
    results = filter_valid_biopsy(study.read(RECEPTOR_RESULTS), RECEPTOR_RESULTS)
    results = study.lookups.label(results, "marker_id", MARKER, "marker")
    recoded = results.withColumn("status", STANDARD_VOCABULARY.recode("status"))

    calls = filter_valid_biopsy(study.read(SEQUENCE_VARIANTS), SEQUENCE_VARIANTS)
    genes = sorted(VARIANT_PANEL)
    mutation_flags = (
        study.lookups.label(calls, "gene_id", GENE, "gene")
        .groupBy(*BIOPSY_KEY)
        .agg(
            *(
                F.max(F.col("reported") & (F.col("gene") == gene)).alias(gene)
                for gene in genes
            )
        )
    )

    latest_statuses = [
        last_non_null_value(
            F.when(is_positive_or_negative(name), F.col(name)), "biopsy_date"
        ).alias(name)
        for name in RECEPTOR_COLUMNS
    ]
    mutated_genes = F.array(*(F.when(F.max(gene), gene) for gene in genes))
    biopsies = align_outer(
        [pivot_statuses(recoded, RECEPTORS), mutation_flags], BIOPSY_KEY
    )
    return biopsies.groupBy("participant").agg(
        F.count("*").alias("biopsies"),
        F.max("biopsy_date").alias("latest_date"),
        *latest_statuses,
        F.array_compact(mutated_genes).alias("mutated_genes"),
    )


def select_cohort(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cohort: str = "brca_triple_negative",
    subtype: str = TRIPLE_NEGATIVE,
    with_variant_in: Sequence[str] = ("BRCA1", "BRCA2"),
    without_gain_in: Sequence[str] = ("ERBB2",),
) -> DataFrame:
    """Select participants by latest known subtype, a required variant and an excluded gain.

    All reported calls are considered, including undated and superseded ones. The id list is written
    to the ``selection`` subfolder, which ``cohort_summary_reports`` accepts as ``members_dir``.
    """
    study = Study(spark, data_dir)
    latest_subtypes = (
        typed_biopsies(study)
        .groupBy("participant")
        .agg(
            F.max("biopsy_date").alias("subtype_date"),
            F.max_by(F.col("subtype") == subtype, "biopsy_date").alias("fits"),
        )
    )
    carriers = (
        filter_valid_participant(
            get_reported_calls(study, SEQUENCE_VARIANTS, with_variant_in)
        )
        .groupBy("participant")
        .agg(F.sort_array(F.collect_set("gene")).alias("genes"))
    )
    calls = get_reported_calls(study, COPY_NUMBER_CALLS, without_gain_in)
    excluded = filter_valid_participant(
        calls.filter("copy_number_result = 'Gain'")
    ).select("participant")
    members = (
        latest_subtypes.filter("fits")
        .join(carriers, "participant")
        .join(excluded.distinct(), "participant", "left_anti")
        .select(
            F.col("participant").cast("string").alias("participant_id"),
            F.lit(cohort).alias("cohort"),
            "subtype_date",
            "genes",
        )
    )
    folder = files.join(
        resolve_output_folder(spark, output_dir, "select_cohort"), "selection"
    )
    return publish_table(members, folder, COHORT_MEMBERS.name).selectExpr(
        "bigint(participant_id) AS participant", "subtype_date", "genes"
    )
