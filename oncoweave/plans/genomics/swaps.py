"""Detect swapped or mislabeled samples using germline variants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.operators.columns import all_not_null
from oncoweave.operators.similarity import find_similar_sets
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    LOCUS_COLUMNS,
    VARIANT_KEY,
    filter_valid_biopsy,
    filter_by_gene,
)
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SEQUENCE_VARIANTS


def sample_swap_candidates(
    spark: SparkSession,
    data_dir: str,
    min_similarity: float = 0.6,
    min_variants: int = 4,
) -> DataFrame:
    """Find biopsies from different participants with nearly identical germline variants.

    A biopsy's fingerprint is its set of complete germline variants, reported or not, and must have
    at least ``min_variants`` entries. Every pair with a Jaccard similarity of at least
    ``min_similarity`` is returned. Variants are compared by a 64-bit hash.
    """
    study = Study(spark, data_dir)
    germline_calls = study.read(SEQUENCE_VARIANTS).filter("result_type = 'Germline'")
    complete_calls = filter_by_gene(germline_calls, study.lookups).filter(
        all_not_null(LOCUS_COLUMNS)
    )
    variant_hashes = filter_valid_biopsy(complete_calls, SEQUENCE_VARIANTS).select(
        *BIOPSY_KEY, F.xxhash64(*VARIANT_KEY)
    )
    pairs = find_similar_sets(
        variant_hashes.toDF("owner", "set_id", "item"), min_similarity, min_variants
    )
    return pairs.selectExpr(
        "owner_a AS participant_a",
        "set_id_a AS date_a",
        "owner_b AS participant_b",
        "set_id_b AS date_b",
        "int(shared) AS shared",
        "similarity",
    )
