"""Gene alterations, such as ``TP53 variant``, ``ERBB2 Gain`` and ``CDKN2A Loss``.

There are at most three per gene, so the size of an alteration set is bounded by the gene list,
regardless of how many calls a participant has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.operators.filters import filter_reported
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    filter_valid_biopsy,
    filter_valid_participant,
)
from oncoweave.sources.study import Study
from oncoweave.sources.tables import COPY_NUMBER_CALLS, GENE, SEQUENCE_VARIANTS


def get_alteration_calls(study: Study) -> DataFrame:
    """Return every reported call with its raw keys and its ``alteration`` (null if it has none)."""
    common_columns = ("participant_id", "collection_date", "gene_id")
    variants = filter_reported(study.read(SEQUENCE_VARIANTS)).selectExpr(
        *common_columns, "'variant' AS kind"
    )
    copy_numbers = filter_reported(study.read(COPY_NUMBER_CALLS)).selectExpr(
        *common_columns,
        "IF(copy_number_result IN ('Gain', 'Loss'), copy_number_result, NULL) AS kind",
    )
    calls = study.lookups.label(
        variants.unionByName(copy_numbers), "gene_id", GENE, "gene"
    )
    alteration_expr = "gene || ' ' || kind AS alteration"
    return calls.selectExpr("participant_id", "collection_date", alteration_expr)


def participant_alterations(study: Study) -> DataFrame:
    """Return the sorted, distinct ``alterations`` of each participant who has at least one."""
    calls = filter_valid_participant(
        get_alteration_calls(study).filter("alteration IS NOT NULL")
    )
    return _collect_alterations(calls, "participant")


def get_biopsy_alterations(study: Study) -> DataFrame:
    """Return the sorted, possibly empty ``alterations`` of each biopsy with a reported call."""
    return _collect_alterations(
        filter_valid_biopsy(get_alteration_calls(study), SEQUENCE_VARIANTS), *BIOPSY_KEY
    )


def _collect_alterations(calls: DataFrame, *keys: str) -> DataFrame:
    return calls.groupBy(*keys).agg(
        F.sort_array(F.collect_set("alteration")).alias("alterations")
    )
