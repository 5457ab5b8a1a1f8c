"""Extracts that pivot one assay or join several, using captions as column names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oncoweave.functions.subtypes import Receptors
from oncoweave.operators import dedupe, joins
from oncoweave.operators.columns import rename_columns
from oncoweave.operators.pivot import pivot_last
from oncoweave.plans.genomics.calls import VARIANT_VALUE_COLUMNS, decoded_variants
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    COPY_NUMBER_PANEL,
    MARKER_PANEL,
    VARIANT_PANEL,
    get_latest_copy_numbers,
    get_marker_results,
)
from oncoweave.plans.views.statuses import RECEPTORS, RESULT_KEY, get_long_statuses
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SEQUENCE_VARIANTS


def last_non_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null raw status and last non-null percentage per biopsy and marker."""
    results = get_marker_results(Study(spark, data_dir))
    return dedupe.last_non_null(results, RESULT_KEY, ["status", "percent_stained"])


def pivot_single(
    spark: SparkSession, data_dir: str, panel: Sequence[str] = MARKER_PANEL
) -> DataFrame:
    """Pivot to one row per biopsy with a status column per marker, such as ``Ki-67``."""
    return _marker_table(Study(spark, data_dir), panel)


def pivot_multi(
    spark: SparkSession, data_dir: str, panel: Sequence[str] = VARIANT_PANEL
) -> DataFrame:
    """One row per biopsy with three columns for each gene, such as ``TP53 Result Type``."""
    return _variant_table(Study(spark, data_dir), panel)


def sort_columns(
    spark: SparkSession,
    data_dir: str,
    panel: Sequence[str] = COPY_NUMBER_PANEL,
    ascending: bool = False,
) -> DataFrame:
    """Pivot to one row per biopsy with a copy-number column per gene, sorting columns by name."""
    return _copy_number_table(Study(spark, data_dir), panel, ascending)


def classify_subtype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each biopsy's ``ER``, ``HER2`` and ``PR`` statuses and the derived ``Subtype``."""
    receptors = _marker_table(Study(spark, data_dir), RECEPTORS)
    return receptors.withColumn("Subtype", Receptors(*RECEPTORS).subtype())


def align_outer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outer join the three wide assay tables, leaving nulls where a biopsy lacks an assay."""
    study = Study(spark, data_dir)
    tables = [
        _marker_table(study, MARKER_PANEL),
        _copy_number_table(study, COPY_NUMBER_PANEL, ascending=True),
        _variant_table(study, VARIANT_PANEL),
    ]
    return joins.align_outer(tables, BIOPSY_KEY)


def _marker_table(study: Study, panel: Sequence[str]) -> DataFrame:
    return pivot_last(
        get_long_statuses(study, panel), BIOPSY_KEY, "marker", panel, ["status"]
    )


def _copy_number_table(
    study: Study, panel: Sequence[str], ascending: bool
) -> DataFrame:
    calls = get_latest_copy_numbers(study, panel)
    return pivot_last(
        calls, BIOPSY_KEY, "gene", panel, ["copy_number_result"], ascending=ascending
    )


def _variant_table(study: Study, panel: Sequence[str]) -> DataFrame:
    captions = {
        name: SEQUENCE_VARIANTS.describe(name).caption for name in VARIANT_VALUE_COLUMNS
    }
    calls = rename_columns(decoded_variants(study, panel), captions)
    return pivot_last(calls, BIOPSY_KEY, "gene", panel, list(captions.values()))
