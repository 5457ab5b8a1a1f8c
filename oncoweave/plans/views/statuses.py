"""Marker statuses and subtype per biopsy.

A biopsy's *status* for a marker is the recoded status of its latest result, even if that is null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from oncoweave.functions.names import identifier
from oncoweave.functions.status import STANDARD_VOCABULARY
from oncoweave.functions.subtypes import Receptors
from oncoweave.operators.columns import filter_any_not_null
from oncoweave.operators.dedupe import keep_last
from oncoweave.operators.pivot import Cell, pivot_cells
from oncoweave.plans.views.observations import (
    BIOPSY_KEY,
    MARKER_PANEL,
    Members,
    get_marker_results,
)
from oncoweave.sources.study import Study

RECEPTORS = ("ER", "PR", "HER2")
RECEPTOR_COLUMNS = tuple(map(identifier, RECEPTORS))
RESULT_KEY = (*BIOPSY_KEY, "marker")


def get_recoded_results(
    study: Study, panel: Sequence[str] | None = None, members: Members | None = None
) -> DataFrame:
    """Return the results that have a valid biopsy key and marker, with ``status`` recoded."""
    results = get_marker_results(study, panel, members)
    return results.withColumn("status", STANDARD_VOCABULARY.recode("status"))


def get_long_statuses(study: Study, panel: Sequence[str] | None = None) -> DataFrame:
    """Return the latest ``status`` per biopsy and ``marker``, with its source ``row_ord``."""
    results = get_recoded_results(study, panel).select(*RESULT_KEY, "status", "row_ord")
    return keep_last(results, RESULT_KEY)


def get_wide_statuses(
    study: Study, panel: Sequence[str] = RECEPTORS, members: Members | None = None
) -> DataFrame:
    """Return one row per biopsy with any ``panel`` status, and a column per marker, e.g. ``er``."""
    wide_df = pivot_statuses(get_recoded_results(study, panel, members), panel)
    return filter_any_not_null(wide_df, map(identifier, panel))


def pivot_statuses(results: DataFrame, panel: Sequence[str]) -> DataFrame:
    """Pivot ``results`` to one row per biopsy, with the latest ``status`` of each panel marker."""
    cells = [Cell(identifier(marker), marker, "status") for marker in panel]
    return pivot_cells(results, BIOPSY_KEY, "marker", cells)


def get_classified_biopsies(study: Study, members: Members | None = None) -> DataFrame:
    """Return the statuses and ``subtype`` of every biopsy with a status in the default panel.

    If ``members`` is given, other participants' results are filtered out before the shuffle.
    """
    statuses = get_wide_statuses(study, sorted(MARKER_PANEL), members)
    return statuses.withColumn("subtype", Receptors().subtype())


def typed_biopsies(study: Study) -> DataFrame:
    """Return the biopsies whose ``subtype`` is known, that is, not Undetermined."""
    subtypes = get_wide_statuses(study).select(
        *BIOPSY_KEY, Receptors().known_subtype().alias("subtype")
    )
    return subtypes.filter("subtype IS NOT NULL")
