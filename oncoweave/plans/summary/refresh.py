"""Incrementally refresh a stored main report by merging in new rows."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.plans.summary.builder import SummaryBuilder
from oncoweave.plans.summary.settings import SummarySettings
from oncoweave.plans.views.observations import BIOPSY_KEY
from oncoweave.sinks.store import Store
from oncoweave.sources.arrivals import NewFileBatch
from oncoweave.sources.study import Study
from oncoweave.sources.tables import OBSERVATION_TABLES
from oncoweave.workspace import materialize, resolve_output_folder

_SOURCE_ROW_COLUMNS = (*BIOPSY_KEY, "attribute", "row_ord")


class StoredSummary:
    """Maintains the main report in a store's ``summary`` table.

    Report rows carry no source lineage, and a late-arriving row can be older than one already
    merged. The store therefore also keeps the long-format ``observations``, from which the biopsies
    affected by a load are rebuilt. Merges are idempotent: each source row is stored only once.
    """

    def __init__(self, store: Store, builder: SummaryBuilder):
        store.require_setting("summary", json.dumps(asdict(builder.settings)))
        self._store = store
        self._builder = builder

    def merge(self, observations: DataFrame) -> None:
        """Upsert or delete biopsies affected by new ``observations``. Must run inside a load."""
        store, builder = self._store, self._builder
        is_initial_load = not store.has_table("observations")
        if not is_initial_load:
            observations = store.unseen(
                "observations", materialize(observations), _SOURCE_ROW_COLUMNS
            )
        affected_df = store.append("observations", observations, bucket_by=BIOPSY_KEY)
        if not is_initial_load:
            affected_df = store.related("observations", affected_df, BIOPSY_KEY)
        store.merge(
            "summary",
            builder.pivot(affected_df),
            BIOPSY_KEY,
            deleted=~builder.has_values(),
        )

    def read(self) -> DataFrame:
        return self._store.read("summary")


def incremental_summary_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2023-01-01", "2024-01-01"),
    settings: SummarySettings | None = None,
) -> DataFrame:
    """Merge newly entered results into a stored main report, and return that report.

    Each run ingests all unprocessed files, so late-arriving rows are merged regardless of their
    entry time. ``cutoffs`` are ISO dates that split the new rows into loads by ``entered_at``; rows
    with a null entry time go in the first load. Completed loads are recorded in the output folder,
    so an interrupted run resumes at the first incomplete one.
    """
    study = Study(spark, data_dir)
    builder = SummaryBuilder.for_study(study, settings)
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "incremental_summary_refresh")
    )
    summary = StoredSummary(store, builder)
    batch = NewFileBatch(
        store, {table.name: study.path(table) for table in OBSERVATION_TABLES}
    )
    if not batch.digest and not store.is_new:
        return summary.read()

    batch_dfs = {
        assay.table: study.read(assay.table, batch.paths(assay.table.name))
        for assay in builder.layout.assays
    }
    bounds = [None, *sorted(set(map(date.fromisoformat, cutoffs))), None]
    for start, end in pairwise(bounds):
        load_name = f"files {batch.digest}, entered {start or ''}..{end or ''}"
        if load_name in store.loads:
            continue
        predicate = _entered_between(start, end)
        load_dfs = {table: df.filter(predicate) for table, df in batch_dfs.items()}
        needs_merge = store.is_new or not all(df.isEmpty() for df in load_dfs.values())
        with store.load(load_name):
            if needs_merge:
                summary.merge(builder.observations(load_dfs.get))
            if end is None:
                batch.record()
    return summary.read()


def entered_before(cutoff: date) -> Column:
    """Return a predicate for rows entered before ``cutoff`` or with a null entry time."""
    entered_at = F.col("entered_at")
    return entered_at.isNull() | (
        entered_at < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    )


def _entered_between(start: date | None, end: date | None) -> Column:
    predicate = entered_before(end) if end else F.lit(True)
    return predicate & ~entered_before(start) if start else predicate
