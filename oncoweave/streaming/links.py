"""Incrementally link libraries to receptor results as libraries, specimens and results arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.operators.columns import all_not_null, stack_tables
from oncoweave.operators.linking import Linkage
from oncoweave.plans.linkage.links import (
    LIBRARY_COLUMNS,
    LINK_CAPTIONS,
    RAW_KEYS,
    RESULT_COLUMNS,
    SPECIMEN_COLUMNS,
    filter_libraries,
    prepare_results_for_linkage,
)
from oncoweave.sinks.store import Store
from oncoweave.sources.study import Study
from oncoweave.sources.tables import RECEPTOR_RESULTS, SEQUENCING_LIBRARIES, SPECIMENS
from oncoweave.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_store,
)
from oncoweave.workspace import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    resolve_output_folder,
)

_JOIN_SIDE_COLUMNS = {
    "libraries": LIBRARY_COLUMNS,
    "specimens": SPECIMEN_COLUMNS,
    "results": RESULT_COLUMNS,
}
# Maps each stored table to its join side and the join key used to match incoming rows.
_TABLES = {
    "libraries": ("libraries", "specimen_id"),
    "libraries_by_owner": ("libraries", "participant_id"),
    "specimens": ("specimens", "specimen_id"),
    "results": ("results", "participant_id"),
}
_LINKAGE = Linkage(*RAW_KEYS)


def stream_link_samples(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    library_type: str | None = "Exome",
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append each link to the ``links`` table once its library, specimen and result have arrived.

    Join keys are compared as raw strings, and null keys never match. The three rows may arrive in
    any order and years apart, so they are persisted in tables. A stream-stream join could neither
    expire their state nor split a hot key.
    """
    study = Study(spark, data_dir)
    libraries_df, specimens_df, results_df = (
        study.stream(table, pace.max_files)
        for table in (SEQUENCING_LIBRARIES, SPECIMENS, RECEPTOR_RESULTS)
    )
    streams_by_side = {
        "libraries": filter_libraries(libraries_df, study.lookups, library_type),
        "specimens": specimens_df.select(*SPECIMEN_COLUMNS),
        "results": prepare_results_for_linkage(results_df, study.lookups),
    }
    stream_df = stack_tables(
        _tag_join_side(side, df) for side, df in streams_by_side.items()
    )
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_link_samples")
    )
    store.require_setting("library_type", library_type or "")
    write_stream_to_store(stream_df, store, partial(_add_links, store), pace)
    return store.read("links")


def _tag_join_side(side: str, df: DataFrame) -> DataFrame:
    join_keys = [key for key in RAW_KEYS if key in _JOIN_SIDE_COLUMNS[side]]
    return df.filter(all_not_null(join_keys)).withColumn("side", F.lit(side))


def _add_links(store: Store, batch: DataFrame) -> None:
    """Deduplicate the batch against the store, then append its new rows and the resulting links."""
    batch, metrics = materialize_with_metrics(
        batch.distinct(), sides=F.collect_set("side")
    )
    snapshot = Store(store.spark, store.folder)
    sides = list(_JOIN_SIDE_COLUMNS) if snapshot.is_new else metrics["sides"]

    def append_new_rows(side: str) -> DataFrame:
        df = batch.filter(F.col("side") == side).select(*_JOIN_SIDE_COLUMNS[side])
        df = store.unseen(side, df, _JOIN_SIDE_COLUMNS[side])
        for table, (table_side, join_key) in _TABLES.items():
            if table_side == side:
                df = store.append(table, df, bucket_by=[join_key])
        return df

    deltas = dict(
        zip(
            sides,
            run_concurrently(
                store.spark, [partial(append_new_rows, side) for side in sides]
            ),
        )
    )
    if deltas:
        links_df = (
            _LINKAGE.link(**deltas)
            if snapshot.is_new
            else _compute_new_links(store, snapshot, deltas)
        )
        store.append("links", links_df.select(*LINK_CAPTIONS))


def _compute_new_links(
    store: Store, snapshot: Store, deltas: dict[str, DataFrame]
) -> DataFrame:
    """Compute new links by joining each side's new rows to the stored tables.

    A link combines one distinct row from each side and is new if any of the three rows is new.
    To avoid duplicates, preceding sides are read from the pre-batch ``snapshot``, so each link is
    emitted only for the first side that contributes a new row.
    """

    def read_matching_rows(source: Store, table: str, df: DataFrame) -> DataFrame:
        return materialize(source.related(table, df, [_TABLES[table][1]]))

    def join_delta(side: str) -> DataFrame:
        delta_df = deltas[side]
        table = "libraries" if side == "specimens" else "libraries_by_owner"
        libraries_df = (
            delta_df
            if side == "libraries"
            else read_matching_rows(snapshot, table, delta_df)
        )
        if side == "results":
            return _LINKAGE.link(
                libraries_df,
                read_matching_rows(snapshot, "specimens", libraries_df),
                delta_df,
            )
        specimens_df = (
            delta_df
            if side == "specimens"
            else read_matching_rows(store, "specimens", libraries_df)
        )
        return _LINKAGE.link(
            libraries_df,
            specimens_df,
            read_matching_rows(store, "results", libraries_df),
        )

    return stack_tables(
        run_concurrently(store.spark, [partial(join_delta, side) for side in deltas])
    )
