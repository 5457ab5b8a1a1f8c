"""Upsert re-fetched marker rows into a stored table of current results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.operators.columns import all_not_null, stack_tables
from oncoweave.operators.lookups import Lookups
from oncoweave.plans.responses.ingest import responses_of
from oncoweave.plans.views.observations import (
    filter_valid_biopsy,
    filter_by_marker,
    with_typed_keys,
)
from oncoweave.plans.views.statuses import RESULT_KEY
from oncoweave.sinks.store import Store
from oncoweave.sources.arrivals import NewFileBatch
from oncoweave.sources.responses import (
    parse_responses,
    response_rows,
    row_value,
    get_invalid_responses,
)
from oncoweave.sources.study import Study
from oncoweave.sources.tables import MARKER, RECEPTOR_RESULTS, SAVED_RESPONSES
from oncoweave.workspace import run_concurrently, materialize, resolve_output_folder

# Keep the latest row per key from each side, so the result is independent of arrival order.
# Structs compare field by field with nulls first, so the maximum is the latest row.
_MERGE_SIDE_SCHEMAS = {
    "stored": "struct<row_ord: long, entered_at: timestamp_ntz, status: string>",
    "fetched": "struct<fetched_at: timestamp_ntz, response_id: long, row_no: int, status: string>",
}
_MERGE_ACTION_EXPR = """CASE
    WHEN stored IS NULL THEN 'inserted'
    WHEN fetched IS NULL OR stored.entered_at > fetched.fetched_at THEN 'kept'
    ELSE 'updated' END"""


def upsert_marker_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Upsert the marker rows from saved responses into the stored current results.

    The ``results`` table has one raw status per biopsy and marker. The latest fetched row takes
    precedence, unless the study's last row was entered after that fetch. ``action`` records whether
    a row was ``kept``, ``updated`` or ``inserted``. Invalid responses and fetched rows with a
    missing key go to the ``quarantine`` table.

    A rerun reads only the new files from either source and gives the same result as a full load.
    Each merge is atomic.
    """
    study = Study(spark, data_dir)
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "upsert_marker_results")
    )
    responses_path = json_dir or study.path(SAVED_RESPONSES)
    batch = NewFileBatch(
        store, {"results": study.path(RECEPTOR_RESULTS), "responses": responses_path}
    )

    def upsert_study_results() -> None:
        if batch.paths("results") or store.is_new:
            df = filter_by_marker(
                study.read(RECEPTOR_RESULTS, batch.paths("results")), study.lookups
            )
            stored_struct = F.struct("row_ord", "entered_at", "status").alias("stored")
            with store.load():
                _upsert(
                    store,
                    filter_valid_biopsy(df, RECEPTOR_RESULTS).select(
                        *RESULT_KEY, stored_struct
                    ),
                )

    if batch.digest or store.is_new:
        responses = responses_of(
            study, RECEPTOR_RESULTS.name, json_dir, batch.paths("responses")
        )
        parsed, _ = run_concurrently(
            spark, [lambda: parse_responses(responses), upsert_study_results]
        )
        with store.load():
            _upsert_fetched(store, parsed, study.lookups)
            batch.record()
    return store.read("results").drop(*_MERGE_SIDE_SCHEMAS)


def _upsert_fetched(store: Store, parsed: DataFrame, lookups: Lookups) -> None:
    field_names = ("participant_id", "result_date", "marker_id", "status")
    df = response_rows(parsed).withColumns(
        {name: row_value(name) for name in field_names}
    )
    df = lookups.label(
        with_typed_keys(df, RECEPTOR_RESULTS), "marker_id", MARKER, "marker"
    )
    has_key = all_not_null(RESULT_KEY)
    fetched_struct = F.struct("fetched_at", "response_id", "row_no", "status").alias(
        "fetched"
    )

    def write_quarantine() -> None:
        invalid_df = get_invalid_responses(parsed).withColumn(
            "problem", F.lit("unsound_response")
        )
        missing_key_df = df.filter(~has_key).selectExpr(
            "response_id",
            "source_table",
            "fetched_at",
            "row_no",
            "row",
            "'no_key' AS problem",
        )
        rejected_df = store.unseen(
            "quarantine", stack_tables([invalid_df, missing_key_df]), ["response_id"]
        )
        store.append("quarantine", rejected_df, bucket_by=["response_id"])

    valid_df = df.filter(has_key).select(*RESULT_KEY, fetched_struct)
    run_concurrently(store.spark, [lambda: _upsert(store, valid_df), write_quarantine])


def _upsert(store: Store, df: DataFrame) -> None:
    """Recompute and upsert the results for the keys in ``df``, which holds one merge side."""
    missing_sides = {
        side: schema
        for side, schema in _MERGE_SIDE_SCHEMAS.items()
        if side not in df.columns
    }
    df = df.withColumns(
        {side: F.lit(None).cast(schema) for side, schema in missing_sides.items()}
    )
    if store.has_table("results"):
        df = materialize(df)
        df = df.unionByName(
            store.related("results", df, RESULT_KEY).select(*df.columns)
        )
    latest_df = df.groupBy(*RESULT_KEY).agg(
        *(F.max(side).alias(side) for side in _MERGE_SIDE_SCHEMAS)
    )
    resolved_df = latest_df.withColumn("action", F.expr(_MERGE_ACTION_EXPR)).selectExpr(
        *RESULT_KEY,
        "IF(action = 'kept', stored.status, fetched.status) AS status",
        "action",
        "IF(action = 'kept', NULL, fetched.response_id) AS response_id",
        *_MERGE_SIDE_SCHEMAS,
    )
    store.merge("results", resolved_df, RESULT_KEY, bucket_by=RESULT_KEY)
