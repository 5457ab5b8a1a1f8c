"""Streaming ingestion of saved responses."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oncoweave.plans.responses.ingest import load_responses
from oncoweave.session import default_settings
from oncoweave.sinks.store import Store
from oncoweave.sources.responses import SMALL_READ_BATCHES, response_rows
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SAVED_RESPONSES
from oncoweave.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    write_stream_to_store,
)
from oncoweave.workspace import resolve_output_folder


def stream_response_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest each saved response exactly once, even if redelivered, and return the ledger.

    The output directory is a store. Its ``rows`` table holds the rows of valid responses,
    partitioned by source table; ``quarantine`` holds invalid responses; and ``ledger`` records
    each response's outcome with its row and participant counts.
    """
    responses_df = Study(spark, data_dir).stream(SAVED_RESPONSES, pace.max_files)
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "stream_response_ingest")
    )
    load_batch = partial(
        load_responses, store, to_rows=response_rows, split_by="source_table"
    )
    with default_settings(spark, SMALL_READ_BATCHES):
        write_stream_to_store(responses_df, store, load_batch, pace)
    return store.read("ledger")
