"""Exactly-once ingestion of saved responses into stored tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncoweave.functions.keys import parse_date, participant_number
from oncoweave.functions.text import parse_whole_number
from oncoweave.sinks.store import Store
from oncoweave.sources.responses import (
    parse_responses,
    read_response_files,
    response_rows,
    row_value,
    get_invalid_responses,
)
from oncoweave.sources.study import Study
from oncoweave.sources.tables import RECEPTOR_RESULTS, SAVED_RESPONSES
from oncoweave.workspace import run_concurrently, resolve_output_folder


def responses_of(
    study: Study,
    table_name: str,
    json_dir: str | None = None,
    paths: list[str] | None = None,
) -> DataFrame:
    """Read the saved responses for one source table from the study or a folder of JSON files.

    If ``paths`` is given, only those files are read.
    """
    if not json_dir:
        return study.read(SAVED_RESPONSES, paths).filter(
            F.col("source_table") == table_name
        )
    responses = read_response_files(study.spark, paths or json_dir, table_name)
    return responses.limit(0) if paths == [] else responses


def load_responses(
    store: Store,
    responses: DataFrame,
    to_rows: Callable[[DataFrame], DataFrame],
    split_by: str | None = None,
) -> None:
    """Append the responses not yet recorded in the store's ``ledger``. Must run inside a load.

    ``to_rows`` transforms the parsed responses into records for the ``rows`` table. Invalid
    responses go to ``quarantine`` with their bodies. Already ingested responses are never parsed.
    """
    parsed = parse_responses(store.unseen("ledger", responses, ["response_id"]))
    participants = F.transform(
        "rows",
        lambda row: participant_number(F.try_element_at(row, F.lit("participant_id"))),
    )
    ledger_df = parsed.withColumn(
        "seen", F.array_distinct(F.array_compact(participants))
    ).selectExpr(
        "response_id",
        "source_table",
        "IF(sound, 'loaded', 'quarantined') AS outcome",
        "IF(sound, size(rows), 0L) AS row_count",
        "IF(sound, size(seen), 0L) AS participants",
    )
    run_concurrently(
        store.spark,
        [
            lambda: store.append("rows", to_rows(parsed), split_by),
            lambda: store.append("quarantine", get_invalid_responses(parsed)),
            lambda: store.append("ledger", ledger_df, bucket_by=["response_id"]),
        ],
    )


def ingest_saved_responses(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    json_dir: str | None = None,
) -> DataFrame:
    """Load the marker rows from saved responses into one typed table, and return that table.

    The output folder is a store with the tables ``rows``, ``quarantine`` and ``ledger``. A rerun
    appends only new responses. Set ``json_dir`` to read a folder of JSON files instead of the
    study's ``saved_responses``.
    """
    responses = responses_of(Study(spark, data_dir), RECEPTOR_RESULTS.name, json_dir)
    store = Store(
        spark, resolve_output_folder(spark, output_dir, "ingest_saved_responses")
    )
    with store.load():
        load_responses(store, responses, _parse_marker_rows)
    return store.read("rows")


def _parse_marker_rows(parsed: DataFrame) -> DataFrame:
    return response_rows(parsed).select(
        "response_id",
        "row_no",
        "fetched_at",
        participant_number(row_value("participant_id")).alias("participant"),
        parse_date(row_value("result_date")).alias("result_date"),
        row_value("sample_code").alias("sample_code"),
        parse_whole_number(row_value("marker_id")).alias("marker_id"),
        row_value("status").alias("status"),
        parse_whole_number(row_value("percent_stained")).alias("percent_stained"),
    )
