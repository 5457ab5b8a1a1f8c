"""Streaming results match batch results regardless of arrival order or interruptions."""

import random
import threading
import time

import pytest
from oncoweave.sinks.store import Store
from oncoweave.streaming.observations import stream_current_marker_results
from oncoweave.streaming.runner import TriggerConfig
from tests.awkward_rows import random_responses, random_rows
from tests.comparison import assert_rows
from tests.studies import result

OBSERVATIONS = ("receptor_results", "copy_number_calls", "sequence_variants")
INPUTS = {
    "stream_participant_summary": OBSERVATIONS,
    "stream_daily_intake": OBSERVATIONS,
    "stream_current_marker_results": ("receptor_results",),
    "stream_new_variant_alerts": ("sequence_variants",),
    "stream_link_samples": ("sequencing_libraries", "specimens", "receptor_results"),
    "stream_response_ingest": ("saved_responses",),
}


@pytest.fixture(autouse=True)
def two_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": "2"})


def make_three_batches(table, rng):
    rows = (
        random_responses(rng) if table == "saved_responses" else random_rows(table, rng)
    )
    rows = [{**row, "row_ord": index} for index, row in enumerate(rows)]
    rng.shuffle(rows)
    return [rows[start::3] for start in range(3)]


def test_stream_without_input_files_returns_empty_table(spark, study):
    (file,) = study.folder("receptor_results").iterdir()
    file.unlink()
    current_df = stream_current_marker_results(spark, study.path)
    assert (current_df.count(), len(current_df.columns)) == (0, 6)


def test_polling_stream_processes_new_files(spark, study, out):
    study.add("receptor_results", result("1", "ER", "Equivocal"))
    job_args = (
        spark,
        study.path,
        out,
        TriggerConfig(interval="200 milliseconds", max_files=2),
    )
    job_thread = threading.Thread(target=stream_current_marker_results, args=job_args)

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while Store(spark, out).batches < count:
            assert job_thread.is_alive() and time.monotonic() < deadline
            time.sleep(0.1)

    job_thread.start()
    try:
        wait_for_batches(1)
        study.add("receptor_results", result("1", "ER", "Positive"))
        wait_for_batches(2)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
            query.stop()
        job_thread.join()
    assert_rows(
        Store(spark, out).read("results").select("status", "versions"),
        [("Positive", 2)],
    )
