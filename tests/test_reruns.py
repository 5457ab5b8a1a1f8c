"""Tests that incremental loads ingest each row exactly once, with cost proportional to new data."""

import shutil
from datetime import datetime

import pytest

from oncoweave.plans.responses.upsert import upsert_marker_results
from oncoweave.plans.summary.refresh import incremental_summary_refresh
from oncoweave.sinks.store import Store
from oncoweave.sources.arrivals import NewFileBatch
from oncoweave.streaming.links import stream_link_samples
from oncoweave.streaming.observations import stream_participant_summary
from tests.comparison import assert_matches_sql, assert_rows, sum_scan_metric
from tests.studies import DEFAULT_DATE, body, library, response, result, specimen


def test_refresh_merges_late_rows_and_deduplicates_redelivered_rows(spark, study, out):
    recent_timestamp = datetime(2024, 6, 1)
    study.add(
        "receptor_results",
        result("1", "ER", "Positive"),
        result("2", "ER", "kept", entered_at=recent_timestamp),
    )
    incremental_summary_refresh(spark, study.path, out)
    table_dir = study.folder("receptor_results")
    shutil.copyfile(max(table_dir.iterdir()), table_dir / "delivered-again.parquet")
    study.add(
        "receptor_results",
        result("1", "ER", "Negative"),
        result("3", "ER", "late", entered_at=datetime(2019, 1, 1)),
    )
    refreshed_df = incremental_summary_refresh(spark, study.path, out)
    assert_rows(
        refreshed_df.select("participant", "er"),
        [(1, "Negative"), (2, "kept"), (3, "late")],
    )
    assert Store(spark, out).read("observations").count() == 4


def test_upsert_merges_new_study_rows_on_rerun(spark, study, out):
    study.add(
        "receptor_results", result("1", "ER", "first"), result("2", "ER", "first")
    )
    study.add(
        "saved_responses",
        response(1, body([result(pid, "ER", "fetched") for pid in "23"])),
    )
    upsert_marker_results(spark, study.path, out)
    post_fetch_row = result("2", "ER", "corrected", entered_at=datetime(2021, 1, 1))
    study.add(
        "receptor_results",
        post_fetch_row,
        *(result(pid, "ER", "later") for pid in "134"),
    )
    merged_df = upsert_marker_results(spark, study.path, out)
    assert_rows(
        merged_df.select("participant", "status", "action"),
        [
            (1, "later", "kept"),
            (2, "corrected", "kept"),
            (3, "fetched", "updated"),
            (4, "later", "kept"),
        ],
    )
    assert_matches_sql(
        upsert_marker_results(spark, study.path, out),
        study.path,
        "upsert_marker_results",
    )


def test_new_file_batch_skips_processed_files(spark, study, out):
    store = Store(spark, out)
    sources = {"specimens": str(study.folder("specimens"))}
    with store.load():
        NewFileBatch(store, sources).record()
    assert NewFileBatch(store, sources).digest is None
    study.add("specimens", specimen("1", "X"))
    (path,) = NewFileBatch(store, sources).paths("specimens")
    assert path.endswith(max(study.folder("specimens").iterdir()).name)


def test_key_lookup_prunes_unrelated_buckets(spark, out, monkeypatch, configure):
    monkeypatch.setattr("oncoweave.sinks.store.task_count", lambda _: 16)
    store = Store(spark, out)
    for version in (1, 2):
        with store.load():
            df = spark.range(2000).selectExpr("id AS key", f"{version} AS version")
            store.merge("t", df, ["key"], bucket_by=["key"])
    configure({"spark.sql.adaptive.enabled": "false"})
    related_df = store.related("t", spark.sql("SELECT 7L AS key"), ["key"])
    assert (
        sum_scan_metric(related_df, "numFiles"),
        sum_scan_metric(store.read("t"), "numFiles"),
    ) == (3, 3 * 16)
    assert_rows(related_df, [(7, 2)])


def test_store_rejects_missing_or_mismatched_checkpoint(spark, study, tmp_path):
    study.add("receptor_results", result("1", "ER", "Positive"))
    for name in ("first", "second"):
        stream_participant_summary(spark, study.path, tmp_path / name)
    store_copy = shutil.copytree(
        tmp_path / "first", tmp_path / "copy", ignore=lambda *_: ["_checkpoint"]
    )
    with pytest.raises(ValueError, match="lost its checkpoint"):
        stream_participant_summary(spark, study.path, store_copy)
    shutil.copytree(tmp_path / "second" / "_checkpoint", store_copy / "_checkpoint")
    with pytest.raises(ValueError, match="other checkpoint"):
        stream_participant_summary(spark, study.path, store_copy)


def test_stream_emits_link_when_matching_row_arrives_later(spark, study, out):
    study.add("sequencing_libraries", library("1", "L1", "X1")).add(
        "specimens", specimen("1", "X1")
    )
    assert stream_link_samples(spark, study.path, out).collect() == []
    study.add("receptor_results", result("1", "ER", "Positive"))
    assert_rows(
        stream_link_samples(spark, study.path, out),
        [("1", DEFAULT_DATE, "L1", "X1", "ER", "Positive")],
    )
