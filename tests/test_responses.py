"""Tests for parsing, ingesting and upserting saved responses. All response bodies are synthetic."""

from datetime import datetime

from oncoweave.operators import sequences
from oncoweave.plans.extracts.columns import decode_lookups
from oncoweave.plans.responses.cells import export_saved_responses
from oncoweave.plans.responses.conversion import (
    ingest_envelopes,
    build_lookup_table,
    build_lookup_entries,
)
from oncoweave.plans.responses.ingest import ingest_saved_responses
from oncoweave.plans.responses.upsert import upsert_marker_results
from oncoweave.sinks.store import Store
from oncoweave.sources.responses import parse_responses, read_response_files
from oncoweave.sources.study import Study
from oncoweave.sources.tables import SAVED_RESPONSES
from oncoweave.specs import Lookup
from tests.comparison import assert_rows
from tests.studies import body, response, result


def test_valid_response_requires_single_well_formed_json_object(spark, study):
    payload = body([{"a": 1}])
    valid = [payload, f" \n{payload}\n", body([]), body([{"a": [1, {}]}])]
    valid += [payload[:-1] + ', "checksum": "x"}']
    invalid = [
        payload + payload,
        payload + ",{}",
        f"[{payload}]",
        payload.replace('"', "'"),
        payload[:-1],
    ]
    invalid += [
        payload.replace("1", "NaN"),
        payload.replace("1", "01"),
        payload.replace("}]", "},]"),
    ]
    invalid += [
        body([], [1]),
        body([], [], [None]),
        '{"rows": []}',
        payload + ',{"checksum": 0}] x',
    ]
    bodies = [*valid, *invalid]
    study.add("saved_responses", *(response(n, text) for n, text in enumerate(bodies)))
    parsed_df = parse_responses(Study(spark, study.path).read(SAVED_RESPONSES))
    assert_rows(
        parsed_df.select("response_id", "sound"),
        [(n, text in valid) for n, text in enumerate(bodies)],
    )


def test_cell_export_uses_per_response_metadata(spark, study, out):
    columns = [
        {"dataIndex": "audit", "header": "Audit", "hidden": True},
        {"dataIndex": "x", "header": "Marker"},
        {"dataIndex": "y", "header": "Gene"},
    ]
    fields = [
        {
            "name": name,
            "lookup": {"schema": "lists", "queryName": list_name, "keyColumn": "a/id"},
        }
        for name, list_name in (("x", "marker"), ("y", "gene"))
    ]
    rows = [{"audit": "a", "x": 1, "y": "1", "undescribed": "b"}, {"x": 99}]
    study.add(
        "saved_responses",
        *[response(1, body(rows, columns, fields))] * 2,
        response(2, body(rows[:1], columns[:2]), table="other"),
        response(3, "<html>"),
    )
    cells_df = export_saved_responses(spark, study.path, out).drop("source_table")
    non_null_cells = [
        (1, 1, "Marker", "ER"),
        (1, 2, "Gene", "TP53"),
        (2, 1, "Marker", "99"),
    ]
    expected = [(1, *cell) for cell in (*non_null_cells, (2, 2, "Gene", None))]
    assert_rows(cells_df, [*expected, (2, 1, 1, "Marker", "1")])
    partitions = {path.name for path in (out / "cells.parquet").glob("part=*")}
    assert partitions == {"part=receptor_results", "part=other"}
    assert_rows(
        spark.read.parquet(str(out / "quarantine.parquet")).select("body"),
        [("<html>",)],
    )


def test_ingests_each_landing_file_once(spark, study, out, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "1.json").write_text(
        body([result(" 07", "ER", "Positive")]).replace(",", ",\n")
    )
    (landing_dir / "cut.json").write_text('{"rows": [')
    (landing_dir / "notes.txt").write_text("not a response")
    ingest_saved_responses(spark, study.path, out, json_dir=str(landing_dir))
    (landing_dir / "2.json").write_text(body([{"participant_id": 8, "marker_id": "2"}]))
    df = ingest_saved_responses(spark, study.path, out, json_dir=str(landing_dir))
    assert_rows(
        df.select("response_id", "participant", "marker_id"), [(1, 7, 1), (2, 8, 2)]
    )
    assert_rows(Store(spark, out).read("quarantine").select("body"), [('{"rows": [',)])


def test_builds_study_from_response_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sequences, "CROWD_LIMIT", 1)
    labels = [{"id": 1, "display_name": "Old"}, {"id": 1, "display_name": "ER"}]
    labels += [{"id": 2, "display_name": None}, {"id": 3}]
    bodies = {
        "markers/list.json": body(labels),
        "results/1.json": body(
            [{"participant_id": 100, "marker_id": 1}, {"marker_id": "2"}]
        ),
        "results/2.json": body([]),
        "results/10.json": body(
            [{"marker_id": 3}, {"marker_id": 9}, {"marker_id": "x"}]
        ),
    }
    for name, text in bodies.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    study_dir = tmp_path / "built"
    results_df = ingest_envelopes(
        spark, study_dir, "receptor_results", str(tmp_path / "results")
    )
    results_df.write.parquet(str(study_dir / "receptor_results.parquet"))
    markers_df = read_response_files(spark, str(tmp_path / "markers"), "marker")
    entries_df = build_lookup_entries(
        markers_df, Lookup("marker", "lists", "marker/id")
    )
    entries_df.write.parquet(str(study_dir / "lookup_entries.parquet"))
    decoded_df = decode_lookups(spark, study_dir, "receptor_results")
    assert_rows(
        decoded_df.select("row_ord", "participant_id", "marker_id"),
        [
            (1, "100", "ER"),
            (2, None, None),
            (3, None, "3"),
            (4, None, "9"),
            (5, None, None),
        ],
    )


def test_upsert_merges_new_responses_on_rerun(spark, study, out):
    entered_at = datetime(2021, 1, 1)
    study.add(
        "receptor_results",
        *(result(pid, "ER", "stored", entered_at=entered_at) for pid in "123"),
    )
    study.add(
        "saved_responses",
        response(
            1, body([result("1", "ER", "stale"), result("4", "ER", "new"), {}]), 2020
        ),
        response(2, body([result("2", "ER", "first"), result("2", "ER", None)]), 2021),
        response(3, ""),
    )

    def run_upsert():
        return upsert_marker_results(spark, study.path, out).drop(
            "biopsy_date", "marker"
        )

    stable_rows = [
        (1, "stored", "kept", None),
        (2, None, "updated", 2),
        (3, "stored", "kept", None),
    ]
    assert_rows(run_upsert(), [*stable_rows, (4, "new", "inserted", 1)])
    study.add("saved_responses", response(4, body([result("4", "ER", "newer")]), 2022))
    assert_rows(run_upsert(), [*stable_rows, (4, "newer", "inserted", 4)])
    assert_rows(
        Store(spark, out).read("quarantine").select("response_id", "problem"),
        [(1, "no_key"), (3, "unsound_response")],
    )


def test_lookup_table_preserves_text_keys(spark, tmp_path):
    (tmp_path / "1.json").write_text(
        body([{"k": "007", "display_name": "a"}, {"k": "VK-1"}])
    )
    lookup_df = build_lookup_table(
        read_response_files(spark, str(tmp_path), "list"), Lookup("l", key="k")
    )
    assert_rows(lookup_df, [(1, "007", True, "a"), (2, "VK-1", False, None)])
