"""Tests that jobs use the study's current schema, column metadata, lookups and typed store."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oncoweave.jobs import find_jobs
from oncoweave.operators import lookups
from oncoweave.plans.exports.catalog import export_study_catalog
from oncoweave.plans.exports.participant_store import publish_participant_store
from oncoweave.plans.exports.scans import scan_labeled
from oncoweave.plans.exports.tables import export_table, export_with_text_lookup
from oncoweave.plans.summary.builder import SummaryBuilder
from oncoweave.plans.summary.reports import participant_summary
from oncoweave.plans.summary.settings import SummarySettings
from oncoweave.plans.views.observations import filter_by_id_range
from oncoweave.sources.study import Study
from oncoweave.sources.tables import OBSERVATION_TABLES
from tests.comparison import assert_rows, read_part_files, sum_scan_metric
from tests.studies import DEFAULT_TIMESTAMP, described, lookup_entry, result


def rewrite_table(study, table, transform):
    for file in study.folder(table).iterdir():
        pq.write_table(transform(pq.read_table(file)), file)


@pytest.fixture
def with_added_column(study):
    study.add("receptor_results", result("1", "ER", "Positive"))
    rewrite_table(
        study,
        "receptor_results",
        lambda t: t.append_column("lab no", pa.repeat("L9", len(t))),
    )
    return study.add(
        "column_models",
        described("receptor_results", "status", "Outcome"),
        described("receptor_results", "participant_id", "Participant ID", hidden=True),
        described("receptor_results", "lab no", "Lab"),
    )


def test_exports_reflect_new_captions_hidden_flags_and_columns(
    spark, with_added_column, out
):
    export_table(spark, with_added_column.path, out, "receptor_results")
    assert read_part_files(out / "receptor_results") == (
        ["Outcome", "Lab"],
        [["Positive", "L9"]],
    )
    assert scan_labeled(spark, with_added_column.path).columns == ["Outcome", "Lab"]
    with_added_column.add(
        "column_models", described("receptor_results", "color", "Color")
    )
    with pytest.raises(ValueError, match="Unknown column.*color"):
        export_table(spark, with_added_column.path, out, "receptor_results")


def test_scan_finds_column_added_in_later_files(spark, study):
    evolved_table = pa.table({"row_ord": [1], "lab no": ["L9"]})
    pq.write_table(evolved_table, study.folder("specimens") / "part-9999.parquet")
    study.add("column_models", described("specimens", "lab no", "Lab"))
    assert scan_labeled(spark, study.path, "specimens").collect() == [("L9",)]


def test_catalog_export_includes_added_columns(spark, with_added_column, out):
    export_study_catalog(spark, with_added_column.path, out)
    assert read_part_files(out / "receptor_results") == (
        ["Outcome", "Lab"],
        [["Positive", "L9"]],
    )


def test_summary_accepts_added_column_as_value(spark, with_added_column):
    settings = SummarySettings.from_dict({"markers": {"values": ["Lab"]}})
    assert (
        participant_summary(spark, with_added_column.path, settings=settings).first().er
        == "L9"
    )


@pytest.mark.parametrize(
    "name",
    [
        "export_one_sample",
        "link_samples",
        "link_samples_cleaned",
        "cohort_summary_reports",
        "single_participant_report",
        "per_participant_reports",
        "summary_report_run",
        "incremental_summary_refresh",
        "publish_participant_store",
        "stream_link_samples",
    ],
)
def test_missing_column_raises(spark, study, name):
    rewrite_table(
        study, "receptor_results", lambda table: table.drop_columns("result_date")
    )
    with pytest.raises(ValueError, match="Unknown column.*result_date"):
        find_jobs()[name](spark, study.path)


def test_text_keys_match_exactly_without_join_fanout(spark, study, out):
    labels = [
        ("7", True, "old"),
        ("7", True, "seven"),
        ("7", False, "ignored"),
        ("VK-1", True, None),
    ]
    fields = ("variant_key", "has_label", "display_name")
    study.add(
        "variant_catalog",
        *(dict(zip(fields, row)) for row in [*labels, (None, True, "x")]),
    )
    expected = {"7": "seven", "007": "007", "VK-1": None, "vk-1": "vk-1", None: None}
    study.add("variant_read_counts", *({"variant_key": key} for key in expected))
    exported_df = export_with_text_lookup(spark, study.path, out)
    assert_rows(exported_df.select("variant"), zip(expected.values()))
    assert read_part_files(out / "variant_read_counts")[0][2:5] == [
        "Sample Code",
        "Variant",
        "Alt Reads",
    ]


def test_id_range_pushdown_matches_padded_ids(spark):
    padded_ids = [
        (n, f"{prefix}{n}{suffix}")
        for n in range(1200)
        for prefix in ("", " 00")
        for suffix in ("", " ")
    ]
    df = (
        spark.createDataFrame(padded_ids, "number int, participant_id string")
        .coalesce(1)
        .cache()
    )
    for low, high in [
        (100, 200),
        (111, 112),
        (0, 7),
        (-5, 30),
        (95, 120),
        (5, 1100),
        (9, 3),
    ]:
        actual = [row.number for row in filter_by_id_range(df, low, high).collect()]
        assert actual == [number for number, _ in padded_ids if low <= number < high]


def test_participant_store_retains_all_dated_rows_and_updates_on_rerun(
    spark, study, out
):
    publish_participant_store(spark, study.path, out)
    rows = [
        result("0104", "EGFR", "a"),
        result("104", None, "a"),
        result("199", "ER", None),
    ]
    study.add(
        "receptor_results",
        *rows,
        result("200", "ER", "b", row_ord=999),
        result("x", "ER", "c"),
    )
    inventory_df = publish_participant_store(spark, study.path, out)
    assert_rows(
        inventory_df.drop("source_table", "last_row_ord"),
        [
            (100, 3, 2, 2, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
            (200, 1, 1, 1, DEFAULT_TIMESTAMP, DEFAULT_TIMESTAMP),
        ],
    )
    quarantine_df = spark.read.parquet(str(out / "quarantine.parquet"))
    assert_rows(
        quarantine_df.select("participant_id", "id_problem"), [("x", "malformed")]
    )


def test_participant_store_report_matches_raw_and_scans_fewer_rows(
    spark, samples, out, configure, monkeypatch
):
    monkeypatch.setattr(
        "oncoweave.plans.exports.participant_store.task_count", lambda _: 16
    )
    raw = Study(spark, samples / "sf0.01")
    stored = Study(spark, out)
    publish_participant_store(spark, raw.data_dir, out)
    configure({"spark.sql.adaptive.enabled": "false"})

    def build_report(study, id_range):
        return SummaryBuilder.for_study(
            study, SummarySettings(id_range=id_range)
        ).build(study.read)

    for id_range in (None, (130, 140)):
        assert_rows(
            build_report(stored, id_range), build_report(raw, id_range).collect()
        )
    total_rows = sum(stored.read(table).count() for table in OBSERVATION_TABLES)
    assert (
        0
        < sum_scan_metric(build_report(stored, (130, 140)), "numOutputRows")
        < total_rows / 6
    )
