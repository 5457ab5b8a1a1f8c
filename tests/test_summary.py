"""Tests for the participant summary: rules, settings, output files and incremental refresh."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oncoweave.plans.summary.refresh import StoredSummary, incremental_summary_refresh
from oncoweave.plans.summary.reports import (
    cohort_summary_reports,
    participant_summary,
    participant_summary_id_range,
    per_participant_reports,
    single_participant_report,
)
from oncoweave.plans.summary.settings import SummarySettings
from oncoweave.plans.timelines.participants import select_cohort
from oncoweave.sinks.store import Store
from tests.comparison import as_text, assert_rows, read_part_files
from tests.studies import copy_number, result, variant


def get_non_null_cells(report_df) -> dict:
    """Return each row's non-null values, keyed by participant and biopsy month."""
    return {
        (row.pop("participant"), row.pop("biopsy_date").month): {
            name: value for name, value in row.items() if value is not None
        }
        for row in (row.asDict() for row in report_df.collect())
    }


@pytest.fixture
def case(study):
    study.add(
        "receptor_results",
        result("100", "ER", "Negative"),
        result(
            "0100", "ER", "High Expression", "2020/01/01 00:00:00", percent_stained=80
        ),
        result("100", "HER2", "Equivocal"),
        result("101", "PR", "Positive"),
        result("101", "HER2", "Positive"),
        *(result("102", marker, "Low Expression") for marker in ("ER", "PR", "HER2")),
        *(result("103", marker, "Negative") for marker in ("ER", "PR")),
        result("103", "HER2", "Positive"),
        result("104", "ER", "Positive"),
        result("104", "HER2", "Insufficient"),
        result("105", "ER", "Positive"),
        result("105", "ER", None),
        result("106", "ER", "Positive", None),
        result("P-1", "ER", "Positive", "2020-02-30"),
        result("107", "EGFR", "Positive"),
        result("1000", "ER", "Positive"),
        result("200", "ER", "Positive"),
    )
    study.add(
        "copy_number_calls",
        copy_number("100", "ERBB2", "Gain"),
        copy_number("100", "ERBB2", "Loss", reported=False),
        copy_number("100", "ERBB2", "Loss", "2020-02-01"),
    )
    return study.add(
        "sequence_variants",
        variant(
            "100", "TP53", 10, protein_variant_type="Nonsense", result_type="Germline"
        ),
        variant("100", "TP53", 10, protein_variant_type="Missense"),
        variant("100", "TP53", 20, "Deletion"),
        variant("102", "BRCA1", 30, date="unknown"),
        variant("108", "TP53", 10, None, result_type="Somatic"),
    )


def test_summary_applies_business_rules(spark, case):
    assert get_non_null_cells(participant_summary_id_range(spark, case.path)) == {
        (100, 1): {
            "er": "Positive",
            "her2": "Negative",
            "subtype": "Luminal A",
            "erbb2": "Gain",
            "tp53_protein_variant_type": "Missense",
            "tp53_variant_type": "Deletion",
        },
        (100, 2): {"erbb2": "Loss"},
        (101, 1): {"pr": "Positive", "her2": "Positive", "subtype": "Luminal B"},
        (102, 1): {"er": "Negative", "pr": "Negative", "her2": "Negative"}
        | {"subtype": "Triple Negative"},
        (103, 1): {"er": "Negative", "pr": "Negative", "her2": "Positive"}
        | {"subtype": "Undetermined"},
        (104, 1): {"er": "Positive", "her2": "Insufficient", "subtype": "Undetermined"},
        (108, 1): {"tp53_result_type": "Somatic"},
    }


def test_output_files_quarantine_warning_and_rerun(spark, case, out, caplog):
    out.mkdir()
    (out / "notes.txt").write_text("not ours")
    rows = participant_summary(spark, case.path, out).collect()
    header, written_rows = read_part_files(out / "summary")
    assert header[:9] == "Participant ID,Date,AR,ER,HER2,Ki-67,PD-L1,PR,Subtype".split(
        ","
    )
    assert header[-3:] == [
        "TP53 Protein Variant Type",
        "TP53 Result Type",
        "TP53 Variant Type",
    ]
    assert written_rows == as_text(sorted(rows, key=lambda row: row[:2]))
    assert_rows(
        spark.read.parquet(str(out / "quarantine.parquet")).drop("row_ord"),
        [
            ("receptor_results", "106", None, None, "missing"),
            ("receptor_results", "P-1", "2020-02-30", "malformed", "malformed"),
            ("sequence_variants", "102", "unknown", None, "malformed"),
        ],
    )
    assert "1 biopsies have too little information" in caplog.text

    assert participant_summary_id_range(spark, case.path, out, 5000, 6000).count() == 0
    assert read_part_files(out / "summary") == (header, [])
    assert (out / "notes.txt").exists()


def test_custom_panels_and_value_columns(spark, case):
    settings = SummarySettings.from_dict(
        {
            "markers": {
                "members": ["ER", "EGFR"],
                "values": ["Status", "percent_stained"],
            },
            "copy_numbers": {"members": ["ERBB2"], "reported_only": False},
            "variants": {"members": []},
            "id_range": [100, 102],
            "participants": [100, 104],
        }
    )
    assert get_non_null_cells(
        participant_summary(spark, case.path, settings=settings)
    ) == {
        (100, 1): {"er_percent_stained": 80, "er_status": "Positive"}
        | {"subtype": "Undetermined", "erbb2": "Loss"},
        (100, 2): {"erbb2": "Loss"},
    }


@pytest.mark.parametrize(
    ("overrides", "complaint"),
    [
        ({"variants": {"values": ["color"]}}, "Unknown column 'color'"),
        ({"variants": {"reported_only": "false"}}, "true or false"),
        ({"variants": {"members": "TP53"}}, "list of members"),
        ({"markers": {"members": ["ER", "er"]}}, "same name"),
        ({"panel": {}}, "Expected some of the settings"),
        ({"id_range": [1]}, "two integers"),
    ],
)
def test_rejects_invalid_settings(spark, study, overrides, complaint):
    with pytest.raises(ValueError, match=complaint):
        participant_summary(
            spark, study.path, settings=SummarySettings.from_dict(overrides)
        )


def test_rejects_table_missing_declared_column(spark, study):
    (file,) = study.folder("copy_number_calls").iterdir()
    pq.write_table(pa.table({"row_ord": [1]}), file)
    with pytest.raises(ValueError, match="Unknown column.*participant_id"):
        participant_summary(spark, study.path)


def test_single_report_path_includes_participant_id(spark, case, out):
    assert single_participant_report(spark, case.path, out, participant=0).count() == 0
    assert not out.exists()
    single_participant_report(spark, case.path, out, participant=100)
    header, rows = read_part_files(out / "participant_100")
    assert header[:2] == ["Date", "AR"]
    assert [row[0] for row in rows] == ["2020-01-01 00:00:00", "2020-02-01 00:00:00"]


def test_rerun_leaves_one_report_per_cohort_member(spark, case, out):
    participant_ids = ["100", " 0100", "101", "105", "x"]
    member_rows = [
        {"participant_id": pid, "cohort": "tumor_board"} for pid in participant_ids
    ]
    case.add("cohort_members", *member_rows)
    for stale_partition in ("participant=100", "participant=999"):
        (out / "participants" / stale_partition).mkdir(parents=True)
        (out / "participants" / stale_partition / "part-0.csv").write_text(
            "Date\ncut off"
        )
    per_participant_reports(spark, case.path, out)
    reports = {
        path.name: read_part_files(path)
        for path in (out / "participants").glob("participant=*")
    }
    assert {
        name: (header[0], len(rows)) for name, (header, rows) in reports.items()
    } == {
        "participant=100": ("Date", 2),
        "participant=101": ("Date", 1),
    }


def test_cohort_reports_use_selected_cohort(spark, case, out):
    assert_rows(
        select_cohort(spark, case.path, out), [(102, datetime(2020, 1, 1), ["BRCA1"])]
    )
    cohort_summary_reports(spark, case.path, out, members_dir=out / "selection")
    header, rows = read_part_files(out / "cohorts" / "cohort=brca_triple_negative")
    assert [(header[0], row[0]) for row in rows] == [("Participant ID", "102")]


def test_refresh_applies_corrections_and_resumes_after_interruption(
    spark, study, out, monkeypatch
):
    in_2023 = datetime(2023, 6, 1)
    in_2024 = datetime(2024, 6, 1)
    study.add(
        "receptor_results",
        result("1", "ER", "old but late", entered_at=in_2024),
        *(result(pid, "ER", "first") for pid in "1234"),
        result("2", "ER", "corrected", entered_at=in_2023),
        result("3", "ER", None, entered_at=in_2024),
        result("5", "ER", "new", entered_at=in_2024),
    )
    original_merge = StoredSummary.merge
    merge_calls = []

    def fail_after_third_merge(summary, observations):
        original_merge(summary, observations)
        merge_calls.append(observations)
        if len(merge_calls) == 3:
            raise InterruptedError

    monkeypatch.setattr(StoredSummary, "merge", fail_after_third_merge)
    with pytest.raises(InterruptedError):
        incremental_summary_refresh(spark, study.path, out)
    partial_df = Store(spark, out).read("summary").select("participant", "er")
    assert_rows(
        partial_df, [(1, "first"), (2, "corrected"), (3, "first"), (4, "first")]
    )

    for _ in range(2):
        final_df = incremental_summary_refresh(spark, study.path, out).select(
            "participant", "er"
        )
        assert_rows(
            final_df, [(1, "first"), (2, "corrected"), (4, "first"), (5, "new")]
        )
        assert len(merge_calls) == 4

    study.add(
        "receptor_results", result("4", "ER", "later", entered_at=datetime(2025, 1, 1))
    )
    refreshed_df = incremental_summary_refresh(spark, study.path, out).select(
        "participant", "er"
    )
    assert_rows(
        refreshed_df, [(1, "first"), (2, "corrected"), (4, "later"), (5, "new")]
    )
