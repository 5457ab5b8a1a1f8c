"""Tests for variations of the summary report and its audit jobs."""

from datetime import datetime

from tests.comparison import assert_rows, read_part_files
from tests.studies import copy_number, receptor_rows, result, variant


def test_changes_since_data_freeze(run, study):
    at_freeze = {"entered_at": datetime(2022, 1, 1)}
    study.add(
        "receptor_results",
        *receptor_rows("1", "+.-"),
        result("1", "HER2", "Positive", **at_freeze),
        result("2", "AR", "Positive", entered_at=datetime(2021, 12, 31, 23, 59)),
        result("2", "AR", None, **at_freeze),
        result("3", "ER", "Positive"),
        result("3", "ER", "High Expression", **at_freeze),
    )
    study.add("copy_number_calls", copy_number("4", "ERBB2", "Gain", **at_freeze))
    assert_rows(
        run("summary_changes_since_freeze").drop("biopsy_date"),
        [
            (1, "her2", "changed", "Negative", "Positive"),
            (1, "subtype", "changed", "Luminal A", "Luminal B"),
            (2, "ar", "removed", "Positive", None),
            (2, "subtype", "removed", "Undetermined", None),
            (4, "erbb2", "added", None, "Gain"),
        ],
    )


def test_row_accounting_assigns_first_matching_outcome(run, study):
    row_by_outcome = {
        "no_participant": variant("x", "MYC", 1, date=None, reported=False),
        "no_date": variant("1", "MYC", 1, date=None, reported=False),
        "unreported": variant("1", "MYC", 1, reported=None),
        "off_panel": variant("1", "MYC", 1),
        "superseded": variant("1", "TP53", None),
        "kept": variant("01", "TP53", None, kind=None),
    }
    study.add("sequence_variants", *row_by_outcome.values())
    assert_rows(
        run("summary_row_accounting"),
        [("sequence_variants", outcome, 1) for outcome in row_by_outcome],
    )


def test_research_report_uses_custom_recoding_and_includes_unreported_calls(run, study):
    study.add(
        "receptor_results", result("1", "EGFR", "3+"), result("1", "ER", "Equivocal")
    )
    study.add(
        "copy_number_calls",
        copy_number("1", "EGFR", "Gain"),
        copy_number("1", "EGFR", "Loss", reported=False),
    )
    study.add(
        "sequence_variants",
        variant("1", "KRAS", 1, result_type="Somatic", reported=None),
    )
    report_df = run("custom_panel_summary").select("egfr_x", "er", "egfr_y", "kras")
    assert_rows(report_df, [("Positive", "Equivocal", "Loss", "Somatic")])


def test_one_run_writes_three_reports_with_quarantine_and_warning(
    spark, run, study, out, caplog
):
    study.add(
        "receptor_results",
        *receptor_rows("1", "--+"),
        *receptor_rows("2", "+.."),
        *receptor_rows("x", "+.."),
    )
    study.add("copy_number_calls", copy_number("3", "ERBB2", "Gain"))
    reports_df = run(
        "summary_report_run", output_dir=out, cohort=[2, 2, 3, 9], participant=1
    )
    assert_rows(
        reports_df.select("report", "participant", "warned"),
        [
            ("all", 1, True),
            ("single", 1, True),
            *((name, n, False) for name in ("all", "cohort") for n in (2, 3)),
        ],
    )
    assert [row[0] for row in read_part_files(out / "summary")[1]] == ["1", "2", "3"]
    assert [row[0] for row in read_part_files(out / "cohort")[1]] == ["2", "3"]
    assert read_part_files(out / "participant_1")[0][:2] == ["Date", "AR"]
    assert (
        spark.read.parquet(str(out / "quarantine.parquet")).first().participant_id
        == "x"
    )
    assert "1 biopsies have too little information" in caplog.text
    assert (
        run("summary_report_run", cohort=[], participant=0)
        .select("report")
        .distinct()
        .count()
        == 1
    )
