"""Tests for longitudinal jobs that track a participant across biopsies."""

from datetime import datetime

from tests.comparison import assert_rows
from tests.studies import DEFAULT_TIMESTAMP, copy_number, receptor_rows, result, variant


def january_date(day: int) -> str:
    return f"2020-01-{day:02d}"


def test_variants_are_compared_with_the_previous_sequenced_biopsy(run, study):
    study.add(
        "sequence_variants",
        variant("1", "TP53", 1),
        variant("1", "KRAS", 1),
        variant("1", "MYC", 1, date=january_date(2), reported=False),
        variant("1", "MYC", None, date=january_date(3)),
        *(
            variant("1", gene, position, date=january_date(4))
            for gene, position in [("TP53", 1), ("TP53", 2), ("MYC", 1), ("MYC", 1)]
        ),
        variant("2", "TP53", 1),
    )
    assert_rows(
        run("variant_gain_loss"),
        [(1, datetime(2020, 1, 4), DEFAULT_TIMESTAMP, 2, 1, 1, ["MYC"])],
    )


def test_transitions_and_conversions_skip_undetermined_biopsies(run, study):
    statuses_by_day = {1: "+--", 3: "...", 11: "---", 12: "---"}
    study.add(
        "receptor_results",
        *(
            row
            for day, statuses in statuses_by_day.items()
            for row in receptor_rows("1", statuses, january_date(day))
        ),
    )
    study.add(
        "receptor_results",
        *receptor_rows("2", "---"),
        *receptor_rows("2", "+--"),
        *receptor_rows("2", "---", january_date(6)),
    )
    assert_rows(
        run("subtype_transitions"),
        [
            ("Luminal A", "Triple Negative", 2, 2, 7.5),
            ("Triple Negative", "Triple Negative", 1, 1, 1.0),
        ],
    )
    assert_rows(
        run("receptor_conversions").drop("biopsy_date"),
        [
            (1, "ER", DEFAULT_TIMESTAMP, "loss", 10),
            (2, "ER", DEFAULT_TIMESTAMP, "loss", 5),
        ],
    )


def test_profile_uses_latest_conclusive_result_per_receptor(run, study):
    study.add(
        "receptor_results",
        *receptor_rows("1", "++."),
        *receptor_rows("1", "-..", january_date(2)),
        result("1", "PR", "N/A", january_date(2)),
    )
    study.add(
        "sequence_variants",
        *(
            variant("1", gene, 1, date=january_date(3))
            for gene in ("TP53", "BRCA1", "KRAS")
        ),
        variant("1", "BRCA2", 1, reported=False),
        variant("1", "PIK3CA", 1, date=None),
    )
    assert_rows(
        run("latest_participant_profile"),
        [(1, 3, datetime(2020, 1, 3), "Negative", "Positive", None, ["BRCA1", "TP53"])],
    )


def test_gap_over_fourteen_days_starts_new_episode(run, study):
    study.add(
        "receptor_results",
        *receptor_rows("1", "++."),
        result("1", None, None, "2020-02-13"),
    )
    study.add(
        "copy_number_calls",
        copy_number("1", None, None, f"{january_date(15)} 23:00:00"),
    )
    study.add(
        "sequence_variants",
        variant("1", None, 1, date=january_date(29), reported=False),
    )
    episodes_df = run("biopsy_episodes").drop("participant", "start_date")
    assert_rows(
        episodes_df,
        [
            (1, datetime(2020, 1, 29), 3, 2, 1, 1),
            (2, datetime(2020, 2, 13), 1, 1, 0, 0),
        ],
    )


def test_nearest_marker_date_matches_within_thirty_days_and_prefers_earlier_on_tie(
    run, study
):
    study.add(
        "receptor_results",
        *receptor_rows("1", "+--"),
        *receptor_rows("1", "+..", january_date(2)),
        *receptor_rows("1", "---", january_date(3)),
    )
    study.add(
        "sequence_variants",
        *(
            variant("1", "MYC", 1, date=date)
            for date in (january_date(2), "2020-02-02", "2020-02-03")
        ),
    )
    nearest_df = run("nearest_marker_date").select("subtype", "days_apart")
    assert_rows(nearest_df, [("Luminal A", -1), ("Triple Negative", -30), (None, None)])


def test_pathology_report_matches_biopsies_in_preceding_thirty_days(run, study):
    study.add(
        "receptor_results", *(result(participant, "ER", "x") for participant in "12234")
    )
    docs = [
        ("1", january_date(31), 1),
        ("2", "2020-02-01", 1),
        ("3", "2019-12-31", 1),
        ("4", january_date(1), 2),
    ]
    study.add(
        "document_store",
        *(
            dict(zip(("participant_id", "document_date", "doc_type_id"), row))
            for row in docs
        ),
    )
    unmatched_df = run("biopsies_without_report").drop("biopsy_date")
    assert_rows(
        unmatched_df, [(2, 2, datetime(2020, 2, 1)), (3, 1, None), (4, 1, None)]
    )
