"""Tests for record linkage between sequencing libraries and specimens."""

from tests.comparison import assert_rows
from tests.studies import (
    DEFAULT_DATE,
    DEFAULT_TIMESTAMP,
    library,
    receptor_rows,
    result,
    specimen,
)


def test_attrition_reports_step_where_library_is_dropped(run, study):
    join_keys = {
        "linked": ("1", "X"),
        "no id": ("1", None),
        "respelled": ("01", "X"),
        "unknown": ("1", "x"),
    }
    study.add(
        "sequencing_libraries",
        *(
            library(participant, name, id_)
            for name, (participant, id_) in join_keys.items()
        ),
    )
    study.add(
        "specimens",
        specimen("1", "X"),
        specimen("2", "X", "2021-01-01"),
        specimen("3", None),
    )
    study.add("receptor_results", result("1", None, None))
    assert_rows(
        run("link_attrition").drop("row_ord"),
        [
            ("linked", 2, "linked"),
            ("no id", 1, "linked_without_id"),
            ("respelled", 2, "no_result"),
            ("unknown", 0, "no_specimen"),
        ],
    )


def test_cleaned_links_normalize_join_keys_and_never_match_missing_ids(run, study):
    study.add(
        "sequencing_libraries",
        library("01", "L1", " x1", "Transcriptome"),
        library("1", "L1", "X1"),
        library("1", "L2", None),
        library("1", "L3", " "),
        library("1", "L4", "ä"),
        library("1", None, "X1"),
        library("1", "lower case", "x1"),
        library("1", "padded", " X1"),
        library("01", "leading zero", "X1"),
        library("1", "other type", "X1", "Transcriptome"),
    )
    study.add(
        "specimens",
        *(specimen("9", id_, "2020/01/01") for id_ in ("X1 ", None, "", "Ä")),
    )
    study.add(
        "receptor_results",
        result("1", "ER", "Positive"),
        result(" 1", "ER", "Equivocal"),
        result("1", "EGFR", None),
    )
    expected = [
        (library_id, "X1", 1, DEFAULT_TIMESTAMP, *marker_status)
        for library_id in ("L1", "lower case", "padded", "leading zero", "other type")
        for marker_status in (("ER", "Negative"), ("EGFR", None))
    ]
    assert_rows(run("link_samples_cleaned"), expected)


def test_single_sample_filter_applies_only_to_libraries(run, study):
    libraries = [
        ("L1", "Transcriptome", "CTRL-A"),
        ("L2", "Exome", "CTRL-A"),
        ("L3", "Transcriptome", "ctrl-a"),
    ]
    study.add(
        "sequencing_libraries",
        *(
            library("1", id_, "X", library_type, sample_code=code)
            for id_, library_type, code in libraries
        ),
    )
    study.add("specimens", specimen("2", "X")).add(
        "receptor_results", result("1", "ER", "raw", sample_code="B")
    )
    assert_rows(run("link_one_sample"), [("1", DEFAULT_DATE, "L1", "X", "ER", "raw")])


def test_receptor_group_uses_latest_records_and_prioritizes_her2(run, study):
    study.add(
        "sequencing_libraries",
        library("2", "L1", "Y"),
        library("1", "L1", "X"),
        library("1", "L2", None),
    )
    study.add(
        "specimens",
        specimen("1", "X", "2019-01-01"),
        specimen("1", "X"),
        specimen("1", None),
    )
    study.add("receptor_results", *receptor_rows("1", "+.+"))
    assert_rows(
        run("library_receptor_groups"),
        [
            ("L1", 1, DEFAULT_TIMESTAMP, "Positive", None, "Positive", "HER2"),
            ("L2", 1, *[None] * 5),
        ],
    )


def test_best_library_has_most_reads_with_ties_broken_by_smallest_id(run, study):
    libraries = [
        ("L0", "Exome", 99),
        ("L0", "Exome", None),
        ("L2", "Exome", 5),
        ("L1", "Exome", 5),
        ("L3", "Transcriptome", None),
    ]
    study.add(
        "sequencing_libraries",
        *(
            library("1", id_, None, library_type, sample_code="A", read_count=n)
            for id_, library_type, n in libraries
        ),
        library("1", "L4", None, sample_code="B", read_count=1),
        library("1", "L5", None, sample_code=""),
    )
    assert_rows(
        run("paired_libraries"),
        [(1, "A", "L1", 5, "L3", None, True), (1, "B", "L4", 1, None, None, False)],
    )


def test_owner_mismatches_are_reported_and_grouped_transitively(run, study):
    study.add(
        "specimens",
        *(specimen(*row) for row in ("1A", "2A", "2A", "3B", "7C", "8 ", "9 ")),
    )
    study.add(
        "sequencing_libraries",
        library("1", "L1", "A"),
        library("2", "L2", "B"),
        library("07", "L3", "C"),
    )
    mismatches_df = run("specimen_owner_mismatches").drop("row_ord")
    assert_rows(mismatches_df, [("L1", "A", 1, 2, True), ("L2", "B", 2, 3, False)])
    assert_rows(run("participant_mixup_groups"), [(1, 1, 3), (2, 1, 3), (3, 1, 3)])


def test_biopsy_key_is_ambiguous_only_with_multiple_primary_specimens(run, study):
    study.add(
        "specimens",
        specimen("1", "B", tissue_site_id=7),
        specimen("01", "A"),
        specimen("1", "C", parent_specimen_id="A"),
        *[specimen("2", "D")] * 2,
        specimen("2", "E", f"{DEFAULT_DATE} 10:00:00"),
    )
    assert_rows(
        run("ambiguous_biopsy_keys"), [(1, DEFAULT_TIMESTAMP, 2, ["7"], "A", "B")]
    )


def test_lineage_is_classified_as_rooted_dangling_or_cyclic(run, study):
    parents = {"B": "A", "C": "B", "D": "gone", "E": "F", "F": "F"}
    derived = (
        specimen("1", id_, None, parent_specimen_id=parent)
        for id_, parent in parents.items()
    )
    study.add("specimens", specimen("1", "A"), *derived)
    rooted = [
        (id_, "rooted", "A", depth, DEFAULT_TIMESTAMP)
        for depth, id_ in enumerate("ABC")
    ]
    cyclic = [(id_, "cyclic", None, None, None) for id_ in "EF"]
    assert_rows(
        run("specimen_lineage"), [*rooted, ("D", "dangling", "D", 0, None), *cyclic]
    )
