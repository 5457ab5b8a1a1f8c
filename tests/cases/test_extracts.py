"""Tests for scans, exports and single-transformation jobs."""

from datetime import datetime

from tests.comparison import assert_rows, read_part_files
from tests.studies import (
    DEFAULT_DATE,
    DEFAULT_TIMESTAMP,
    lookup_entry,
    receptor_rows,
    result,
    specimen,
    variant,
)


def test_document_filters_include_start_date_and_keep_duplicates(run, study):
    docs = [
        (1, DEFAULT_TIMESTAMP),
        (1, DEFAULT_TIMESTAMP),
        (2, datetime(2019, 12, 31, 23)),
        (2, None),
        (9, DEFAULT_TIMESTAMP),
    ]
    study.add(
        "document_store",
        *({"doc_type_id": type_id, "entered_at": ts} for type_id, ts in docs)
    )
    assert_rows(run("scan_document_store").select("doc_type_id"), [(1,), (1,)])


def test_conversions_return_raw_and_cleaned_values(run, study):
    study.add(
        "receptor_results",
        result(" 007", "ER", "Equivocal", "2020/01/01T14:30:00"),
        result("7.0", "ER", "N/A", "2021-02-29"),
    )
    assert_rows(run("cast_entity_id").drop("row_ord"), [(" 007", 7), ("7.0", None)])
    assert_rows(
        run("parse_dates").select("biopsy_date"),
        [(datetime(2020, 1, 1, 14, 30),), (None,)],
    )
    assert_rows(
        run("recode_values").drop("row_ord"),
        [("Equivocal", "Negative"), ("N/A", "N/A")],
    )


def test_hidden_columns_and_captions(run):
    visible_columns = [
        "specimen_id",
        "participant_id",
        "collection_date",
        "tissue_site_id",
    ]
    assert run("project_visible").columns == visible_columns
    assert run("apply_captions").columns[:4] == [
        "Row",
        "Participant ID",
        "Date",
        "Document Type",
    ]


def test_lookup_uses_last_labeled_entry_per_code(run, study):
    study.add(
        "lookup_entries",
        lookup_entry("gene", 1, "p53"),
        lookup_entry("gene", 1, "no", has_label=False),
        lookup_entry("gene", 2, None),
    )
    study.add("copy_number_calls", *({"gene_id": code} for code in (1, 1, 2, 77)))
    dictionary_df = run("build_lookup_dictionary").filter(
        "code < 3 AND list_name IN ('gene', 'marker')"
    )
    assert_rows(
        dictionary_df.drop("list_schema", "key_column"),
        [
            ("gene", 1, "p53", 2),
            ("gene", 2, None, 2),
            ("marker", 1, "ER", 1),
            ("marker", 2, "PR", 1),
        ],
    )
    assert_rows(run("build_lookup"), [(1, "p53", 2), (2, None, 1)])
    entries_df = run("scan_lookup", table="copy_number_calls").filter("code IN (1, 3)")
    assert_rows(
        entries_df.select("display_name", "uses"),
        [("TP53", 2), ("p53", 2), ("no", 2), ("BRCA1", 0)],
    )


def test_pivots(run, study):
    study.add(
        "receptor_results",
        *receptor_rows("1", "+.-"),
        result("1", "Ki-67", "High Expression")
    )
    study.add("receptor_results", *receptor_rows("2", "+.."), result("2", "ER", None))
    assert_rows(
        run("pivot_single", panel=["Ki-67", "ER"]),
        [(1, DEFAULT_TIMESTAMP, "Positive", "Positive")],
    )
    assert_rows(
        run("classify_subtype"),
        [(1, DEFAULT_TIMESTAMP, "Positive", "Negative", None, "Luminal A")],
    )
    study.add(
        "sequence_variants",
        variant("1", "TP53", 1, result_type="Somatic"),
        variant("1", "TP53", 2, "Deletion"),
    )
    pivoted_df = run("pivot_multi", panel=["TP53"])
    assert pivoted_df.columns[2:] == [
        "TP53 Protein Variant Type",
        "TP53 Result Type",
        "TP53 Variant Type",
    ]
    assert_rows(pivoted_df, [(1, DEFAULT_TIMESTAMP, None, "Somatic", "Deletion")])
    assert run("sort_columns").columns[2:] == ["ERBB2", "CDKN2A", "CCND1"]


def test_dumps_and_exports_preserve_special_characters(run, study, out):
    text = ' a,"b"\tc\nd '
    study.add("document_store", {"description": text}).add(
        "specimens", specimen("007", text)
    )
    assert run("write_csv", output_dir=out).first().description == text
    assert run("write_tsv", output_dir=out).first().specimen_id == text
    assert read_part_files(out / "specimens")[1][0][1:4] == [text, "007", DEFAULT_DATE]
    study.add(
        "sequence_variants",
        *[variant(" 07", "TP53", 1, sample_code="", variant_type_id=9)] * 2
    )
    exported_df = run("export_table_tsv").select(
        "participant_id", "sample_code", "gene", "variant_type"
    )
    assert_rows(exported_df, [(" 07", None, "TP53", "9")] * 2)
