"""Test table exports, the catalog export, and the output files of other jobs that write tables."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from oncoweave.errors import DataQualityError
from oncoweave.operators.filters import Filter
from oncoweave.plans.exports import catalog
from oncoweave.plans.exports.scans import scan_labeled, scan_table
from oncoweave.plans.exports.tables import (
    export_one_sample,
    export_table,
    export_table_csv,
)
from oncoweave.plans.genomics.calls import copy_number_matrix
from oncoweave.plans.linkage.links import link_samples
from oncoweave.plans.linkage.specimens import backfill_specimen_ids
from oncoweave.plans.markers.classification import classify_receptor_group
from oncoweave.plans.quality.keys import quarantine_bad_keys
from oncoweave.sources.study import Study
from oncoweave.sources.tables import LOOKUP_ENTRIES
from tests.comparison import as_text, assert_rows, to_multiset, read_part_files
from tests.studies import (
    DEFAULT_DATE,
    copy_number,
    described,
    library,
    result,
    specimen,
)


def test_exported_files_match_returned_rows(spark, awkward_study, out):
    rows = export_table_csv(spark, awkward_study, out).collect()
    header, written_rows = read_part_files(out / "sequencing_libraries", ",")
    assert header[:2] + header[4:] == [
        "Library ID",
        "Participant ID",
        "Protocol[Library_Type]",
        "Instrument",
        "Read Count",
        "Notes",
    ]
    assert to_multiset(written_rows) == to_multiset(as_text(rows))


def test_sample_filter_is_optional_and_matches_exactly(spark, study, out):
    samples = ["A", "a", "A ", None]
    study.add(
        "receptor_results",
        *(result("1", "ER", "x", sample_code=name) for name in samples),
    )
    for sample, expected_count in (("", 4), ("A", 1), ("absent", 0)):
        export_one_sample(spark, study.path, out, sample)
        header, rows = read_part_files(out / "receptor_results")
        assert (len(header), len(rows)) == (8, expected_count)


def test_undeclared_table_is_exported_using_catalog_metadata(spark, study, out):
    Path(study.path, "study").mkdir()
    doses = pa.table({"secret": ["s"], "target_id": [5], "mg": [20]})
    pq.write_table(doses, Path(study.path, "study", "doses.parquet"))
    gene_lookup = {"lookup_schema": "lists", "lookup_list": "gene", "lookup_key": "id"}
    study.add(
        "column_models",
        described("doses", "mg", "Dose"),
        described("doses", "secret", "Secret", hidden=True),
        described("doses", "target_id", "Target", **gene_lookup),
    )
    export_table(spark, study.path, out, "doses")
    assert read_part_files(out / "doses") == (["Dose", "Target"], [["20", "ERBB2"]])


def test_study_supports_mixed_file_formats(spark, study, tmp_path):
    folder = tmp_path / "mixed"
    entries = Study(spark, study.path).read(LOOKUP_ENTRIES)
    entries.write.orc(str(folder / "lists/lookup_entries.orc"))
    header = "row_ord,participant_id,document_date,doc_type_id,file_name,description,entered_at"
    line = '1,007,2020/01/01,2,a.pdf,"two ""short""\nlines",2020-03-08 02:30:00'
    (folder / "document_store.csv").write_bytes(f"{header}\r\n{line}\r\n".encode())
    assert_rows(
        scan_labeled(
            spark,
            folder,
            "document_store",
            filters=[Filter("entered_at", "gt", DEFAULT_DATE)],
        ),
        [("007", "2020/01/01", "Sequencing Report", "a.pdf", 'two "short"\nlines')],
    )


@pytest.mark.parametrize(
    ("table", "namespace"),
    [("absent", None), ("specimens", "lists"), ("../specimens", None)],
)
def test_rejects_unknown_tables(spark, study, table, namespace):
    with pytest.raises(ValueError, match="Unknown table"):
        scan_table(spark, study.path, table, namespace)


def test_catalog_export_reports_problems_and_skips_up_to_date_tables(
    spark, study, out, monkeypatch
):
    study.add("receptor_results", result("1", "ER", None)).add(
        "specimens", specimen("1", "X")
    )
    study.add(
        "column_models",
        described("receptor_results", "status", "Result"),
        described("receptor_results", "participant_id", "result"),
        described("receptor_results", "color", "Color"),
        described("specimens", "specimen_id", "Specimen"),
    )
    original_write = catalog.write_delimited
    written_tables = []

    def fail_once_on_specimens(df, path, **options):
        original_write(df, path, **options)
        written_tables.append(Path(path).name.split("-")[0])
        if Path(path).name == "specimens":
            raise InterruptedError

    monkeypatch.setattr(catalog, "write_delimited", fail_once_on_specimens)
    with pytest.raises(InterruptedError):
        catalog.export_study_catalog(spark, study.path, out)
    manifest = catalog.export_study_catalog(spark, study.path, out).collect()
    assert (
        written_tables.count("receptor_results"),
        written_tables.count("specimens"),
    ) == (1, 2)
    assert read_part_files(out / "receptor_results") == (
        ["Result", "result"],
        [["", "1"]],
    )
    assert read_part_files(out / "manifest")[1] == as_text(sorted(manifest))
    assert sorted(row[1:] for row in read_part_files(out / "catalog_problems")[1]) == [
        ["color", "Color", "unknown_column"],
        ["participant_id", "result", "caption_collides"],
        ["status", "Result", "caption_collides"],
    ]

    study.add("specimens", specimen("2", "Y"), specimen("3", None))
    catalog.export_study_catalog(spark, study.path, out)
    assert (
        written_tables.count("receptor_results"),
        written_tables.count("specimens"),
    ) == (1, 3)
    assert sorted(read_part_files(out / "specimens")[1]) == [[""], ["X"], ["Y"]]


@pytest.mark.parametrize("match_missing", [True, False])
def test_link_samples_writes_distinct_links_with_raw_values(
    spark, study, out, match_missing
):
    study.add(
        "sequencing_libraries",
        *[library("100", "L1", "X1")] * 2,
        library("100", "L2", "X1", "Transcriptome"),
        library("101", "L3", None),
        library("102", "L4", "X9"),
    )
    study.add("specimens", specimen("100", "X1"), specimen("104", None))
    study.add(
        "receptor_results",
        *[result("100", "ER", "Negative")] * 2,
        result("100", "ER", "High Expression"),
        result("100", "PR", "Positive", "2020/01/01"),
        *(
            result(participant, "PR", "Positive")
            for participant in ("101", "102", "104")
        ),
    )
    expected = [
        ("100", DEFAULT_DATE, "L1", "X1", "ER", status)
        for status in ("Negative", "High Expression")
    ]
    expected += [("101", DEFAULT_DATE, "L3", None, "PR", "Positive")] * match_missing
    assert_rows(
        link_samples(spark, study.path, out, match_missing=match_missing), expected
    )
    header, written_rows = read_part_files(out / "links")
    assert (
        ",".join(header)
        == "Participant ID,Collection Date,Library ID,Specimen ID,Marker,Status"
    )
    assert to_multiset(written_rows) == to_multiset(as_text(expected))


def test_matrix_has_a_column_for_each_gene_with_a_result(spark, study, out):
    study.add(
        "copy_number_calls",
        copy_number("10", "MYC", "Gain"),
        copy_number("9", "EGFR", "Loss"),
        copy_number("8", "KRAS", "Gain"),
        copy_number("8", "KRAS", None),
    )
    copy_number_matrix(spark, study.path, out, ascending=False)
    midnight = f"{DEFAULT_DATE} 00:00:00"
    assert read_part_files(out / "matrix") == (
        ["Participant ID", "Date", "MYC", "EGFR"],
        [["9", midnight, "", "Loss"], ["10", midnight, "Gain", ""]],
    )


def test_backfill_keeps_all_rows_and_existing_ids(spark, study, out):
    study.add("specimens", *(specimen(*row) for row in ("1A", "1A", "2B", "2C")))
    id_pairs = [("1", None), ("1", " "), ("1", "own"), ("2", ""), ("x", None)]
    study.add(
        "receptor_results",
        *(
            result(participant, "ER", "x", specimen_id=id_)
            for participant, id_ in id_pairs
        ),
    )
    backfill_specimen_ids(spark, study.path, out)
    backfilled_df = spark.read.parquet(
        str(out / "backfilled" / "receptor_results.parquet")
    )
    assert_rows(
        backfilled_df.select("participant_id", "specimen_id"),
        [("1", "A"), ("1", "A"), ("1", "own"), ("2", ""), ("x", None)],
    )


def test_quarantine_splits_all_rows_and_strict_mode_allows_only_missing_dates(
    spark, study, out
):
    study.add(
        "receptor_results",
        result(" 01", "ER", "kept"),
        result("2", "ER", "undated", " "),
    )
    quarantine_bad_keys(spark, study.path, out, strict=True)
    checked_df = spark.read.parquet(str(out / "checked" / "receptor_results.parquet"))
    assert_rows(
        checked_df.select("part", "participant", "status", "date_problem"),
        [("valid", 1, "kept", None), ("faulty", 2, "undated", "missing")],
    )
    study.add("specimens", specimen("3", "X", "2020-02-30"))
    with pytest.raises(DataQualityError, match="2020-02-30"):
        quarantine_bad_keys(spark, study.path, out, strict=True)


def test_strict_classification_raises_on_unclassified_biopsy(spark, study):
    study.add("receptor_results", result("1", "ER", "Positive"))
    assert classify_receptor_group(spark, study.path, strict=True).count() == 1
    study.add("receptor_results", result("2", "ER", "Negative"))
    with pytest.raises(DataQualityError, match="1 biopsies"):
        classify_receptor_group(spark, study.path, strict=True)
