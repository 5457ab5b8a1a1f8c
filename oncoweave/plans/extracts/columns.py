"""Extracts that select, rename, cast or decode columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oncoweave.functions.keys import parse_date, participant_number
from oncoweave.functions.status import STANDARD_VOCABULARY, Vocabulary
from oncoweave.operators import columns
from oncoweave.operators.lookups import build_dictionary
from oncoweave.plans.exports.scans import count_code_usage
from oncoweave.sources.study import Study
from oncoweave.sources.tables import RECEPTOR_RESULTS
from oncoweave.specs import TableSpec


def project_visible(
    spark: SparkSession, data_dir: str, table: str = "specimens"
) -> DataFrame:
    """Select a table's visible columns, keeping their storage names."""
    study = Study(spark, data_dir)
    spec = study.find(table)
    return columns.project_visible(study.read(spec), spec.columns)


def apply_captions(
    spark: SparkSession, data_dir: str, table: str = "document_store"
) -> DataFrame:
    """Rename each column described in the table spec to its caption."""
    study = Study(spark, data_dir)
    spec = study.find(table)
    return columns.apply_captions(study.read(spec), spec.columns)


def project_columns(
    spark: SparkSession,
    data_dir: str,
    table: str = "sequencing_libraries",
    names: Sequence[str] = ("participant_id", "library_id", "specimen_id"),
) -> DataFrame:
    """Select the named columns from a table, raising an error if any is unknown."""
    study = Study(spark, data_dir)
    return columns.project_columns(study.read(study.find(table)), names)


def align_key_names(
    spark: SparkSession, data_dir: str, table: str = "copy_number_calls"
) -> DataFrame:
    """Rename a table's date column to ``date_text`` so that key names match across tables."""
    study = Study(spark, data_dir)
    spec = study.find(table)
    return columns.rename_columns(study.read(spec), {_date_column(spec): "date_text"})


def cast_entity_id(
    spark: SparkSession,
    data_dir: str,
    table: str = "receptor_results",
    strict: bool = False,
) -> DataFrame:
    """Return raw and numeric participant IDs. Invalid IDs become null, or raise if ``strict``."""
    study = Study(spark, data_dir)
    parsed_id = participant_number("participant_id", strict).alias("participant")
    return study.read(study.find(table)).select("row_ord", "participant_id", parsed_id)


def parse_dates(
    spark: SparkSession,
    data_dir: str,
    table: str = "receptor_results",
    extra_formats: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return raw and parsed dates. Invalid dates become null, or raise if ``strict``."""
    study = Study(spark, data_dir)
    spec = study.find(table)
    parsed_date = parse_date(_date_column(spec), extra_formats, strict).alias(
        "biopsy_date"
    )
    return study.read(spec).select("row_ord", spec.date_column, parsed_date)


def recode_values(
    spark: SparkSession, data_dir: str, vocabulary: Vocabulary = STANDARD_VOCABULARY
) -> DataFrame:
    """Return each result's raw status and the recoded value used in reports."""
    results = Study(spark, data_dir).read(RECEPTOR_RESULTS)
    return results.select(
        "row_ord", "status", vocabulary.recode("status").alias("recoded")
    )


def build_lookup(
    spark: SparkSession,
    data_dir: str,
    table: str = "copy_number_calls",
    column: str = "gene_id",
) -> DataFrame:
    """Return the label and usage count of each lookup code that occurs in a column."""
    study = Study(spark, data_dir)
    usage_counts, lookup = count_code_usage(study, study.find(table), column)
    dictionary = build_dictionary(study.lookups.rows(lookup), list_keys=())
    return dictionary.join(usage_counts, "code").select("code", "label", "uses")


def decode_lookups(
    spark: SparkSession, data_dir: str, table: str = "sequencing_libraries"
) -> DataFrame:
    """Replace the codes in each of a table's coded columns with their labels."""
    study = Study(spark, data_dir)
    spec = study.find(table)
    return study.lookups.decode_all(study.read(spec), spec.columns)


def _date_column(spec: TableSpec) -> str:
    if spec.date_column is None:
        raise ValueError(f"{spec.name} has no date column")
    return spec.date_column
