"""Filtered scans of study tables, in raw or decoded form."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oncoweave.operators.columns import apply_captions, project_visible
from oncoweave.operators.filters import Filter, apply_filters
from oncoweave.operators.joins import join_on
from oncoweave.operators.lookups import Lookups, build_dictionary
from oncoweave.plans.views.observations import COPY_NUMBER_PANEL
from oncoweave.sources.study import Study
from oncoweave.sources.tables import (
    COPY_NUMBER_CALLS,
    DOCUMENT_STORE,
    GENE,
    LOOKUP_ENTRIES,
)
from oncoweave.specs import ColumnDescription, Lookup, TableSpec

PANEL_AMPLIFICATIONS = (
    Filter("reported", "eq", True),
    Filter("copy_number", "gte", 4),
    Filter("copy_number", "lt", 20),
    Filter("gene_id/display_name", "in", COPY_NUMBER_PANEL),
)
RECENT_LAB_REPORTS = (
    Filter("doc_type_id/display_name", "in", ("Pathology Report", "Sequencing Report")),
    Filter("entered_at", "gte", "2020-01-01 00:00:00"),
)


def read_filtered(
    study: Study, table: TableSpec, filters: Sequence[Filter]
) -> DataFrame:
    """Read the raw rows of ``table`` that match all ``filters``."""
    return apply_filters(study.read(table), filters, table.columns, study.lookups)


def decode_visible_columns(
    df: DataFrame, columns: Sequence[ColumnDescription], lookups: Lookups
) -> DataFrame:
    """Select and decode the visible ``columns``, keeping their stored names."""
    if all(column.hidden for column in columns):
        raise ValueError("The table has no description of a visible column")
    return lookups.decode_all(project_visible(df, columns), columns)


def count_code_usage(
    study: Study, table: TableSpec, column: str
) -> tuple[DataFrame, Lookup]:
    """Return the number of ``uses`` of each ``code`` in a coded column, and the column's lookup."""
    column_spec = table.describe(column)
    if column_spec.lookup is None:
        raise ValueError(f"{table.name}.{column_spec.name} has no lookup")
    df = study.read(table)
    codes = df.select(
        study.lookups.code(df, column_spec.name, column_spec.lookup).alias("code")
    )
    return codes.groupBy("code").count().toDF("code", "uses"), column_spec.lookup


def scan_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "receptor_results",
    namespace: str | None = None,
    filters: Sequence[Filter] = (),
) -> DataFrame:
    """Read any study table as stored, keeping the rows that match all filters.

    An unknown table, column or operator raises an error.
    """
    study = Study(spark, data_dir)
    return read_filtered(study, study.find(table, namespace), filters)


def scan_labeled(
    spark: SparkSession,
    data_dir: str,
    table: str = "receptor_results",
    namespace: str | None = None,
    filters: Sequence[Filter] = (),
) -> DataFrame:
    """Read any study table with hidden columns removed, codes decoded and captions as names.

    The column metadata comes from the column catalog. Filters use the stored column names and are
    applied before decoding.
    """
    study = Study(spark, data_dir)
    spec = study.current(table, namespace)
    df = decode_visible_columns(
        read_filtered(study, spec, filters), spec.columns, study.lookups
    )
    return apply_captions(df, spec.columns)


def scan_lookup(
    spark: SparkSession,
    data_dir: str,
    table: str = "sequence_variants",
    column: str = "gene_id",
) -> DataFrame:
    """Read a coded column's full lookup list, with each code's number of ``uses`` in that column.

    Superseded and unlabeled rows are included, to show what an edit of the list would affect.
    """
    study = Study(spark, data_dir)
    usage_counts, lookup = count_code_usage(study, study.find(table), column)
    joined = join_on(study.lookups.rows(lookup), usage_counts, ["code"], "left")
    return joined.fillna({"uses": 0})


def scan_filtered_table(
    spark: SparkSession, data_dir: str, filters: Sequence[Filter] = PANEL_AMPLIFICATIONS
) -> DataFrame:
    """Read filtered copy-number calls with their gene; by default, reported amplifications.

    Use ``scan_table`` to apply the same filters to any table in any namespace.
    """
    study = Study(spark, data_dir)
    calls = read_filtered(study, COPY_NUMBER_CALLS, filters)
    return study.lookups.label(calls, "gene_id", GENE, "gene").select(
        "row_ord",
        "participant_id",
        "collection_date",
        "sample_code",
        "gene",
        "copy_number_result",
        "copy_number",
    )


def scan_document_store(
    spark: SparkSession, data_dir: str, filters: Sequence[Filter] = RECENT_LAB_REPORTS
) -> DataFrame:
    """Read filtered document records as stored; by default, lab reports entered since 2020."""
    return read_filtered(Study(spark, data_dir), DOCUMENT_STORE, filters)


def build_lookup_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective label and the entry count for each code in each lookup list."""
    return build_dictionary(Study(spark, data_dir).read(LOOKUP_ENTRIES))
