"""Export a single study table as a decoded CSV or TSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from oncoweave import files
from oncoweave.operators.columns import empty_to_null
from oncoweave.operators.filters import filter_equals
from oncoweave.plans.exports.scans import decode_visible_columns
from oncoweave.sinks.delimited import write_delimited
from oncoweave.sources.study import Study
from oncoweave.sources.tables import DECLARED_TABLES
from oncoweave.specs import ColumnDescription
from oncoweave.workspace import resolve_output_folder


def export_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "copy_number_calls",
    sample: str | None = None,
    file_format: str = "tsv",
    columns: Sequence[ColumnDescription] | None = None,
) -> DataFrame:
    """Export any study table with hidden columns removed, codes decoded and captions as header.

    Files are written to a subfolder named after the table, and a rerun overwrites them. ``sample``
    filters by exact sample code. Without ``columns``, the column catalog's current descriptions
    apply, and a visible column missing from the table raises an error. Returns the exported rows,
    with empty strings converted to null because the files do not distinguish the two.
    """
    study = Study(spark, data_dir)
    spec = study.current(table, columns=columns)
    visible = [column for column in spec.columns if not column.hidden]
    df = filter_equals(study.read(spec), "sample_code", sample)
    exported = empty_to_null(decode_visible_columns(df, visible, study.lookups))
    path = files.join(
        resolve_output_folder(spark, output_dir, "export_table"), spec.name
    )
    write_delimited(
        exported, path, file_format, [c.caption for c in visible], replace=True
    )
    return exported.toDF(*(column.readable_name for column in visible))


def export_table_tsv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "sequence_variants",
) -> DataFrame:
    """Export a whole table as TSV in its standard layout; by default, the sequence variants."""
    return export_table(
        spark, data_dir, output_dir, table, columns=_standard_layout(table)
    )


def export_table_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "sequencing_libraries",
) -> DataFrame:
    """Export a whole table as CSV in its standard layout; by default, the sequencing libraries."""
    return export_table(
        spark, data_dir, output_dir, table, None, "csv", _standard_layout(table)
    )


def export_one_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    sample: str | None = "CTRL-A",
    table: str = "receptor_results",
) -> DataFrame:
    """Export one sample's rows as TSV; by default, the receptor results of a control sample."""
    return export_table(
        spark, data_dir, output_dir, table, sample, columns=_standard_layout(table)
    )


def export_with_text_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str = "variant_read_counts",
    columns: Sequence[ColumnDescription] | None = None,
) -> DataFrame:
    """Export a table whose lookup list has string keys; by default, the tracked variant counts.

    Such a list is a dedicated table that grows with the study, so it is joined rather than inlined
    in the query plan. Keys are matched as exact strings, and unmatched keys are left unchanged.
    """
    return export_table(spark, data_dir, output_dir, table, columns=columns)


def _standard_layout(table: str) -> Sequence[ColumnDescription] | None:
    """Return the declared columns, which keep recurring exports stable across catalog changes."""
    return DECLARED_TABLES[table].columns if table in DECLARED_TABLES else None
