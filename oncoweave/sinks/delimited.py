"""CSV and TSV output that other tools can read back without loss.

Each output is a folder of part files, each with a header row. Nulls and empty strings are both
written as empty fields, arrays as JSON, and timestamps as ``2020-03-01 14:30:00``, with fractional
seconds only when nonzero. For sorted output, reading the part files in name order preserves the
row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    MapType,
    StructField,
    StructType,
    TimestampNTZType,
)

from oncoweave.formats import get_delimited_options
from oncoweave.functions.names import quoted
from oncoweave.functions.text import safe_folder_name
from oncoweave.operators.columns import sort_rows
from oncoweave.sinks.replacing import new_output
from oncoweave.workspace import task_count


def write_delimited(
    df: DataFrame,
    path: str,
    file_format: str = "tsv",
    header: Sequence[str] | None = None,
    replace: bool = False,
) -> None:
    """Write ``df`` with its current partitioning and row order, without a shuffle.

    ``header`` gives a caption for each column of ``df``.
    """
    _write(df, path, file_format, _build_caption_map(df.columns, header), replace)


def write_report(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    header: Sequence[str] | None = None,
    replace: bool = False,
) -> None:
    """Write a TSV report sorted by ``keys``, which become its first columns."""
    _write(
        sort_rows(df, keys),
        path,
        "tsv",
        _build_caption_map(df.columns, header),
        replace,
    )


def write_partitioned_reports(
    df: DataFrame,
    path: str,
    partition_col: str,
    keys: Sequence[str],
    header: Sequence[str] | None = None,
    replace: bool = False,
) -> None:
    """Write one sorted report per value of ``partition_col`` in a single pass.

    Each report is written to ``<partition_col>=<value>`` without the partition column, so
    ``header`` covers only the remaining columns. Rows are range-partitioned to balance the work
    across tasks, whether there is one large report or many small ones.
    """
    captions = _build_caption_map(
        [name for name in df.columns if name != partition_col], header
    )
    sanitized_df = df.withColumn(partition_col, safe_folder_name(partition_col))
    sorted_df = sort_rows(
        sanitized_df, [partition_col, *keys], tasks=task_count(df.sparkSession)
    )
    _write(sorted_df, path, "tsv", captions, replace)


def read_delimited(
    spark: SparkSession, path: str, schema: StructType | str, file_format: str = "tsv"
) -> DataFrame:
    """Read output written by this module. The columns of ``schema`` are matched by position."""
    options = get_delimited_options(file_format) | {"enforceSchema": True}
    return spark.read.schema(schema).load(path, **options)


def _build_caption_map(
    columns: Sequence[str], header: Sequence[str] | None
) -> dict[str, str]:
    return dict(zip(columns, header or columns, strict=True))


def _write(
    df: DataFrame, path: str, file_format: str, captions: dict[str, str], replace: bool
) -> None:
    """Write the columns in ``captions``, partitioning the output by any remaining columns."""
    options = get_delimited_options(file_format)
    exprs = {field.name: _format_field_expr(field) for field in df.schema}
    if len(captions) == 1:
        # In single-column output, an empty field would be a blank line, which Spark skips.
        (name,) = captions
        exprs[name] = f"coalesce(string({exprs[name]}), '')"
        options["emptyValue"] = '""'
    output_df = df.selectExpr(*exprs.values()).toDF(
        *(captions.get(name, name) for name in exprs)
    )
    partition_cols = [name for name in exprs if name not in captions]
    with new_output(df.sparkSession, path, replace) as target:
        output_df.write.save(target, partitionBy=partition_cols or None, **options)


def _format_field_expr(field: StructField) -> str:
    if isinstance(field.dataType, TimestampNTZType):
        return f"string({quoted(field.name)})"
    if isinstance(field.dataType, (ArrayType, MapType, StructType)):
        return f"to_json({quoted(field.name)})"
    return quoted(field.name)
