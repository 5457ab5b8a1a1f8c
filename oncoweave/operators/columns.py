"""Helpers for selecting, renaming and ordering columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.functions.names import find_name_collisions, quoted
from oncoweave.specs import ColumnDescription


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``ValueError`` if any of ``names`` is missing from ``df`` (case-sensitive)."""
    existing_cols = df.columns
    if missing_cols := [name for name in names if name not in existing_cols]:
        raise ValueError(
            f"Unknown column(s) {missing_cols}; the table has {existing_cols}"
        )


def project_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the named columns in the given order."""
    require_columns(df, names)
    return df.selectExpr(*map(quoted, names))


def project_visible(df: DataFrame, columns: Sequence[ColumnDescription]) -> DataFrame:
    """Select the non-hidden ``columns`` in the given order."""
    return project_columns(df, [column.name for column in columns if not column.hidden])


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so that swaps and chained renames are safe."""
    require_columns(df, new_names)
    names = [new_names.get(name, name) for name in df.columns]
    if collisions := find_name_collisions(names):
        raise ValueError(f"Column names collide: {collisions}")
    return df.toDF(*names)


def apply_captions(df: DataFrame, columns: Sequence[ColumnDescription]) -> DataFrame:
    """Rename each column of ``df`` listed in ``columns`` to its caption."""
    existing_cols = df.columns
    return rename_columns(
        df, {c.name: c.caption for c in columns if c.name in existing_cols}
    )


def sort_columns(
    df: DataFrame, keys: Sequence[str], ascending: bool = True
) -> DataFrame:
    """Move ``keys`` to the front and sort the remaining columns by name."""
    non_key_cols = sorted(
        (name for name in df.columns if name not in keys), reverse=not ascending
    )
    return project_columns(df, [*keys, *non_key_cols])


def sort_rows(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Move ``keys`` to the front and sort rows by them, in ``tasks`` range partitions if given."""
    non_key_cols = [name for name in df.columns if name not in keys]
    df, sort_cols = project_columns(df, [*keys, *non_key_cols]), [
        quoted(key) for key in keys
    ]
    if tasks:
        return df.repartitionByRange(tasks, *sort_cols).sortWithinPartitions(*sort_cols)
    return df.orderBy(*sort_cols)


def empty_to_null(df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every string column."""
    return df.selectExpr(
        *(
            (
                f"nullif({quoted(name)}, '') AS {quoted(name)}"
                if dtype == "string"
                else quoted(name)
            )
            for name, dtype in df.dtypes
        )
    )


def any_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true where at least one of the named columns is non-null."""
    return F.expr(
        " OR ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "false"
    )


def all_not_null(names: Iterable[str]) -> Column:
    """Return a predicate that is true where all of the named columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in names) or "true"
    )


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive computed columns and block predicate pushdown on them.

    Spark pushes a filter below a plain projection by inlining the expression, so a parsed date
    would be parsed twice. Filters on a generator's output are not pushed down, while filters on
    the other columns still reach the scan.
    """
    values = F.struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", F.inline(F.array(values)))


def filter_any_not_null(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep the rows of a wide DataFrame where at least one of the named columns is non-null.

    The predicate is hidden from the optimizer. Otherwise, constraint propagation for a later join
    would derive one constraint per subset of the aliased columns: about a million for 20 columns.
    """
    return (
        with_columns_no_pushdown(df, _present=any_not_null(names))
        .filter("_present")
        .drop("_present")
    )


def stack_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)
