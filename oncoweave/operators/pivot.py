"""Pivot from long to wide format: one row per key, and one column per attribute and value."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncoweave.functions.names import find_name_collisions, column, quoted
from oncoweave.functions.text import position_in
from oncoweave.operators.columns import (
    all_not_null,
    any_not_null,
    require_columns,
    sort_columns,
    sort_rows,
)
from oncoweave.operators.filters import filter_in_panel
from oncoweave.workspace import task_count


class Cell(NamedTuple):
    """A pivot output column, with its source attribute and value column.

    It takes the value of the attribute's last row or, with ``skip_nulls``, its last non-null value.
    """

    name: str
    attribute: str
    value: str
    skip_nulls: bool = False


def cell_caption(attribute: str, value: str, value_count: int) -> str:
    """``ER`` where there is one value column, and ``TP53 Result Type`` where there are several."""
    return attribute if value_count == 1 else f"{attribute} {value}".strip()


def pivot_cells(
    df: DataFrame,
    keys: Sequence[str],
    attribute: str,
    cells: Sequence[Cell],
    order: str = "row_ord",
) -> DataFrame:
    """Pivot ``df`` into ``cells`` in one pass with partial aggregation, returning one row per key.

    Each row's attribute is mapped to an index once and then compared as an integer, which takes
    about half the time of ``pivot`` with its string comparison in every cell.
    """
    if collisions := find_name_collisions([*keys, *(cell.name for cell in cells)]):
        raise ValueError(f"Column names collide: {collisions}")
    if not cells:
        return df.select(*map(quoted, keys)).distinct()
    attributes = list(dict.fromkeys(cell.attribute for cell in cells))

    def agg_last_value(cell: Cell) -> Column:
        condition = f"_place = {attributes.index(cell.attribute) + 1}"
        if cell.skip_nulls:
            condition += f" AND {quoted(cell.value)} IS NOT NULL"
        row = f"struct({quoted(order)} AS position, {quoted(cell.value)} AS value)"
        return F.expr(f"max(IF({condition}, {row}, NULL)).value AS {quoted(cell.name)}")

    indexed = df.withColumn("_place", position_in(attributes, attribute))
    return indexed.groupBy(*map(quoted, keys)).agg(*map(agg_last_value, cells))


def pivot_last(
    df: DataFrame,
    keys: Sequence[str],
    attribute: str,
    panel: Sequence[str],
    values: Sequence[str],
    order: str = "row_ord",
    ascending: bool = True,
) -> DataFrame:
    """Pivot the last non-null ``values`` of each attribute in ``panel`` into columns.

    Rows with a null key are dropped, as are keys with only null values. Every panel member gets
    its columns, sorted by name, so the schema does not depend on the data.
    """
    require_columns(df, [*keys, attribute, *values, order])
    cells = [
        Cell(cell_caption(member, value, len(values)), member, value, skip_nulls=True)
        for member, value in product(dict.fromkeys(panel), values)
    ]
    filtered = filter_in_panel(df, attribute, panel).filter(
        all_not_null(keys) & any_not_null(values)
    )
    return sort_columns(
        pivot_cells(filtered, keys, attribute, cells, order), keys, ascending
    )


def pivot_sparse(
    df: DataFrame, keys: Sequence[str], position: str, value: str, width: int
) -> DataFrame:
    """Pivot ``value`` into up to thousands of columns, by its ``position`` from 1 to ``width``.

    ``df`` must have at most one row per key and position. Each key's values are collected into a
    map and sorted by key before being expanded, so the sparse wide rows are never shuffled.
    """
    entries = F.collect_list(F.struct(column(position), column(value)))
    grouped = df.groupBy(*map(quoted, keys)).agg(
        F.map_from_entries(entries).alias("_cells")
    )
    pivot_exprs = [
        f"_cells[{n}] AS {quoted(f'{value}_{n}')}" for n in range(1, width + 1)
    ]
    ordered = sort_rows(grouped, keys, tasks=task_count(df.sparkSession))
    return ordered.selectExpr(*map(quoted, keys), *pivot_exprs)
