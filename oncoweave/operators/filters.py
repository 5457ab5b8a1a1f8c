"""Row filters. Null and NaN values never satisfy a comparison."""

from __future__ import annotations

import datetime
import operator
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType

from oncoweave.functions.names import column
from oncoweave.operators.columns import require_columns
from oncoweave.operators.joins import semi_join
from oncoweave.operators.lookups import Lookups
from oncoweave.specs import ColumnDescription

OPERATORS = {
    "eq": operator.eq,
    "neq": operator.ne,
    "gt": operator.gt,
    "gte": operator.ge,
    "lt": operator.lt,
    "lte": operator.le,
    "in": lambda value, *choices: value.isin(*choices),
}
LABEL_SUFFIX = "/display_name"


@dataclass(frozen=True)
class Filter:
    """A predicate on a stored column, such as ``Filter("copy_number", "gte", 4)``.

    The column ``gene_id/display_name`` refers to the lookup label of ``gene_id``. The ``in``
    operator takes a list. Strings are cast to the column's data type.
    """

    column: str
    operator: str
    value: Any

    def __post_init__(self):
        if self.operator not in OPERATORS:
            raise ValueError(
                f"Unknown operator {self.operator!r}; use one of {list(OPERATORS)}"
            )
        if (self.operator == "in") != isinstance(
            self.value, (list, tuple, set, frozenset)
        ):
            raise ValueError(
                f"{self}: 'in' takes a list, and the other operators one value"
            )

    @property
    def values(self) -> list[Any]:
        return list(self.value) if self.operator == "in" else [self.value]

    def condition(self, df: DataFrame, name: str) -> Column:
        """Build this filter's predicate for the column ``name`` of ``df``."""
        data_type = df.schema[name].dataType
        literals = [_typed_literal(value, data_type) for value in self.values]
        predicate = OPERATORS[self.operator](column(name), *literals)
        if isinstance(data_type, (DoubleType, FloatType)):
            return predicate & ~F.isnan(column(name))
        return predicate


def apply_filters(
    df: DataFrame,
    filters: Iterable[Filter],
    columns: Sequence[ColumnDescription],
    lookups: Lookups,
) -> DataFrame:
    """Keep the rows that match all ``filters``. ``columns`` gives each column's lookup table."""
    lookup_by_column = {spec.name: spec.lookup for spec in columns}
    for row_filter in filters:
        name = row_filter.column.removesuffix(LABEL_SUFFIX)
        require_columns(df, [name])
        if name == row_filter.column:
            df = df.filter(row_filter.condition(df, name))
        elif not lookup_by_column.get(name):
            raise ValueError(
                f"Unknown column {row_filter.column!r}: {name} has no lookup"
            )
        elif row_filter.operator in ("eq", "in"):
            df = lookups.where_label(
                df, name, lookup_by_column[name], row_filter.values
            )
        else:
            labeled = lookups.label(df, name, lookup_by_column[name], "_tested")
            df = labeled.filter(row_filter.condition(labeled, "_tested")).drop(
                "_tested"
            )
    return df


def filter_equals(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Keep exact matches. No filter is applied if ``value`` is ``None`` or an empty string."""
    if value is None or value == "":
        return df
    require_columns(df, [name])
    return df.filter(column(name) == value)


def filter_range(df: DataFrame, value: Column | str, low: int, high: int) -> DataFrame:
    """Keep rows where ``low <= value < high``, so that adjacent ranges do not overlap."""
    return df.filter((column(value) >= low) & (column(value) < high))


def filter_reported(
    df: DataFrame, enabled: bool = True, flag: str = "reported"
) -> DataFrame:
    """If ``enabled``, keep only the calls included in the lab report."""
    return df.filter(column(flag)) if enabled else df


def filter_in_panel(df: DataFrame, name: str, panel: Iterable[Any]) -> DataFrame:
    """Keep the rows whose marker or gene is in ``panel``."""
    return df.filter(column(name).isin(list(panel)))


def slice_cohort(
    df: DataFrame, name: str, members: DataFrame | Iterable[Any]
) -> DataFrame:
    """Filter to cohort ``members``, given as values or as a DataFrame with the column ``name``."""
    if isinstance(members, DataFrame):
        return semi_join(df, members, [name])
    return filter_in_panel(df, name, members)


def select_entity(df: DataFrame, name: str, value: Any) -> DataFrame:
    """Filter to a single entity and drop its identifier column."""
    return df.filter(column(name) == value).drop(name)


def _typed_literal(value: Any, data_type: DataType) -> Column:
    if isinstance(value, (str, datetime.date)):
        return F.lit(str(value)).cast(data_type)
    return F.lit(value)
