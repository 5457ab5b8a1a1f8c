"""Deduplicate by key, keeping either the last row or the last non-null value of each column.

Both strategies require an ``order`` column that is unique per key, and treat null keys as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoweave.functions.names import column, quoted


def keep_last(df: DataFrame, keys: Sequence[str], order: str = "row_ord") -> DataFrame:
    """Keep the last row per key, so that a later null overwrites an earlier value.

    Spark keeps only each task's last row per key before the shuffle, which limits hot-key skew.
    """
    window = Window.partitionBy(*map(quoted, keys)).orderBy(column(order).desc())
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def last_non_null_value(value: Column | str, order: Column | str = "row_ord") -> Column:
    """Return an aggregate expression for the last non-null value."""
    value = column(value)
    return F.max_by(value, F.when(value.isNotNull(), column(order)))


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    order: str = "row_ord",
) -> DataFrame:
    """Return each column's last non-null value per key. Values may come from different rows."""
    return df.groupBy(*map(quoted, keys)).agg(
        *(last_non_null_value(name, order).alias(name) for name in value_cols)
    )
