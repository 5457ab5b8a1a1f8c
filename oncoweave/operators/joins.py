"""Equi-joins that stay balanced across tasks when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.functions.names import column, quoted, suffix_shared_names
from oncoweave.operators.columns import (
    all_not_null,
    project_columns,
    rename_columns,
    require_columns,
)
from oncoweave.workspace import materialize_with_metrics, task_count

# Target number of output rows per salt bucket in a many-to-many join.
LANE_ROWS = 250_000
# Approximate cap on salt buckets per key (or the session's task count, if higher).
# Past the cap, buckets grow in size instead.
MAX_LANES = 1_024


def join_on(
    rows: DataFrame,
    side: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns of the same name: ``inner``, ``left``, ``left_semi`` or ``left_anti``.

    Null keys match each other only if ``null_safe`` is set.

    Adaptive query execution (AQE) splits a skewed partition only when both join inputs come
    directly from a shuffle and no downstream operator relies on the partitioning. A plain join next
    to an aggregation on the same keys reuses that aggregation's shuffle, so it is never split.
    ``<=>`` hashes keys differently, which keeps the join eligible for skew handling in any plan.
    """
    if not null_safe:
        side = side.filter(all_not_null(keys))
        if how in ("inner", "left_semi"):
            rows = rows.filter(all_not_null(keys))
    key_aliases = {key: f"_key_{i}" for i, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    return rows.join(side.withColumnsRenamed(key_aliases), F.expr(condition), how).drop(
        *key_aliases.values()
    )


def semi_join(
    rows: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Return the ``rows`` whose ``keys`` occur in ``right``, ignoring duplicates in ``right``."""
    distinct_keys = project_columns(right, keys).distinct()
    return join_on(rows, distinct_keys, keys, "left_semi", null_safe)


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], null_safe: bool = False
) -> DataFrame:
    """Inner join like :func:`join_on`, salting keys with high fan-out to keep tasks balanced.

    AQE sees only a join's input sizes. Here each key is split into a grid of salt buckets sized
    for its output; a typical key needs just one. Each bucket costs a task and replicates input
    rows, so the hottest keys get larger buckets: their shuffle size grows with the inputs, not
    with the output. Both DataFrames are read twice.
    """
    if not null_safe:
        left = left.filter(all_not_null(keys))
        right = right.filter(all_not_null(keys))
    salt_grids, metrics = materialize_with_metrics(
        _compute_salt_grids(left, right, keys),
        lanes=F.sum(F.col("_left_lanes") * F.col("_right_lanes")),
    )

    def add_salt(rows: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        """Assign each row a salt for its side and replicate it for every salt of the other side."""
        key_fields = [*map(column, keys)]
        if metrics["lanes"]:
            salt = F.pmod(
                F.xxhash64(*map(column, rows.columns)), F.col(f"{salt_col}_lanes")
            )
            rows = join_on(rows, salt_grids, keys, "left", null_safe=True).withColumn(
                salt_col, salt
            )
            rows = rows.withColumn(
                other_salt_col,
                F.expr(f"explode_outer(sequence(0, {other_salt_col}_lanes - 1))"),
            )
            rows = rows.drop("_left_lanes", "_right_lanes")
            key_fields += ["_left", "_right"]
        salted = rows.withColumn("_lane", F.struct(*key_fields)).drop(
            salt_col, other_salt_col
        )
        # An explicit partition count stops AQE from coalescing partitions with small inputs.
        num_partitions = max(task_count(rows.sparkSession), metrics["lanes"] or 0)
        return salted.repartition(num_partitions, "_lane")

    salted_right = add_salt(right, "_right", "_left").drop(*keys)
    return add_salt(left, "_left", "_right").join(salted_right, "_lane").drop("_lane")


def join_tables(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Inner join, keeping every column and suffixing overlapping names with ``_x`` and ``_y``.

    A join key with the same name on both sides appears once. With ``null_safe``, rows with null
    keys form a Cartesian product, so use it only when null keys are rare.
    """
    require_columns(left, left_keys)
    require_columns(right, right_keys)
    key_pairs = list(zip(left_keys, right_keys, strict=True))
    keys = [f"_on_{i}" for i in range(len(key_pairs))]
    left = left.withColumns(dict(zip(keys, map(column, left_keys))))
    right = right.withColumns(dict(zip(keys, map(column, right_keys))))
    right = right.drop(
        *(right_key for left_key, right_key in key_pairs if left_key == right_key)
    )
    return join_many_to_many(
        *_disambiguate_columns(left, right, keys), keys, null_safe
    ).drop(*keys)


def align_outer(tables: Sequence[DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join DataFrames that have one row per key, with nulls where a key is missing."""

    def outer_join(left: DataFrame, right: DataFrame) -> DataFrame:
        left, right = _disambiguate_columns(left, right, keys)
        return left.join(right, list(keys), "full")

    return reduce(outer_join, tables)


def _compute_salt_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each skewed key's salt count per side. Square buckets minimize replication."""
    tagged_keys = (
        project_columns(rows, keys).withColumn("_is_left", F.lit(is_left))
        for rows, is_left in ((left, True), (right, False))
    )
    grouped = reduce(DataFrame.union, tagged_keys).groupBy(*map(column, keys))
    left_count, right_count = (
        F.expr(f"double(count_if({predicate}))")
        for predicate in ("_is_left", "!_is_left")
    )
    max_buckets = max(MAX_LANES, task_count(left.sparkSession))
    rows_per_bucket = F.greatest(
        left_count * right_count / max_buckets, F.lit(LANE_ROWS)
    )
    num_buckets = F.ceil(left_count * right_count / rows_per_bucket)
    left_buckets = F.least(num_buckets, F.ceil(left_count / F.sqrt(rows_per_bucket)))
    right_buckets = F.ceil(F.try_divide(num_buckets, left_buckets))
    salt_grids = grouped.agg(
        left_buckets.alias("_left_lanes"), right_buckets.alias("_right_lanes")
    )
    return salt_grids.filter("_left_lanes * _right_lanes > 1")


def _disambiguate_columns(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    left_cols = [name for name in left.columns if name not in keys]
    right_cols = [name for name in right.columns if name not in keys]
    new_left_cols, new_right_cols = suffix_shared_names(left_cols, right_cols)
    return (
        rename_columns(left, dict(zip(left_cols, new_left_cols))),
        rename_columns(right, dict(zip(right_cols, new_right_cols))),
    )
