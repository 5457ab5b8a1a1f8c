"""Merge fixed-size sketches of a whole table without sending them all to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# Number of per-partition sketches merged into one at the first level.
FAN_IN = 256


def tree_aggregate(
    df: DataFrame, partial: Sequence[str], final: Sequence[str]
) -> DataFrame:
    """Aggregate ``df`` to one row: ``partial`` per partition group, then ``final`` across groups.

    Both are SQL aggregate expressions. A plain global aggregate would send the sketches of all
    input partitions, of which there may be a million, to a single task.
    """
    groups = df.withColumn(
        "_group", F.expr(f"spark_partition_id() DIV {FAN_IN}")
    ).groupBy("_group")
    sketches = groups.agg(*map(F.expr, partial)).drop("_group")
    # Some sketch types cannot be merged from zero inputs. Adding an empty sketch guarantees at
    # least one, and grouping by a constant excludes empty partitions from the merge.
    padded_sketches = sketches.unionByName(df.limit(0).selectExpr(*partial))
    return (
        padded_sketches.groupBy(F.lit(True).alias("_all"))
        .agg(*map(F.expr, final))
        .drop("_all")
    )
