"""Window operations over each key's ordered rows that stay parallel under data skew.

A window sends all rows of a key to one task, which is the fastest plan for non-skewed keys. A key
with more than ``CROWD_LIMIT`` rows is split into segments instead: each segment is scanned
independently, seeded with the aggregate of the preceding segments.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oncoweave.operators.joins import join_on
from oncoweave.workspace import materialize, materialize_with_count

CROWD_LIMIT = 100_000


@dataclass(frozen=True, eq=False)
class Ordering:
    """A window partitioned by ``keys`` and sorted by ``order`` (non-null and unique per key).

    ``segment`` must be non-decreasing in ``order``, like the date of a timestamp. Call the window
    methods on the ordering that :meth:`apply` passes to its ``transform``.
    """

    keys: Sequence[str]
    order: str
    segment: Column
    segmented: bool = False

    def apply(
        self, df: DataFrame, transform: Callable[[DataFrame, Ordering], DataFrame]
    ) -> DataFrame:
        """Run ``transform`` separately on non-skewed and skewed keys, and union the results."""
        rows, row_count = materialize_with_count(df)
        if row_count <= CROWD_LIMIT:
            return transform(rows, self)
        key_counts = rows.groupBy(*self.keys).count()
        skewed_keys, skewed_count = materialize_with_count(
            key_counts.filter(F.col("count") > CROWD_LIMIT)
        )
        if not skewed_count:
            return transform(rows, self)
        non_skewed_result = transform(
            join_on(rows, skewed_keys, self.keys, "left_anti", null_safe=True), self
        )
        skewed_rows = join_on(rows, skewed_keys, self.keys, "left_semi", null_safe=True)
        return non_skewed_result.unionByName(
            transform(skewed_rows, replace(self, segmented=True))
        )

    def previous(
        self, df: DataFrame, name: str, *values: str, among: Column | None = None
    ) -> DataFrame:
        """Add a struct of ``order`` and ``values`` from the nearest preceding row.

        If ``among`` is given, only rows matching that condition are considered.
        """
        return self._scan(
            df, name, F.max, self._neighbor(values, among), backward=False
        )

    def following(
        self, df: DataFrame, name: str, *values: str, among: Column | None = None
    ) -> DataFrame:
        """Like :meth:`previous`, from the nearest following row."""
        return self._scan(df, name, F.min, self._neighbor(values, among), backward=True)

    def running_total(self, df: DataFrame, name: str, amount: Column) -> DataFrame:
        """Add the cumulative sum of a non-null integer ``amount``, including the current row."""
        with_prior_sum = self._scan(
            df, name, F.sum, amount.cast("long"), backward=False
        )
        return with_prior_sum.withColumn(name, F.coalesce(name, F.lit(0)) + amount)

    def running_count(
        self, df: DataFrame, name: str, among: Column | None = None
    ) -> DataFrame:
        """Add the inclusive running count of all rows, or of those matching ``among``."""
        increment = F.lit(1) if among is None else F.when(among, 1).otherwise(0)
        return self.running_total(df, name, increment)

    def _neighbor(self, values: Sequence[str], among: Column | None) -> Column:
        row = F.struct(self.order, *values)
        return row if among is None else F.when(among, row)

    def _scan(
        self,
        df: DataFrame,
        name: str,
        agg_func: Callable[[Column | str], Column],
        value: Column,
        backward: bool,
    ) -> DataFrame:
        """Aggregate ``value`` over the rows strictly before each row, or after it if ``backward``."""

        def agg_preceding(keys: Sequence[str], order: str) -> Column:
            direction = (
                F.desc_nulls_first(order) if backward else F.asc_nulls_first(order)
            )
            window = Window.partitionBy(*keys).orderBy(direction)
            return agg_func("_value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            )

        rows = df.withColumn("_value", value)
        if not self.segmented:
            return rows.withColumn(name, agg_preceding(self.keys, self.order)).drop(
                "_value"
            )

        # Each segment gets a seed row holding the aggregate of all preceding segments. Its order
        # value is null, so it sorts first, and it is dropped afterwards.
        rows = materialize(rows.withColumn("_segment", self.segment))
        segment_keys = [*self.keys, "_segment"]
        totals = rows.groupBy(*segment_keys).agg(agg_func("_value").alias("_value"))
        seed_rows = totals.withColumn("_value", agg_preceding(self.keys, "_segment"))
        return (
            rows.unionByName(seed_rows, allowMissingColumns=True)
            .withColumn(name, agg_preceding(segment_keys, self.order))
            .filter(F.col(self.order).isNotNull())
            .drop("_value", "_segment")
        )


def order_by_time(keys: Sequence[str], time_col: str) -> Ordering:
    """Order by a second-precision timestamp. Each segment is one day, so at most 86,400 rows."""
    return Ordering(keys, time_col, F.col(time_col).cast("date"))


def order_by_number(
    keys: Sequence[str], sequence_col: str, segment_bits: int = 18
) -> Ordering:
    """Order by a sequence number. Each segment spans ``2 ** segment_bits`` consecutive values."""
    return Ordering(keys, sequence_col, F.shiftright(sequence_col, segment_bits))
