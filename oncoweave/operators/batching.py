"""Partition rows by batch id so that operations within a batch share a single shuffle."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncoweave.operators.columns import stack_tables
from oncoweave.operators.joins import join_on
from oncoweave.workspace import materialize

BATCH_COLUMN = "_batch"


@dataclass(frozen=True)
class Batching:
    """Partitioning by ``BATCH_COLUMN`` into ``tasks`` partitions, disabled if ``tasks`` is unset."""

    tasks: int | None = None

    @property
    def keys(self) -> list[str]:
        """Extra window or grouping keys that avoid reshuffling rows after :meth:`gather`."""
        return [BATCH_COLUMN] if self.tasks else []

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition by batch id if batching is enabled."""
        return df.repartition(self.tasks, BATCH_COLUMN) if self.tasks else df

    def gather_described(
        self, df: DataFrame, key: str, enrich: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Repartition like :meth:`gather`, adding the columns ``enrich`` computes for each ``key``.

        Each key is enriched once per batch. Lookup rows are shuffled with the data to avoid a join.
        """
        lookup = enrich(df.select(key, *self.keys).distinct())
        if not self.tasks:
            return join_on(df, materialize(lookup), [key], "left")
        added_cols = lookup.drop(key, BATCH_COLUMN).columns
        window = Window.partitionBy(key, BATCH_COLUMN)
        return (
            self.gather(stack_tables([df.withColumn("_is_row", F.lit(True)), lookup]))
            .withColumns(
                {
                    name: F.first(name, ignorenulls=True).over(window)
                    for name in added_cols
                }
            )
            .filter("_is_row")
            .drop("_is_row")
        )
