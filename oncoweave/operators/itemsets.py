"""Frequent itemset mining by prefix growth, one item per iteration.

Spark's FP-growth builds a single tree from all of an item's transactions in one task, and overflows
the stack on a transaction with a few hundred frequent items. Here every step is a pre-aggregated
count or a join, so neither a common item nor a long transaction overloads a single task. Prefixes
are extended only with frequent items, and candidate itemsets are counted map-side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.operators.columns import stack_tables
from oncoweave.operators.joins import join_on
from oncoweave.workspace import materialize, materialize_with_metrics


def frequent_itemsets(
    transactions: DataFrame, items_col: str, min_count: int
) -> DataFrame:
    """Return every itemset found in at least ``min_count`` transactions, with its ``count``.

    ``items_col`` must hold arrays without duplicates or nulls. The output arrays are sorted.
    """
    # Each row represents ``weight`` transactions containing ``prefix``, with ``rest`` as suffix.
    suffixes = transactions.selectExpr(
        f"slice({items_col}, 1, 0) AS prefix",
        f"sort_array({items_col}) AS rest",
        "1L AS weight",
    )
    itemsets = []
    while True:
        extensions, metrics = materialize_with_metrics(
            suffixes.selectExpr("prefix", "explode(rest) AS item", "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("count"))
            .filter(F.col("count") >= min_count)
            .groupBy("prefix")
            .agg(F.collect_list(F.struct("item", "count")).alias("frequent")),
            can_grow=F.expr("any(size(frequent) > 1)"),
        )
        itemsets.append(extensions.selectExpr("prefix", "inline(frequent)"))
        if not metrics["can_grow"]:
            return stack_tables(itemsets).selectExpr(
                f"array_append(prefix, item) AS {items_col}", "count"
            )
        # Apriori pruning: only items frequent with a prefix can be frequent with a longer one.
        pruned = (
            join_on(suffixes, extensions.filter("size(frequent) > 1"), ["prefix"])
            .groupBy("prefix", F.expr("array_intersect(rest, frequent.item) AS rest"))
            .agg(F.sum("weight").alias("weight"))
        )
        suffixes = (
            materialize(pruned)
            .selectExpr("*", "posexplode(rest) AS (place, item)")
            .filter("place + 1 < size(rest)")
            .selectExpr(
                "array_append(prefix, item) AS prefix",
                "slice(rest, place + 2, size(rest)) AS rest",
                "weight",
            )
        )
