"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncoweave.operators.columns import stack_tables
from oncoweave.operators.joins import join_on
from oncoweave.workspace import materialize, materialize_with_metrics

# Hops per iteration. They reuse the same lookup table and reduce the number of materializations.
HOPS = 3


def trace_roots(nodes: DataFrame) -> DataFrame:
    """Resolve each node to its root, the most distant ancestor present in ``nodes``.

    ``nodes`` has a unique, non-null ``node``, its ``parent``, and a ``facts`` payload of any type.
    The result has ``node``, ``root``, the node's ``depth`` and ``root_facts``. The last three are
    null for a node whose path leads into a cycle.

    Uses pointer jumping: in each iteration, an unresolved node appends the paths of ``HOPS``
    successive ancestors, which multiplies the distance covered.
    """
    paths = nodes.selectExpr(
        "node", "node AS root", "0L AS depth", "facts AS root_facts", "parent"
    )
    resolved = []
    while True:
        paths, depths = materialize_with_metrics(
            paths,
            finished=F.expr("max(IF(parent IS NULL, depth, -1))"),
            unfinished=F.expr("min(IF(parent IS NULL, NULL, depth))"),
        )
        unresolved = paths.filter("parent IS NOT NULL")
        all_paths = stack_tables([*resolved, paths])
        resolved.append(paths.filter("parent IS NULL"))
        # An acyclic path has a node at every depth, so any node beyond a gap leads into a cycle.
        if (
            depths["unfinished"] is None
            or depths["unfinished"] > depths["finished"] + 1
        ):
            return stack_tables([*resolved, unresolved.select("node")]).drop("parent")
        paths = reduce(_pointer_jump, [all_paths] * HOPS, unresolved)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node ID in its ``component``, omitting isolated nodes.

    ``edges`` has two integer columns; self-loops are ignored. This is the alternating star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It never
    increases the edge count and never collects a node's adjacency list.
    """
    endpoints = edges.toDF("a", "b").filter("a <> b")
    directed_edges = endpoints.selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    ).distinct()
    directed_edges = materialize(directed_edges)
    while not _is_star_forest(directed_edges):
        directed_edges = materialize(_small_star(_large_star(directed_edges)))
    centers = directed_edges.selectExpr("other AS node", "other").distinct()
    return directed_edges.unionByName(centers).withColumnRenamed("other", "component")


def _pointer_jump(walkers: DataFrame, everyone: DataFrame) -> DataFrame:
    """Extend each unresolved path with its parent's path. A missing parent terminates the path."""
    parent_paths = everyone.selectExpr(
        "node AS via", "struct(root, depth, root_facts, parent) AS ahead"
    )
    # Resolved paths use their own node as the join key to avoid null-key skew.
    walkers = walkers.withColumn("via", F.coalesce("parent", "node"))
    joined = join_on(walkers, parent_paths, ["via"], "left")
    return joined.withColumn(
        "ahead", F.expr("IF(parent IS NULL, NULL, ahead)")
    ).selectExpr(
        "node",
        "coalesce(ahead.root, root) AS root",
        "depth + coalesce(ahead.depth + 1, 0) AS depth",
        "IF(ahead IS NULL, root_facts, ahead.root_facts) AS root_facts",
        "ahead.parent AS parent",
    )


def _min_neighbors(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that node's minimum neighbor, ``HOPS`` times."""
    min_neighbors = _min_neighbors(edges).withColumnRenamed("node", "other")
    for _ in range(HOPS):
        joined = join_on(edges, min_neighbors, ["other"], "left")
        edges = joined.selectExpr("node", "coalesce(lowest, other) AS other")
    return edges


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to its minimum neighbor."""
    return (
        join_on(edges, _min_neighbors(edges), ["node"])
        .selectExpr("IF(other = lowest, node, other) AS node", "lowest AS other")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, is_upper)"
    )
    per_node = endpoints.groupBy("node").agg(
        F.expr("any(is_upper) AND count(1) > 1 AS tangled")
    )
    return per_node.filter("tangled").isEmpty()
