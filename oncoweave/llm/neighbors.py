"""Approximate nearest neighbor search by cosine similarity, with one small-world graph per shard.

The index is a table with one row of flat arrays per shard, which can be written to Parquet and
searched later. Each query block is run against every shard, and the per-shard results are merged.
A task holds one shard and one block, regardless of table size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from oncoweave.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    prepare_workers,
    concat_ranges,
)
from oncoweave.llm.small_world import SmallWorldGraph
from oncoweave.workspace import task_count

INDEX_SCHEMA = (
    "dimensions int, shard long, degree int, vec_ids array<long>, copies array<long>, "
    "vectors array<double>, links array<int>"
)
HITS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class GraphSettings:
    """Index and search settings. A higher ``degree`` and wider beams increase recall and cost."""

    degree: int = 16
    build_beam: int = 64
    search_beam: int = 128
    shard_rows: int = 8192
    query_block_rows: int = 8192

    def __post_init__(self) -> None:
        if not 2 <= self.degree <= self.build_beam:
            raise ValueError("degree must be from 2 to build_beam")


def build_index(
    embeddings: DataFrame, settings: GraphSettings = GraphSettings()
) -> DataFrame:
    """Index the ``embedding`` of every ``vec_id``, in shards of about ``shard_rows`` vectors.

    Rows with a null id are skipped, as are vectors that are null, empty, all zero or contain null
    or non-finite values. Vectors of different dimensions go to different shards. Identical vectors
    share a node: ``copies`` holds the number of ``vec_ids`` per node. Other columns are ignored.
    """

    def build_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        unique_vectors, inverse = np.unique(
            _to_matrix(shard), axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(0).permutation(len(unique_vectors))
        assignments = np.column_stack(
            [np.argsort(permutation)[inverse.ravel()], shard["vec_id"]]
        )
        nodes, vec_ids = np.unique(assignments, axis=0).T
        vectors = unique_vectors[permutation]
        graph = SmallWorldGraph.build(
            _l2_normalize(vectors), settings.degree, settings.build_beam
        )
        arrays = {
            "vec_ids": vec_ids,
            "copies": np.bincount(nodes),
            "vectors": vectors.ravel(),
            "links": graph.links,
        }
        degree = pa.scalar(settings.degree, pa.int32())
        metadata = {"dimensions": [key[0]], "shard": [key[1]], "degree": [degree]}
        list_columns = {
            name: to_list_array(arr, [len(arr)]) for name, arr in arrays.items()
        }
        return pa.table(metadata | list_columns)

    prepare_workers(embeddings.sparkSession)
    sharded = _assign_partitions(
        _filter_valid_vectors(embeddings), settings.shard_rows, "shard"
    )
    # Range partitioning balances shards across tasks, whereas hash partitioning would cause skew.
    repartitioned = sharded.repartitionByRange(
        task_count(sharded.sparkSession), "dimensions", "shard"
    )
    return (
        repartitioned.distinct()
        .groupBy("dimensions", "shard")
        .applyInArrow(build_shard, INDEX_SCHEMA)
    )


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Return the ``k`` approximate nearest neighbors of each query.

    The result has ``query_id``, ``rank``, ``vec_id`` and the exact cosine similarity as ``score``.

    ``index`` is read twice, so materialize it first. ``queries`` has the same schema and validation
    rules as the indexed table. A query matches only vectors of the same dimension and never its own
    id, so it may get fewer than ``k`` results. Ties are broken by the smaller id. Duplicate id
    pairs are deduplicated, keeping the highest score.
    """

    def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        if not shard.num_rows or not query_block.num_rows:
            return HITS_SCHEMA.empty_table()
        return _search_shard(shard, query_block, k, max(settings.search_beam, k + 1))

    prepare_workers(index.sparkSession)
    query_blocks = _assign_partitions(
        _filter_valid_vectors(queries).distinct(), settings.query_block_rows, "block"
    )
    group_cols = ("dimensions", "shard", "block")
    hits = (
        _repartition_and_group(
            _replicate_to_partitions(index, "block", query_blocks), *group_cols
        )
        .cogroup(
            _repartition_and_group(
                _replicate_to_partitions(query_blocks, "shard", index), *group_cols
            )
        )
        .applyInArrow(search_block, "query_id long, vec_id long, score double")
    )
    unique_hits = hits.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return unique_hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, beam_width: int
) -> pa.Table:
    vec_ids, ids_per_node, vectors, links = (
        shard[name][0].values.to_numpy()
        for name in ("vec_ids", "copies", "vectors", "links")
    )
    vectors, queries = vectors.reshape(len(ids_per_node), -1), _to_matrix(query_block)
    graph = SmallWorldGraph(_l2_normalize(vectors), shard["degree"][0].as_py(), links)
    neighbors = graph.search(_l2_normalize(queries), beam_width)

    vectors, queries = _rescale_rows(vectors), _rescale_rows(queries)
    norms = (
        np.linalg.norm(vectors, axis=1)[neighbors]
        * np.linalg.norm(queries, axis=1)[:, None]
    )
    dot_products = np.column_stack(
        [(vectors[nodes] * queries).sum(axis=1) for nodes in neighbors.T]
    )
    scores = np.where(neighbors >= 0, dot_products / norms, -np.inf)

    # Keep k + 1 nodes, and up to k + 1 ids per node, because one hit may be the query itself.
    rows, cols = np.nonzero(
        (neighbors >= 0) & (scores >= np.sort(scores, axis=1)[:, [-k - 1]])
    )
    nodes = neighbors[rows, cols]
    counts = np.minimum(ids_per_node[nodes], k + 1)
    query_ids = np.repeat(query_block["vec_id"].to_numpy()[rows], counts)
    hit_ids = vec_ids[concat_ranges(lengths_to_offsets(ids_per_node)[nodes], counts)]
    hits = pa.table(
        [query_ids, hit_ids, np.repeat(scores[rows, cols], counts)], schema=HITS_SCHEMA
    )
    return hits.filter(query_ids != hit_ids)


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    typed = embeddings.selectExpr(
        "bigint(vec_id)", "CAST(embedding AS array<double>) AS vector"
    )
    is_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid = typed.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid.withColumn("dimensions", F.size("vector"))


def _with_summary(df: DataFrame, source: DataFrame, agg_expr: Column) -> DataFrame:
    """Join ``df`` with an aggregate of ``source`` grouped by ``dimensions``.

    The aggregate is broadcast because its row count cannot exceed the largest vector dimension.
    """
    return df.join(
        F.broadcast(source.groupBy("dimensions").agg(agg_expr)), "dimensions"
    )


def _assign_partitions(
    vectors: DataFrame, target_rows: int, partition_col: str
) -> DataFrame:
    """Add ``partition_col``, assigning about ``target_rows`` same-dimension vectors per partition.

    The id and vector are hashed together, so frequent values of either do not cause skew.
    """
    with_counts = _with_summary(
        vectors, vectors, F.ceil(F.count("*") / target_rows).alias("parts")
    )
    return with_counts.withColumn(
        partition_col, F.expr("pmod(xxhash64(vec_id, vector), parts)")
    ).drop("parts")


def _replicate_to_partitions(
    df: DataFrame, partition_col: str, partitioned: DataFrame
) -> DataFrame:
    """Replicate each row of ``df`` to every partition of ``partitioned`` with its dimension."""
    with_max = _with_summary(df, partitioned, F.max(partition_col).alias("last"))
    return with_max.withColumn(
        partition_col, F.expr("explode(sequence(0, last))")
    ).drop("last")


def _repartition_and_group(df: DataFrame, *group_cols: str) -> GroupedData:
    """Repartition and group by ``group_cols``.

    Groups are small but compute-heavy, so Spark must not coalesce their partitions.
    """
    repartitioned = df.repartition(4 * task_count(df.sparkSession), *group_cols)
    return repartitioned.toDF(*df.columns).groupBy(*group_cols)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )


def _rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two, which is exact and prevents overflow when squaring."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_rows(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
