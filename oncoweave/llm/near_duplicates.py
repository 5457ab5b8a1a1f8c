"""Near-duplicate document clustering using MinHash LSH with Bayesian and exact verification.

Candidate pairs are never materialized as rows, because their number is quadratic in the size of a
duplicate group. Instead:

1. Documents with identical shingle sets are linked to the smallest id, which represents them all.
2. Overlapping LSH buckets are merged into *neighborhoods*, so each text is shuffled about once.
3. In large neighborhoods, documents with provably too many unique shingles to match are pruned.
   This removes candidates that share only boilerplate.
4. Each neighborhood is partitioned into blocks of bounded size, and a task verifies the candidates
   in a block. A few members are replicated to every block to connect the parts of a large cluster.
5. In multi-block neighborhoods, blocks that still contain different clusters are compared pairwise.
   Every candidate pair is therefore verified, pruned, or already in the same cluster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from oncoweave.llm.batches import to_list_array, map_column
from oncoweave.llm.corpus import shuffle_cleanup, sanitized_text
from oncoweave.llm.minhash import MinHashRule, merge_clusters
from oncoweave.operators.graphs import connected_components
from oncoweave.operators.joins import join_on
from oncoweave.workspace import materialize, materialize_with_metrics

# Approximate shingles per block. A fixed overhead per document also bounds the document count.
BLOCK_WEIGHT = 1_000_000
_WEIGHT_EXPR = "sum(n_shingles + 500)"
# Fraction of a block taken up by members that are replicated to all blocks.
REPLICATION_FRACTION = 0.05


def cluster_near_duplicates(
    docs: DataFrame, rule: MinHashRule = MinHashRule(), block_weight: int = BLOCK_WEIGHT
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Null,
    empty or blank texts have no shingles and no matches. Rows with the same id share a cluster.
    Rows with a null id have no cluster and are kept. Texts are never truncated, and other columns
    are ignored. ``block_weight`` bounds memory per task and does not affect the result.
    """
    with shuffle_cleanup(docs.sparkSession):
        texts = docs.select(
            F.col("doc_id").cast("long"), sanitized_text().cast("binary").alias("text")
        )
        sketches = materialize(_compute_sketches(texts, rule))
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        representatives = valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.any_value("bands").alias("bands")
        )
        exact_matches = join_on(
            valid_sketches.drop("bands"), representatives.drop("bands"), ["digest"]
        )

        members = _build_neighborhoods(
            representatives.selectExpr("first AS doc_id", "explode(bands) AS key")
        )
        members = members.join(valid_sketches.drop("bands"), "doc_id")
        members, has_multiple_blocks = _partition_neighborhoods(members, block_weight)
        texts = materialize(texts.join(members, "doc_id", "left_semi"))
        members = members.withColumn("central", F.lit(False))
        if has_multiple_blocks:
            candidates = _prune_candidates(members.filter("blocks > 1"), texts, rule)
            members = (
                members.filter("blocks = 1").unionByName(candidates).drop("blocks")
            )
            members, has_multiple_blocks = _partition_neighborhoods(
                members, block_weight
            )

        intra_block_edges = _verify(_single_block_tiles(members), texts, rule)
        clusters = connected_components(
            exact_matches.select("doc_id", "first").union(intra_block_edges)
        )
        if has_multiple_blocks:
            cross_block_edges = _verify(
                _block_pair_tiles(members, clusters, block_weight), texts, rule
            )
            clusters = connected_components(clusters.union(cross_block_edges))

    labeled = sketches.join(clusters, F.col("doc_id") == F.col("node"), "left")
    return labeled.selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(component, doc_id) AS component_id",
        "coalesce(component = doc_id, true) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashRule = MinHashRule()
) -> DataFrame:
    """Return the document with the smallest id in each cluster, preserving all columns.

    Rows with the same id are deduplicated to the one whose text sorts first. All rows with a null
    id are kept.
    """
    duplicate_ids = (
        cluster_near_duplicates(docs, rule).filter("NOT kept").select("doc_id")
    )
    rows = docs.select(F.struct("*").alias("doc"), "doc_id").filter(
        "doc_id IS NOT NULL"
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("doc.text"))
    )
    deduped = (
        rows.join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("nth", row_num)
        .filter("nth = 1")
    )
    return deduped.select("doc.*").union(docs.filter("doc_id IS NULL"))


def _compute_sketches(texts: DataFrame, rule: MinHashRule) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = [rule.shingles(text) for text in batch.to_pylist()]
        band_keys = rule.band_keys(np.stack([rule.signature(s) for s in shingle_sets]))
        return [
            pa.array(map(len, shingle_sets), pa.int64()),
            pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()),
            to_list_array(band_keys.ravel(), [rule.bands] * len(shingle_sets)),
        ]

    output_schema = "n_shingles long, digest binary, bands array<long>"
    return map_column(texts, F.col("text"), sketch_batch, output_schema, ["doc_id"])


def _build_neighborhoods(band_keys: DataFrame) -> DataFrame:
    """Return ``hub`` and ``doc_id`` pairs such that documents with a common band key share a hub.

    A bucket's pivot is its smallest id. Its hub is the smallest id sharing any bucket with that
    pivot.
    """
    buckets = band_keys.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    shared_buckets = buckets.filter("size > 1")
    edges = materialize(
        join_on(band_keys, shared_buckets, ["key"]).select("pivot", "doc_id").distinct()
    )
    hubs = edges.groupBy("doc_id").agg(F.min("pivot")).toDF("pivot", "hub")
    return join_on(edges, hubs, ["pivot"]).select("hub", "doc_id").distinct()


def _assign_blocks(
    members: DataFrame, group: list[str], block_weight: int
) -> DataFrame:
    """Add each group's block count (``blocks``) and each member's hash-assigned ``block``."""
    block_counts = members.groupBy(*group).agg(
        F.expr(f"ceil({_WEIGHT_EXPR} / {block_weight}) AS blocks")
    )
    return join_on(members, block_counts, group).withColumn(
        "block", F.expr("pmod(hash(doc_id), blocks)")
    )


def _partition_neighborhoods(
    members: DataFrame, block_weight: int
) -> tuple[DataFrame, bool]:
    """Return the members with blocks assigned, and whether any neighborhood has multiple blocks."""
    partitioned, metrics = materialize_with_metrics(
        _assign_blocks(members, ["hub"], block_weight),
        crowded=F.expr("count_if(blocks > 1) > 0"),
    )
    return partitioned, metrics["crowded"]


def _prune_candidates(
    members: DataFrame, texts: DataFrame, rule: MinHashRule
) -> DataFrame:
    """Drop members that cannot reach the threshold, and flag each hub's ``central`` member.

    Shingles unique to a member (counted in ``own``) are in all of its unions but none of its
    intersections. The central member has the fewest, so it gives an upper bound on similarity.
    """

    def shingle_batch(batch: pa.Array) -> list[pa.Array]:
        shingle_sets = [rule.shingles(text) for text in batch.to_pylist()]
        list_array = to_list_array(
            np.concatenate(shingle_sets).view(np.int64), [len(s) for s in shingle_sets]
        )
        return [pa.array(map(xxh3_128_digest, shingle_sets), pa.binary()), list_array]

    member_texts = members.select("hub", "doc_id").join(texts, "doc_id")
    shingle_sets = map_column(
        member_texts,
        F.col("text"),
        shingle_batch,
        "digest binary, items array<long>",
        ["hub"],
    )
    unique_counts = (
        shingle_sets.selectExpr(
            "hub", "xxhash64(digest) AS owner", "explode(items) AS shingle"
        )
        .groupBy("hub", "shingle")
        .agg(F.min("owner").alias("owner"), F.count("*").alias("owners"))
        .filter("owners = 1")
        .groupBy("hub", "owner")
        .agg(F.count("*").alias("own"))
    )
    keyed = members.withColumn("owner", F.xxhash64("digest"))
    member_stats = materialize(
        join_on(keyed, unique_counts, ["hub", "owner"], "left").fillna({"own": 0})
    )
    centers = member_stats.groupBy("hub").agg(
        F.expr("min(struct(own, n_shingles, doc_id)) AS center")
    )
    return (
        join_on(member_stats, centers, ["hub"])
        .filter(
            f"100 * (n_shingles - own) >= {rule.percent} * (n_shingles + center.own)"
        )
        .withColumn("central", F.expr("doc_id = center.doc_id"))
        .select(*members.columns)
    )


def _single_block_tiles(members: DataFrame) -> DataFrame:
    is_replicated = (
        f"central OR pmod(xxhash64(doc_id), ceil(blocks / {REPLICATION_FRACTION})) = 0"
    )
    blocks_expr = f"explode(IF({is_replicated}, sequence(0, blocks - 1), array(block))) AS visited"
    return members.selectExpr("hub", "doc_id", blocks_expr).selectExpr(
        "hub",
        "string(visited) AS tile",
        "doc_id",
        "doc_id AS class",
        "false AS opposite",
    )


def _block_pair_tiles(
    members: DataFrame, clusters: DataFrame, block_weight: int
) -> DataFrame:
    """Repartition large neighborhoods and build a tile for each pair of blocks to compare.

    Each large cluster gets its own group (``party``), whose blocks need not be compared with each
    other. All other clusters go into the ``mixed`` group.
    """
    labeled = materialize(
        members.filter("blocks > 1")
        .join(clusters, F.col("doc_id") == F.col("node"), "left")
        .selectExpr(
            "hub", "doc_id", "n_shingles", "coalesce(component, doc_id) AS class"
        )
    )
    group_key = F.expr(
        f"IF(2 * {_WEIGHT_EXPR} > {block_weight}, string(class), 'mixed') AS party"
    )
    labeled = join_on(
        labeled, labeled.groupBy("hub", "class").agg(group_key), ["hub", "class"]
    )
    partitioned = materialize(_assign_blocks(labeled, ["hub", "party"], block_weight))
    other_groups = partitioned.selectExpr(
        "hub", "party AS other_party", "blocks AS other_blocks"
    ).distinct()
    block_pairs = (
        join_on(partitioned, other_groups, ["hub"])
        .filter("party <> other_party OR party = 'mixed'")
        .withColumn("other_block", F.expr("explode(sequence(0, other_blocks - 1))"))
        .withColumn("own", F.concat_ws(":", "party", "block"))
        .withColumn("other", F.concat_ws(":", "other_party", "other_block"))
    )
    tile_expr = "least(own, other) || ' ' || greatest(own, other) AS tile"
    return block_pairs.selectExpr(
        "hub", tile_expr, "doc_id", "class", "own > other AS opposite"
    )


def _verify(tiles: DataFrame, texts: DataFrame, rule: MinHashRule) -> DataFrame:
    """Return the pairs of clusters to merge, with at most one pair per cluster in each tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        labels = tile["class"].to_numpy()
        is_right_side = tile["opposite"].to_numpy()
        new_labels = merge_clusters(
            rule, tile["text"].to_pylist(), labels, is_right_side
        )
        changed, first_idx = np.unique(labels[labels != new_labels], return_index=True)
        return pa.table(
            {"class": changed, "merged": new_labels[labels != new_labels][first_idx]}
        )

    tile_texts = tiles.join(texts, "doc_id").drop("doc_id")
    return tile_texts.groupBy("hub", "tile").applyInArrow(
        verify_tile, "class long, merged long"
    )
