"""Cluster a tumor's variants into a clone tree by their prevalence trajectories across biopsies.

Variants of one clone occur in the same cells, so in every biopsy their prevalences differ only by
counting noise. A square-root transform stabilizes the variance of counts, so trajectories are
compared with a chi-squared statistic over square roots, weighted by read depth.

1. Leader clustering: the best-covered variants of each biopsy become leaders, and the rest are
   assigned to the top-ranked matching leader. This repeats with more leaders until all variants
   are assigned.
2. Groups are merged if their pooled trajectories match and they share most of their biopsies. Each
   variant is then reassigned to the nearest group.
3. A clone's parent is the smallest larger clone whose prevalence it never significantly exceeds.

Trajectories stay in long format, one row per biopsy, and are joined only on shared biopsies, so the
cost is O(readings * groups).

Most tumors are small. Their readings are shuffled once into batches keyed by participant, and each
batch is processed in memory. For a participant with more than ``CROWD_LIMIT`` readings, the same
steps run as distributed joins and aggregations, so that no task has to hold a large tumor.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from oncoweave.operators import clone_batches
from oncoweave.operators.batching import BATCH_COLUMN, Batching
from oncoweave.operators.clone_batches import (
    GROUP_TOLERANCE,
    LEADER_TOLERANCE,
    LEADERS,
    RELATIVE_ERROR,
    solve_batch,
)
from oncoweave.operators.columns import stack_tables
from oncoweave.operators.joins import join_on
from oncoweave.operators.sequences import Ordering
from oncoweave.workspace import materialize, materialize_with_metrics, task_count

# Pickle by value so that workers do not need this library installed.
cloudpickle.register_pickle_by_value(clone_batches)

CROWD_LIMIT = 20_000
# Target number of readings per batch, and approximate maximum number of batches per task.
BATCH_READINGS, TASK_BATCHES = 25_000, 8

_VARIANT_KEYS = ("participant", "variant")
_GROUP_KEYS = ("participant", "id")
_BIOPSY_KEYS = ("participant", "biopsy_date")
_READING_COLUMNS = ("biopsy_date", "alt_reads", "exposure")
_CLONE_COLUMNS = ("clone_no", "parent_clone_no", "clone_size")


def reconstruct_clones(
    readings: DataFrame,
    dropout: float = 0.0,
    prepare: Callable[[DataFrame, Batching], DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each variant's clone assignment and each clone's ``prevalence`` per ``biopsy_date``.

    ``readings`` is a materialized DataFrame with one row per ``participant``, ``biopsy_date`` and
    ``variant``. ``exposure`` is the expected number of ``alt_reads`` if every cell had the variant,
    and must be positive. Missing readings are ignored unless ``dropout`` is set, in which case the
    variant is treated as absent, with ``dropout`` as the false-negative rate.

    Both results have ``clone_no``, ``parent_clone_no`` and ``clone_size``. Clones are numbered from
    1 by descending total prevalence, so a parent has a lower number than its children. The first
    result also has the variant's mean ``cell_fraction`` and any extra columns of ``readings``,
    which must be constant per variant.

    If ``prepare`` is given, the input holds raw rows with a ``participant`` column, and ``prepare``
    derives the readings from each participant's complete set of rows. It must partition them with
    the supplied ``Batching`` and preserve its keys, so that preparation and clustering share one
    shuffle.
    """
    is_large = F.col("count") > CROWD_LIMIT
    row_counts, metrics = materialize_with_metrics(
        readings.groupBy("participant").count(),
        small=F.sum(F.when(~is_large, F.col("count"))),
        crowded=F.count_if(is_large),
    )

    def solve_small(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        num_batches = (metrics["small"] or 0) // BATCH_READINGS + 1
        batching = Batching(
            max(task_count(df.sparkSession), num_batches // TASK_BATCHES)
        )
        df = df.withColumn(
            BATCH_COLUMN, F.pmod(F.xxhash64("participant"), F.lit(num_batches))
        )
        partitioned = prepare(df, batching) if prepare else batching.gather(df)
        return _solve_in_batches(partitioned, dropout)

    def solve_large(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        if prepare:
            # Many raw rows may reduce to a few readings, so recount after preparing them.
            return reconstruct_clones(materialize(prepare(df, Batching())), dropout)
        return _solve_by_joins(materialize(df) if metrics["small"] else df, dropout)

    if not metrics["crowded"]:
        return solve_small(readings)
    if not metrics["small"]:
        return solve_large(readings)
    large_participants = materialize(row_counts.filter(is_large))
    small_results = solve_small(
        join_on(readings, large_participants, ["participant"], "left_anti")
    )
    large_results = solve_large(
        join_on(readings, large_participants, ["participant"], "left_semi")
    )
    members, trajectories = map(stack_tables, zip(small_results, large_results))
    return members, trajectories


def _solve_in_batches(
    readings: DataFrame, dropout: float
) -> tuple[DataFrame, DataFrame]:
    clone_schema = StructType.fromDDL(
        "cell_fraction double, prevalence double,"
        " clone_no int, parent_clone_no int, clone_size long"
    )
    passthrough = readings.drop(BATCH_COLUMN, "alt_reads", "exposure")
    schema = StructType([*passthrough.schema, *clone_schema]).toNullable()

    def process_batch(batch: pa.Table) -> pa.Table:
        return solve_batch(batch, dropout).select(schema.names)

    results = materialize(
        readings.groupBy(BATCH_COLUMN).applyInArrow(process_batch, schema)
    )
    members = results.filter("biopsy_date IS NULL").drop("biopsy_date", "prevalence")
    trajectories = results.filter("biopsy_date IS NOT NULL")
    return members, trajectories.select(
        "participant", *_CLONE_COLUMNS, "biopsy_date", "prevalence"
    )


def _solve_by_joins(readings: DataFrame, dropout: float) -> tuple[DataFrame, DataFrame]:
    variants = _build_trajectories(readings.withColumn("id", F.col("variant")))

    assignments = _assign_leaders(variants, dropout)
    trajectories = _build_trajectories(join_on(readings, assignments, _VARIANT_KEYS))
    is_similar = _passes_chi_squared("misfit", GROUP_TOLERANCE) & F.expr(
        "2 * unshared < compared"
    )
    matches = _compare_trajectories(trajectories, trajectories, dropout).filter(
        is_similar
    )
    merge_map = matches.groupBy(*_GROUP_KEYS).agg(
        F.max_by("other", "other_rank").alias("into")
    )
    assignments = join_on(assignments, merge_map, _GROUP_KEYS).selectExpr(
        *_VARIANT_KEYS, "into AS id"
    )

    trajectories = _build_trajectories(join_on(readings, assignments, _VARIANT_KEYS))
    sort_key = F.struct(~is_similar, F.expr("distance / compared"), "other")
    assignments = materialize(
        _compare_trajectories(variants, trajectories, dropout)
        .groupBy("participant", F.col("id").alias("variant"))
        .agg(F.min_by("other", sort_key).alias("id"))
    )

    trajectories = _build_trajectories(join_on(readings, assignments, _VARIANT_KEYS))
    tree = materialize(_build_clone_tree(trajectories, assignments, dropout))
    prevalences = trajectories.select(*_GROUP_KEYS, "biopsy_date", "prevalence")
    mean_fraction = F.expr(
        "round(avg(least(alt_reads / exposure, 1)), 6) AS cell_fraction"
    )
    variant_summary = readings.groupBy(*readings.drop(*_READING_COLUMNS).columns).agg(
        mean_fraction
    )
    members = join_on(
        variant_summary, join_on(assignments, tree, _GROUP_KEYS), _VARIANT_KEYS
    )
    return members.drop("id"), join_on(tree, prevalences, _GROUP_KEYS).drop("id")


def _build_trajectories(readings: DataFrame) -> DataFrame:
    """Aggregate readings by group ``id`` and biopsy, with group statistics in the ``rank`` struct.

    ``noise`` is the variance of one variant's ``level``, and ``spread`` is the variance of the
    group's. ``spread`` is at least half of ``noise``, so that two halves of one clone still match.
    """
    pooled = readings.groupBy(*_GROUP_KEYS, "biopsy_date").agg(
        F.expr("round(sum(alt_reads) / sum(exposure), 9) AS prevalence"),
        F.expr("round(avg(exposure), 6) AS exposure"),
        F.count("*").alias("members"),
    )
    rank_fields = (
        "max(members) AS size, count(1) AS seen, round(sum(prevalence), 6) AS total, id"
    )
    ranks = pooled.groupBy(*_GROUP_KEYS).agg(F.expr(f"struct({rank_fields}) AS rank"))
    noise_sql = f"1 / exposure + prevalence * {RELATIVE_ERROR**2}D"
    return materialize(
        join_on(pooled, ranks, _GROUP_KEYS).selectExpr(
            *_GROUP_KEYS,
            "biopsy_date",
            "prevalence",
            "rank",
            "2 * sqrt(prevalence) AS level",
            f"{noise_sql} AS noise",
            f"({noise_sql}) / least(members, 2) AS spread",
        )
    )


def _compare_trajectories(
    trajectories: DataFrame, candidates: DataFrame, dropout: float
) -> DataFrame:
    """Score each pair of trajectories (``id``, ``other``) that shares at least one biopsy.

    Over the ``compared`` biopsies, ``misfit`` is the chi-squared statistic, ``excess`` sums only
    the terms where the first trajectory is higher, and ``distance`` is the statistic with ``other``
    treated as exact. If ``dropout`` is set, ``unshared`` counts the biopsies present on only one
    side, and each missing variant adds a penalty. For ``misfit``, missing variants attributable to
    dropout are discounted.
    """
    prefixed_candidates = candidates.selectExpr(
        *_BIOPSY_KEYS,
        "level AS other_level",
        "spread AS other_spread",
        "rank AS other_rank",
    )
    diff = F.col("level") - F.col("other_level")
    chi2_term = diff * diff / (F.col("spread") + F.col("other_spread"))
    size = F.col("rank.size")
    other_size = F.col("other_rank.size")
    dropout_cost = -2 * math.log(dropout) if dropout else 0.0

    def compute_penalty(missing: Column, present: Column) -> Column:
        return dropout_cost * F.greatest(missing - 2 * dropout * present, F.lit(1))

    def build_scores(
        shared: Column, sum_fn: Callable[[Column], Column]
    ) -> list[Column]:
        left_only, right_only = (
            F.col(f"{rank_col}.seen") - shared for rank_col in ("rank", "other_rank")
        )
        unshared = (left_only + right_only) * int(dropout > 0)
        penalty = left_only * compute_penalty(other_size, size)
        penalty += right_only * compute_penalty(size, other_size)
        one_sided_chi2 = sum_fn(F.when(diff > 0, chi2_term).otherwise(0))
        return [
            unshared.alias("unshared"),
            (shared + unshared).alias("compared"),
            (sum_fn(chi2_term) + penalty).alias("misfit"),
            (one_sided_chi2 + dropout_cost * left_only * other_size).alias("excess"),
            (sum_fn(diff * diff / F.col("noise")) + penalty).alias("distance"),
        ]

    # A single-biopsy trajectory yields one row per pair, so it can skip the aggregation shuffle.
    joined = join_on(trajectories, prefixed_candidates, _BIOPSY_KEYS)
    pair_keys = (*_GROUP_KEYS, "rank", "other_rank")
    is_multi_biopsy = F.expr("rank.seen > 1 AND other_rank.seen > 1")
    multi_scores = (
        joined.filter(is_multi_biopsy)
        .groupBy(*pair_keys)
        .agg(*build_scores(F.count("*"), F.sum))
    )
    single_scores = joined.filter(~is_multi_biopsy).select(
        *pair_keys, *build_scores(F.lit(1), lambda term: term)
    )
    return multi_scores.union(single_scores).withColumn("other", F.col("other_rank.id"))


def _passes_chi_squared(misfit: str, max_z_score: float) -> Column:
    """Test a chi-squared statistic against ``max_z_score`` (Wilson-Hilferty approximation)."""
    variance = 2 / (9 * F.col("compared"))
    return F.cbrt(
        F.col(misfit) / F.col("compared")
    ) <= 1 - variance + max_z_score * F.sqrt(variance)


def _assign_leaders(unassigned: DataFrame, dropout: float) -> DataFrame:
    """Map each ``variant`` to the ``id`` of its cluster leader."""
    row_number = F.row_number().over(
        Window.partitionBy(*_BIOPSY_KEYS).orderBy(F.desc("rank.seen"), "id")
    )
    is_similar = _passes_chi_squared("misfit", LEADER_TOLERANCE) & F.expr(
        f"unshared <= {2 * dropout} * compared"
    )
    assignments, leaders_per_biopsy = [], LEADERS
    while True:
        top_ranked = unassigned.withColumn("place", row_number).filter(
            F.col("place") <= leaders_per_biopsy
        )
        leaders = join_on(
            unassigned,
            top_ranked.select(*_GROUP_KEYS).distinct(),
            _GROUP_KEYS,
            "left_semi",
        )
        matches = _compare_trajectories(unassigned, leaders, dropout).filter(is_similar)
        candidates = stack_tables([matches, unassigned.select(*_GROUP_KEYS)]).groupBy(
            *_GROUP_KEYS
        )
        best_matches, metrics = materialize_with_metrics(
            candidates.agg(F.max_by("other", "other_rank").alias("leader")),
            left=F.expr("count_if(leader IS NULL)"),
        )
        assignments.append(
            best_matches.filter("leader IS NOT NULL").toDF(*_VARIANT_KEYS, "id")
        )
        if not metrics["left"]:
            return stack_tables(assignments)
        unassigned = materialize(
            join_on(
                unassigned,
                best_matches.filter("leader IS NULL"),
                _GROUP_KEYS,
                "left_semi",
            )
        )
        leaders_per_biopsy *= LEADERS


def _build_clone_tree(
    trajectories: DataFrame, assignments: DataFrame, dropout: float
) -> DataFrame:
    sizes = assignments.groupBy(*_GROUP_KEYS).agg(F.count("*").alias("clone_size"))
    totals = trajectories.selectExpr(
        *_GROUP_KEYS, "struct(-rank.total AS rarity, id) AS place"
    ).distinct()
    numbered = Ordering(["participant"], "place", F.col("place.rarity")).apply(
        join_on(totals, sizes, _GROUP_KEYS),
        lambda df, order: order.running_count(df, "clone_no"),
    )
    clone_numbers = numbered.select(*_GROUP_KEYS, "clone_no")
    parent_candidates = _compare_trajectories(
        trajectories, trajectories, dropout
    ).filter(_passes_chi_squared("excess", GROUP_TOLERANCE))
    other_numbers = clone_numbers.toDF("participant", "other", "other_no")
    parents = (
        join_on(
            join_on(parent_candidates, clone_numbers, _GROUP_KEYS),
            other_numbers,
            ["participant", "other"],
        )
        .filter("other_no < clone_no")
        .groupBy(*_GROUP_KEYS)
        .agg(F.max("other_no").alias("parent_clone_no"))
    )
    return join_on(numbered, parents, _GROUP_KEYS, "left").selectExpr(
        *_GROUP_KEYS, "int(clone_no)", "int(parent_clone_no)", "clone_size"
    )
