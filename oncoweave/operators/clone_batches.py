"""In-memory version of :mod:`oncoweave.operators.clones` for a batch of small tumors in one task.

Variant and biopsy IDs are unique across the batch, so different participants are never compared.
This module is pickled by value for the workers, so it imports nothing else from the library.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa

# Relative measurement error of a reading, in addition to counting noise.
RELATIVE_ERROR = 0.03
# Chi-squared thresholds, in standard deviations, for leader assignment and group comparison.
LEADER_TOLERANCE, GROUP_TOLERANCE = 2.0, 3.5
# Initial number of cluster leaders per biopsy, and its growth factor per iteration.
LEADERS = 8
# Approximate number of reading pairs held in memory at once.
SLICE_PAIRS = 200_000


def solve_batch(batch: pa.Table, dropout: float) -> pa.Table:
    """Infer clones. Return a row per variant (null ``biopsy_date``) and per (clone, biopsy)."""
    input_cols = ["participant", "biopsy_date", "variant", "alt_reads", "exposure"]
    batch = batch.sort_by([(name, "ascending") for name in input_cols[:3]])
    readings = batch.select(input_cols).to_pandas()
    readings["biopsy"] = readings.groupby(["participant", "biopsy_date"]).ngroup()
    readings["variant"] = readings.groupby(["participant", "variant"]).ngroup()
    variant_rows = np.unique(readings.variant, return_index=True)[1]
    biopsy_rows = np.unique(readings.biopsy, return_index=True)[1]

    variants = _build_trajectories(readings, np.arange(len(variant_rows)))
    assignments = _assign_leaders(variants, dropout)
    trajectories = _build_trajectories(readings, assignments)
    merge_map = _select_best_match(
        trajectories,
        trajectories,
        dropout,
        lambda pairs: _sort_by_rank(pairs[_is_similar(pairs)]),
    )
    trajectories = _build_trajectories(readings, merge_map.loc[assignments].to_numpy())
    assignments = _select_best_match(
        variants, trajectories, dropout, _sort_by_distance
    ).to_numpy()
    trajectories = _build_trajectories(readings, assignments)
    tree = _build_clone_tree(
        trajectories,
        assignments,
        readings.participant.to_numpy()[variant_rows],
        dropout,
    )

    def add_clone_columns(
        table: pa.Table, ids: np.ndarray, **metrics: np.ndarray
    ) -> pa.Table:
        return pa.table(
            dict(zip(table.column_names, table.columns)) | dict(tree.loc[ids]) | metrics
        )

    fractions = np.minimum(readings.alt_reads / readings.exposure, 1)
    mean_fraction = np.bincount(readings.variant, fractions) / np.bincount(
        readings.variant
    )
    members = batch.drop_columns(["biopsy_date", "alt_reads", "exposure"]).take(
        variant_rows
    )
    biopsies = batch.select(["participant", "biopsy_date"]).take(
        biopsy_rows[trajectories.biopsy]
    )
    tables = [
        add_clone_columns(
            members, assignments, cell_fraction=_round_half_up(mean_fraction, 6)
        ),
        add_clone_columns(
            biopsies,
            trajectories.id.to_numpy(),
            prevalence=trajectories.prevalence.to_numpy(),
        ),
    ]
    return pa.concat_tables(tables, promote_options="default")


def _round_half_up(values: np.ndarray, digits: int) -> np.ndarray:
    """Round with Spark's HALF_UP semantics. Values must be non-negative."""
    scale = 10.0**digits
    floored = np.floor(values * scale)
    return (floored + (values >= (floored + 0.5) / scale)) / scale


def _build_trajectories(
    readings: pd.DataFrame, assignments: np.ndarray
) -> pd.DataFrame:
    """Aggregate and sort readings by group ``id`` and biopsy, given each variant's group ID."""
    grouped = readings.assign(id=assignments[readings.variant]).groupby(
        ["id", "biopsy"]
    )
    group_idx = grouped.ngroup()
    trajectories = grouped.size().reset_index(name="members")
    exposure = np.bincount(group_idx, readings.exposure)
    prevalence = _round_half_up(
        np.bincount(group_idx, readings.alt_reads) / exposure, 9
    )
    noise = (
        1 / _round_half_up(exposure / trajectories.members, 6)
        + prevalence * RELATIVE_ERROR**2
    )
    trajectories = trajectories.assign(
        prevalence=prevalence,
        level=2 * np.sqrt(prevalence),
        noise=noise,
        spread=noise / np.minimum(trajectories.members, 2),
        members=trajectories.groupby("id").members.transform("max"),
        seen=np.bincount(trajectories.id)[trajectories.id],
        total=_round_half_up(np.bincount(trajectories.id, prevalence), 6)[
            trajectories.id
        ],
    )
    return trajectories.assign(
        rank=trajectories.groupby(["members", "seen", "total", "id"]).ngroup()
    )


def _select_best_match(
    trajectories: pd.DataFrame,
    candidates: pd.DataFrame,
    dropout: float,
    rank_pairs: Callable[[pd.DataFrame], pd.DataFrame],
) -> pd.Series:
    """Map each ``id`` to its top candidate, if any, after ``rank_pairs`` filters and sorts them."""
    pair_counts = trajectories.biopsy.map(candidates.biopsy.value_counts()).fillna(0)
    chunk_ids = (
        pair_counts.cumsum().groupby(trajectories.id).transform("max") // SLICE_PAIRS
    )
    prefixed_candidates = candidates.add_prefix("other_")
    best_matches = [
        rank_pairs(
            _compare_trajectories(chunk, prefixed_candidates, dropout)
        ).drop_duplicates("id")
        for _, chunk in trajectories.groupby(chunk_ids.to_numpy())
    ]
    return pd.concat(best_matches).set_index("id").other_id.sort_index()


def _compare_trajectories(
    trajectories: pd.DataFrame, candidates: pd.DataFrame, dropout: float
) -> pd.DataFrame:
    joined = trajectories.merge(candidates, left_on="biopsy", right_on="other_biopsy")
    pair_idx = joined.groupby(["id", "other_id"], sort=False).ngroup()
    diff = joined.level - joined.other_level
    chi2_term = diff * diff / (joined.spread + joined.other_spread)
    pairs = joined[~pair_idx.duplicated()]
    shared = np.bincount(pair_idx)
    left_only = pairs.seen - shared
    right_only = pairs.other_seen - shared
    size = pairs.members
    other_size = pairs.other_members
    dropout_cost = -2 * math.log(dropout) if dropout else 0.0
    unshared = (left_only + right_only) * int(dropout > 0)

    def compute_penalty(missing: pd.Series, present: pd.Series) -> pd.Series:
        return dropout_cost * np.maximum(missing - 2 * dropout * present, 1)

    penalty = left_only * compute_penalty(
        other_size, size
    ) + right_only * compute_penalty(size, other_size)
    return pairs[["id", "other_id", "other_rank"]].assign(
        unshared=unshared,
        compared=shared + unshared,
        misfit=np.bincount(pair_idx, chi2_term) + penalty,
        excess=np.bincount(pair_idx, chi2_term * (diff > 0))
        + dropout_cost * left_only * other_size,
        distance=np.bincount(pair_idx, diff * diff / joined.noise) + penalty,
    )


def _passes_chi_squared(
    pairs: pd.DataFrame, misfit: str, max_z_score: float
) -> pd.Series:
    variance = 2 / (9 * pairs.compared)
    return np.cbrt(
        pairs[misfit] / pairs.compared
    ) <= 1 - variance + max_z_score * np.sqrt(variance)


def _is_similar(pairs: pd.DataFrame) -> pd.Series:
    return _passes_chi_squared(pairs, "misfit", GROUP_TOLERANCE) & (
        2 * pairs.unshared < pairs.compared
    )


def _sort_by_rank(pairs: pd.DataFrame) -> pd.DataFrame:
    return pairs.sort_values("other_rank", ascending=False)


def _sort_by_distance(pairs: pd.DataFrame) -> pd.DataFrame:
    scored = pairs.assign(
        unlike=~_is_similar(pairs), distance=pairs.distance / pairs.compared
    )
    return scored.iloc[np.lexsort((scored.other_id, scored.distance, scored.unlike))]


def _assign_leaders(unassigned: pd.DataFrame, dropout: float) -> np.ndarray:
    def rank_matches(pairs: pd.DataFrame) -> pd.DataFrame:
        within_dropout = pairs.unshared / pairs.compared <= 2 * dropout
        return _sort_by_rank(
            pairs[
                _passes_chi_squared(pairs, "misfit", LEADER_TOLERANCE) & within_dropout
            ]
        )

    assignments, leaders_per_biopsy = [], LEADERS
    while len(unassigned):
        ordered = unassigned.sort_values(["seen", "id"], ascending=[False, True])
        leader_ids = ordered.groupby("biopsy").id.head(leaders_per_biopsy)
        assignments.append(
            _select_best_match(
                unassigned,
                unassigned[unassigned.id.isin(leader_ids)],
                dropout,
                rank_matches,
            )
        )
        unassigned = unassigned[~unassigned.id.isin(assignments[-1].index)]
        leaders_per_biopsy *= LEADERS
    return pd.concat(assignments).sort_index().to_numpy()


def _build_clone_tree(
    trajectories: pd.DataFrame,
    assignments: np.ndarray,
    participants: np.ndarray,
    dropout: float,
) -> pd.DataFrame:
    ids = trajectories.sort_values(["total", "id"], ascending=[False, True]).id.unique()
    clone_numbers = pd.Series(ids, index=ids).groupby(participants[ids]).cumcount() + 1

    def rank_parents(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.assign(other_no=pairs.other_id.map(clone_numbers))
        is_candidate = _passes_chi_squared(pairs, "excess", GROUP_TOLERANCE) & (
            pairs.other_no < pairs.id.map(clone_numbers)
        )
        return pairs[is_candidate].sort_values("other_no", ascending=False)

    parents = _select_best_match(trajectories, trajectories, dropout, rank_parents).map(
        clone_numbers
    )
    return pd.DataFrame({"clone_no": clone_numbers.astype("int32")}).assign(
        parent_clone_no=parents.astype("Int32"),
        clone_size=np.bincount(assignments)[ids],
    )
