"""Shingling, MinHash signatures, and candidate pair verification.

Pairs that share an LSH band are first compared on their signatures, one batch of entries at a time,
and are pruned once they are unlikely to reach the similarity threshold (Satuluri and Parthasarathy,
"Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012). Exact Jaccard similarity is
computed only for the remaining pairs.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from math import comb

import numpy as np
from xxhash import xxh3_64_intdigest

from oncoweave.llm.batches import lengths_to_offsets, concat_ranges

# The odd number nearest to 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHashRule:
    """Matches documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    There are no false positives. A pair exactly at the threshold shares none of the default bands
    with probability 2e-6, and a pair is pruned only if its posterior match probability is below
    ``miss_probability``. Both false negative rates drop quickly as similarity increases.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 48
    band_rows: int = 5
    batch_entries: int = 40
    miss_probability: float = 1e-6

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles of a UTF-8 text as sorted 64-bit hashes.

        The text is lowercased (A to Z only) and split on ASCII whitespace. A text with fewer than
        ``shingle_words`` words yields one shingle, and a text with no words yields none.
        """
        words = text.lower().split()
        word_hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        num_shingles = max(len(words) - self.shingle_words + 1, 1)
        hashes = word_hashes[:num_shingles]
        for offset in range(1, min(self.shingle_words, len(words))):
            hashes = (
                hashes * HASH_MULTIPLIER + word_hashes[offset : offset + num_shingles]
            )
        hashes = np.sort((hashes ^ hashes >> np.uint64(32)) * HASH_MULTIPLIER)
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        values = (shingles >> np.uint64(32)).astype(np.uint32)[:, None]
        min_hashes = np.full(
            len(self._permutations), np.iinfo(np.uint32).max, np.uint32
        )
        for start in range(0, len(values), SHINGLE_BATCH_SIZE):
            permuted = values[start : start + SHINGLE_BATCH_SIZE] * self._permutations
            np.minimum(min_hashes, permuted.min(axis=0), out=min_hashes)
        return min_hashes

    def band_keys(self, signatures: np.ndarray) -> np.ndarray:
        """Return a 64-bit bucket key for each band of each signature."""
        weighted = signatures.astype(np.uint64) * self._odd_numbers
        return (
            weighted.reshape(-1, self.bands, self.band_rows).sum(axis=2).view(np.int64)
        )

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Return the ``candidates`` that may still match ``row`` after Bayesian pruning."""
        start, matches = 0, 0
        for end, cutoff in self.least_matches.items():
            if not candidates.size:
                break
            matches += (
                signatures[candidates, start:end] == signatures[row, start:end]
            ).sum(axis=1)
            candidates = candidates[matches >= cutoff]
            matches = matches[matches >= cutoff]
            start = end
        return candidates

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """Minimum matches needed to keep a pair, keyed by entries compared after each batch."""
        num_entries = self.bands * self.band_rows
        batch_ends = [
            *range(self.batch_entries, num_entries, self.batch_entries),
            num_entries,
        ]
        alpha = self.miss_probability / len(batch_ends)
        return {
            end: int(np.searchsorted(self.chance_of_link(end), alpha))
            for end in batch_ends
        }

    def chance_of_link(self, num_compared: int) -> np.ndarray:
        """Return P(similarity >= threshold) given 0, 1, ... ``num_compared`` matching entries.

        Under a uniform prior the posterior is a beta distribution, whose tail is this binomial sum.
        """
        p, n = self.percent / 100, num_compared + 1
        return np.cumsum([comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)])

    @cached_property
    def _odd_numbers(self) -> np.ndarray:
        seeds = range(self.bands * self.band_rows)
        return np.array(
            [xxh3_64_intdigest(b"minhash", seed) | 1 for seed in seeds], np.uint64
        )

    @cached_property
    def _permutations(self) -> np.ndarray:
        return self._odd_numbers.astype(np.uint32)


class ShingleSets:
    """Exact Jaccard comparison of shingle sets. Shingles unique to one set are only counted."""

    def __init__(self, shingle_sets: list[np.ndarray]):
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, codes, counts = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = counts[codes] > 1
        self._codes = codes[is_shared]
        self._starts = lengths_to_offsets(is_shared)[lengths_to_offsets(self._sizes)]
        self._shared = np.diff(self._starts)
        self._marked = np.zeros(len(counts), bool)

    def similar(self, row: int, candidates: np.ndarray, percent: int) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity to ``row`` is at least ``percent``."""

        def meets_threshold(overlap: np.ndarray) -> np.ndarray:
            return 100 * overlap >= percent * (
                self._sizes[row] + self._sizes[candidates] - overlap
            )

        candidates = candidates[
            meets_threshold(np.minimum(self._shared[row], self._shared[candidates]))
        ]
        if not candidates.size:
            return candidates
        row_codes = self._codes[self._starts[row] : self._starts[row + 1]]
        self._marked[row_codes] = True
        hits = self._marked[
            self._codes[
                concat_ranges(self._starts[candidates], self._shared[candidates])
            ]
        ]
        self._marked[row_codes] = False
        starts = lengths_to_offsets(self._shared[candidates])[:-1]
        return candidates[
            meets_threshold(np.add.reduceat(hits, starts, dtype=np.int64))
        ]


def merge_clusters(
    rule: MinHashRule, texts: list[bytes], labels: np.ndarray, is_right_side: np.ndarray
) -> np.ndarray:
    """Merge the cluster ``labels`` of matching texts, keeping the smallest label in each merge.

    If any texts are flagged in ``is_right_side``, only left-right pairs are compared. Pairs already
    in the same cluster are skipped, so a group of duplicates takes linear work.
    """
    shingle_sets = [rule.shingles(text) for text in texts]
    signatures = np.stack([rule.signature(shingles) for shingles in shingle_sets])
    band_keys = rule.band_keys(signatures)
    verifier = ShingleSets(shingle_sets)
    labels = labels.copy()
    right_rows = np.flatnonzero(is_right_side)
    for row in np.flatnonzero(~is_right_side):
        other_rows = right_rows if right_rows.size else np.arange(row + 1, len(texts))
        other_rows = other_rows[labels[other_rows] != labels[row]]
        if not other_rows.size:
            continue
        candidates = other_rows[(band_keys[other_rows] == band_keys[row]).any(axis=1)]
        matches = verifier.similar(
            row, rule.survivors(signatures, row, candidates), rule.percent
        )
        if matches.size:
            labels_to_merge = np.append(labels[matches], labels[row])
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
    return labels
