"""An inverted index for exact top-k dot product search without scanning all postings.

Rows are split into blocks, and the index stores each term's maximum weight per block (Ding and
Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). Their weighted sum over the
query terms is an upper bound on every score in the block. Blocks are scored in descending order of
upper bound, and pruned once they cannot reach the top k.
"""

from __future__ import annotations

import numpy as np

from oncoweave.llm.batches import concat_ranges

BLOCK_ROWS = 32
INITIAL_BLOCKS = 4
# Round scores before comparing them so that floating-point summation order cannot break a tie.
ROUND_DIGITS = 9


class BlockMaxIndex:
    """Index of sparse vectors with positive weights, built from parallel arrays of postings."""

    def __init__(
        self, rows: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int
    ):
        self._blocks = rows.max(initial=0) // BLOCK_ROWS + 1
        cell_ids = terms * self._blocks + rows // BLOCK_ROWS
        order = np.argsort(cell_ids)
        self._rows = rows[order]
        self._weights = weights[order]
        cells, self._starts, self._lengths = np.unique(
            cell_ids[order], return_index=True, return_counts=True
        )
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._block_of = cells % self._blocks
        self._first_cell = np.searchsorted(
            cells // self._blocks, np.arange(n_terms + 1)
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int, skip: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows, including ties, and their scores in descending score order.

        Excludes the row ``skip`` and any row that shares no term with the query.
        """
        counts = self._first_cell[terms + 1] - self._first_cell[terms]
        cells = concat_ranges(self._first_cell[terms], counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._block_of[cells]
        bounds = np.bincount(blocks, query_weights * self._maxima[cells])
        pending_blocks = np.argsort(-bounds)[: np.count_nonzero(bounds)]

        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = INITIAL_BLOCKS
        while pending_blocks.size:
            batch_mask = (
                np.bincount(pending_blocks[:batch_size], minlength=len(bounds))[blocks]
                > 0
            )
            batch_rows, batch_scores = self._score(
                cells[batch_mask], query_weights[batch_mask]
            )
            rows = np.concatenate([rows, batch_rows[batch_rows != skip]])
            scores = np.concatenate([scores, batch_scores[batch_rows != skip]])
            threshold = np.partition(scores, -k)[-k] if len(scores) >= k else 0
            rows = rows[scores >= threshold]
            scores = scores[scores >= threshold]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 4 * batch_size
            pending_blocks = pending_blocks[
                bounds[pending_blocks] + 10.0**-ROUND_DIGITS >= threshold
            ]
        order = np.lexsort((rows, -scores))
        return rows[order], scores[order]

    def _score(
        self, cells: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = concat_ranges(self._starts[cells], self._lengths[cells])
        products = self._weights[postings] * np.repeat(
            query_weights, self._lengths[cells]
        )
        scores = np.bincount(self._rows[postings], products)
        rows = np.flatnonzero(scores > 0)
        return rows, scores[rows].round(ROUND_DIGITS)
