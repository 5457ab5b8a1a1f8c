"""A hierarchical navigable small-world (HNSW) graph over unit vectors (Malkov and Yashunin, 2018).

Nodes arrive in random order and each layer holds a prefix of them, so a layer is one flat array of
neighbor ids, padded with -1, and node 0 is the entry point. Searches and insertions are batched to
keep the work vectorized.

For unit vectors, squared distance gives the same ranking as cosine. Distances are computed from
differences, which resolve close vectors even in float32, where their cosines would round to 1.
"""

from __future__ import annotations

import numpy as np

from oncoweave.llm.batches import concat_ranges

# Approximate number of elements in the working arrays of one search batch.
WORKING_SET_ELEMENTS = 1 << 21
# Distances are computed in blocks of this many elements to stay within the CPU cache.
CACHE_BLOCK_ELEMENTS = 1 << 16
EXPANSION_BATCH_SIZE = 4
# A beam entry is a packed int64 that sorts by distance: 32 distance bits, 31 node id bits, and a
# low bit that is set until the node is expanded. The empty sentinel sorts last and has node id -1.
EMPTY = np.iinfo(np.int64).max - 1


class SmallWorldGraph:
    """An HNSW graph over ``vectors``, with ``degree`` links per node and twice that in layer 0."""

    def __init__(
        self, vectors: np.ndarray, degree: int, links: np.ndarray | None = None
    ):
        shapes = [(len(vectors), 2 * degree)]
        while shapes[-1][0] >= 2 * degree:
            shapes.append((shapes[-1][0] // degree, degree))
        ends = np.cumsum([n_nodes * width for n_nodes, width in shapes])
        self.links = np.full(ends[-1], -1, np.int32) if links is None else links
        self._layers = [
            part.reshape(shape)
            for part, shape in zip(np.split(self.links, ends), shapes)
        ]
        self._vectors = vectors.astype(np.float32)
        self._degree = degree

    @classmethod
    def build(
        cls, vectors: np.ndarray, degree: int, beam_width: int
    ) -> SmallWorldGraph:
        graph, n_inserted = cls(vectors, degree), 1
        while n_inserted < len(vectors):
            batch_size = min(
                n_inserted, graph._group_size(beam_width), len(vectors) - n_inserted
            )
            graph._insert(np.arange(n_inserted, n_inserted + batch_size), beam_width)
            n_inserted += batch_size
        return graph

    def search(self, queries: np.ndarray, beam_width: int) -> np.ndarray:
        """Return ``beam_width`` approximate neighbors per query, nearest first, padded with -1.

        Queries must be unit vectors.
        """
        batch_size = self._group_size(beam_width)
        results = []
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size].astype(np.float32)
            nearest = np.zeros((len(batch), 1), np.int32)
            for level, layer in reversed(list(enumerate(self._layers))):
                nearest = self._search_layer(
                    layer, batch, nearest[:, 0], 1 if level else beam_width
                )
            results.append(nearest)
        return np.concatenate(results)

    def _group_size(self, beam_width: int) -> int:
        n_nodes, n_dims = self._vectors.shape
        return max(
            WORKING_SET_ELEMENTS
            // max(beam_width * n_dims, beam_width * beam_width, n_nodes // 8),
            1,
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        """Run a beam search, expanding the nearest few unexpanded nodes until none remain."""
        beams = np.full((len(queries), beam_width), EMPTY)
        # Each query has one flag per node, plus one for the padding, which is marked as visited.
        stride = len(layer) + 1
        unvisited = np.ones(len(queries) * stride, bool)
        unvisited[stride - 1 :: stride] = False
        frontier = np.arange(len(queries)) * stride + entry_points
        while True:
            unvisited[frontier] = False
            self._offer(beams, queries, *np.divmod(frontier, stride))
            rows, slots = np.nonzero(beams & 1 == 1)
            if not rows.size:
                return _unpack_node_ids(beams)
            to_expand = np.ones(len(rows), bool)
            to_expand[EXPANSION_BATCH_SIZE:] = (
                rows[EXPANSION_BATCH_SIZE:] != rows[:-EXPANSION_BATCH_SIZE]
            )
            rows, slots = rows[to_expand], slots[to_expand]
            beams[rows, slots] -= 1
            neighbors = (
                layer[_unpack_node_ids(beams[rows, slots])] + stride * rows[:, None]
            ).ravel()
            neighbors = np.sort(
                neighbors.compress(unvisited.take(neighbors)).astype(np.int32)
            )
            frontier = neighbors.compress(np.diff(neighbors, prepend=-1) > 0)

    def _offer(
        self,
        beams: np.ndarray,
        queries: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> None:
        """Add each node to its row's beam if it beats the last entry. ``rows`` must be sorted."""
        distances = np.empty(len(rows), np.float32)
        step = max(CACHE_BLOCK_ELEMENTS // queries.shape[1], 1)
        for block in (
            slice(start, start + step) for start in range(0, len(rows), step)
        ):
            pairs = self._vectors.take(nodes[block], axis=0), queries.take(
                rows[block], axis=0
            )
            distances[block] = _distances(*pairs)
        entries = distances.view(np.int32).astype(np.int64) << 32 | (nodes << 1 | 1)
        accepted = np.flatnonzero(entries < beams[:, -1].take(rows))
        updated_rows, counts = np.unique(rows[accepted], return_counts=True)
        beam_width = beams.shape[1]
        merged = np.full((len(updated_rows), beam_width + counts.max(initial=0)), EMPTY)
        merged[:, :beam_width] = beams[updated_rows]
        merged.put(
            concat_ranges(
                np.arange(len(updated_rows)) * merged.shape[1] + beam_width, counts
            ),
            entries[accepted],
        )
        merged.sort(axis=1)
        beams[updated_rows] = merged[:, :beam_width]

    def _insert(self, nodes: np.ndarray, beam_width: int) -> None:
        nearest = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self._layers):
            new_nodes = nodes[nodes < len(layer)]
            width = beam_width if new_nodes.size else 1
            nearest = self._search_layer(
                layer, self._vectors[nodes], nearest[:, 0], width
            )
            if new_nodes.size:
                # Nodes in this batch are not yet reachable in the graph, so compare them directly.
                batch = self._vectors[new_nodes].astype(float)
                k = min(self._degree, len(new_nodes))
                relative_distances = (batch**2).sum(axis=1) - 2 * batch @ batch.T
                batch_nearest = new_nodes[
                    np.argpartition(relative_distances, k - 1, axis=1)[:, :k]
                ]
                candidates = np.hstack([nearest[: len(new_nodes)], batch_nearest])
                layer[new_nodes, : self._degree] = self._select(
                    new_nodes, candidates, self._degree
                )
                self._link_back(layer, new_nodes, beam_width)

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, beam_width: int) -> None:
        """Add the reverse of each new link, pruning neighbor lists that exceed the degree limit."""
        sources = np.repeat(nodes, layer.shape[1])
        targets = layer[nodes].ravel()
        needs_reverse = (targets >= 0) & (layer[targets] != sources[:, None]).all(
            axis=1
        )
        order = np.argsort(targets[needs_reverse], kind="stable")
        sources = sources[needs_reverse][order]
        targets = targets[needs_reverse][order]
        batch_size = self._group_size(beam_width)
        unique_targets, starts, counts = np.unique(
            targets, return_index=True, return_counts=True
        )
        for count in np.unique(counts):
            rows = np.flatnonzero(counts == count)
            for batch in np.split(rows, range(batch_size, len(rows), batch_size)):
                incoming = sources[starts[batch, None] + np.arange(count)]
                links = -np.sort(
                    -np.hstack([layer[unique_targets[batch]], incoming]), axis=1
                )
                overflows = links[:, layer.shape[1]] >= 0
                layer[unique_targets[batch]] = links[:, : layer.shape[1]]
                to_prune = unique_targets[batch[overflows]]
                layer[to_prune] = self._select(
                    to_prune, links[overflows], layer.shape[1]
                )

    def _select(
        self, nodes: np.ndarray, candidates: np.ndarray, max_links: int
    ) -> np.ndarray:
        """Select neighbors, preferring candidates closer to the node than to any selected so far.

        This heuristic preserves links out of tight clusters. For the same reason, at most one
        zero-distance candidate is preferred. The nearest remaining candidates fill any free slots.
        """
        candidates = np.where(candidates == nodes[:, None], -1, candidates)
        node_vectors = self._vectors[nodes, None]
        distances = _distances(self._vectors.take(candidates, axis=0), node_vectors)
        distances[candidates < 0] = np.inf
        order = np.argsort(distances, axis=1, kind="stable")
        candidates, distances = (
            np.take_along_axis(x, order, 1) for x in (candidates, distances)
        )
        # With the node as origin, b is closer to a than to the node if dot(a, b) > dot(a, a) / 2.
        offsets = self._vectors.take(candidates, axis=0) - node_vectors
        occludes = offsets @ offsets.transpose(0, 2, 1) > distances[:, :, None] / 2
        preferred = candidates >= 0
        preferred[:, 1:] &= distances[:, 1:] > 0
        for rank in range(candidates.shape[1] - 1):
            preferred[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & preferred[:, [rank]]
            )
        selected = np.argsort(~preferred, axis=1, kind="stable")[:, :max_links]
        return np.take_along_axis(candidates, selected, axis=1)


def _unpack_node_ids(entries: np.ndarray) -> np.ndarray:
    return entries.astype(np.int32) >> 1


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    differences = left - right
    return np.einsum("...d,...d->...", differences, differences)
