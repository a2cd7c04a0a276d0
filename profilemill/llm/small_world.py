"""A hierarchical navigable small-world (HNSW) graph (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Inserts and searches are batched, so each search step takes only a few vectorized operations. The cost of a query
scales with the number of nodes it visits rather than the size of the graph.
"""

from collections.abc import Iterator

import numpy as np

from profilemill.llm.arrays import mark_run_starts

NO_NODE = -1

Pairs = tuple[np.ndarray, np.ndarray]

_BATCH_SIZE = 512
_PAIRS_PER_STEP = 1 << 12
_MAX_VISITED_FLAGS = 1 << 21


class SmallWorld:
    """HNSW index. ``vectors`` must be in random order: each layer holds the first ``1 / degree`` of the layer below."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        # Append a sentinel row for NO_NODE to index.
        self.vectors = np.vstack([vectors, np.zeros((1, vectors.shape[1]))]).astype(
            np.float32
        )
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        layer_sizes = [len(vectors)]
        while layer_sizes[-1] > degree:
            layer_sizes.append(-(-layer_sizes[-1] // degree))
        graph = cls(
            vectors,
            [np.full((size, 2 * degree), NO_NODE, np.int32) for size in layer_sizes],
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            top_level = max(
                level for level, size in enumerate(layer_sizes) if size > n_inserted
            )
            batch_end = min(
                layer_sizes[top_level],
                n_inserted + min(max(n_inserted // 2, degree), _BATCH_SIZE),
            )
            graph._insert(np.arange(n_inserted, batch_end), top_level, degree, beam)
            n_inserted = batch_end
        return graph

    def within(
        self, queries: np.ndarray, min_similarity: float, beam: int
    ) -> Iterator[Pairs]:
        """Yield the query indices (rows) and vector indices (columns) of matches found at or above ``min_similarity``.

        Beam search finds the initial matches and graph traversal expands them, so a query can have more than ``beam``
        results. Pairs are yielded in batches of bounded size, each containing all pairs for the next few queries.
        """
        n_nodes = len(self.vectors)
        visited = np.zeros((max(_MAX_VISITED_FLAGS // n_nodes, 1), n_nodes), bool)
        visited[:, NO_NODE] = True
        for batch_start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[batch_start : batch_start + _BATCH_SIZE].astype(np.float32)
            nodes, scores = self._search(0, batch, self._descend(batch, 0), beam)
            matched_queries = np.flatnonzero((scores >= min_similarity).any(axis=1))
            for query_indices in (
                matched_queries[chunk]
                for chunk in _iter_slices(len(matched_queries), len(visited))
            ):
                rows, slots = np.nonzero(scores[query_indices] >= min_similarity)
                seeds = rows * n_nodes + nodes[query_indices[rows], slots]
                rows, columns = self._spread(
                    batch[query_indices], seeds, min_similarity, visited.ravel()
                )
                yield batch_start + query_indices[rows], columns

    def _descend(self, queries: np.ndarray, level: int) -> np.ndarray:
        entry_points = np.zeros((len(queries), 1), np.int32)
        for upper_level in range(len(self.layers) - 1, level, -1):
            entry_points, _ = self._search(upper_level, queries, entry_points, 1)
        return entry_points

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        return np.where(
            nodes == NO_NODE,
            -np.inf,
            np.matmul(self.vectors[nodes], queries[:, :, None])[:, :, 0],
        )

    def _search(
        self, level: int, queries: np.ndarray, entry_points: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` most similar nodes found by best-first search on one layer, and their similarities.

        A node enters the beam only if it beats the lowest score there. An evicted node can therefore never re-enter,
        so no separate visited set is needed.
        """
        layer = self.layers[level]
        active = np.arange(len(queries))
        nodes = np.hstack(
            [
                entry_points,
                np.full(
                    (len(queries), beam - entry_points.shape[1]), NO_NODE, np.int32
                ),
            ]
        )
        scores = self._scores(queries, nodes)
        frontier_scores = scores.copy()
        while len(active := active[frontier_scores[active].max(axis=1) > -np.inf]):
            slots = frontier_scores[active].argmax(axis=1)
            frontier_scores[active, slots] = -np.inf
            neighbours = layer[nodes[active, slots]]
            neighbour_scores = self._scores(queries[active], neighbours)
            is_candidate = neighbour_scores > scores[active].min(axis=1, keepdims=True)
            rows, columns = np.nonzero(is_candidate)
            is_candidate[rows, columns] = (
                nodes[active[rows]] != neighbours[rows, columns, None]
            ).all(axis=1)
            neighbours = np.where(is_candidate, neighbours, NO_NODE)
            neighbour_scores = np.where(is_candidate, neighbour_scores, -np.inf)
            top_indices = np.argpartition(
                -np.hstack([scores[active], neighbour_scores]), beam - 1, axis=1
            )[:, :beam]
            for current, new in (
                (nodes, neighbours),
                (scores, neighbour_scores),
                (frontier_scores, neighbour_scores),
            ):
                current[active] = np.take_along_axis(
                    np.hstack([current[active], new]), top_indices, axis=1
                )
        return nodes, scores

    def _spread(
        self,
        queries: np.ndarray,
        seeds: np.ndarray,
        min_similarity: float,
        visited: np.ndarray,
    ) -> Pairs:
        """Return all matching pairs reachable from ``seeds`` by breadth-first search.

        Each (query, node) seed is encoded as its flat index in ``visited``, which is restored before returning.
        """
        n_nodes = len(self.vectors)
        frontier = np.unique(seeds)
        visited[frontier] = True
        visited_indices, matches = [frontier], [frontier]
        while len(frontier):
            frontier_start = len(matches)
            for chunk in _iter_slices(len(frontier)):
                rows, nodes = np.divmod(frontier[chunk], n_nodes)
                # NO_NODE indexes the last flag of the previous row, which is always set.
                neighbours = (rows[:, None] * n_nodes + self.layers[0][nodes]).ravel()
                candidates = np.sort(neighbours[~visited[neighbours]])
                candidates = candidates[mark_run_starts(candidates)]
                visited[candidates] = True
                visited_indices.append(candidates)
                matches.append(
                    candidates[
                        pair_similarities(
                            queries, self.vectors, *np.divmod(candidates, n_nodes)
                        )
                        >= min_similarity
                    ]
                )
            frontier = np.concatenate(matches[frontier_start:])
        visited[np.concatenate(visited_indices)] = False
        return np.divmod(np.concatenate(matches), n_nodes)

    def _insert(
        self, new_nodes: np.ndarray, top_level: int, degree: int, beam: int
    ) -> None:
        vectors = self.vectors[new_nodes]
        batch_similarities = vectors @ vectors.T
        np.fill_diagonal(batch_similarities, -np.inf)
        batch_neighbours = new_nodes[
            np.argsort(-batch_similarities, axis=1)[
                :, : min(degree, len(new_nodes) - 1)
            ]
        ].astype(np.int32)
        entry_points = self._descend(vectors, top_level)
        for level in range(top_level, -1, -1):
            entry_points, _ = self._search(level, vectors, entry_points, beam)
            neighbours = self._diverse(
                new_nodes, np.hstack([entry_points, batch_neighbours]), degree
            )
            self.layers[level][new_nodes, : neighbours.shape[1]] = neighbours
            self._link_back(
                self.layers[level],
                np.repeat(new_nodes, neighbours.shape[1]),
                neighbours.ravel(),
            )

    def _link_back(
        self, layer: np.ndarray, sources: np.ndarray, targets: np.ndarray
    ) -> None:
        max_degree = layer.shape[1]
        needs_backlink = (targets != NO_NODE) & ~(
            layer[targets] == sources[:, None]
        ).any(axis=1)
        sources = sources[needs_backlink]
        targets = targets[needs_backlink]
        order = np.lexsort(
            (-pair_similarities(self.vectors, self.vectors, sources, targets), targets)
        )
        sources = sources[order]
        is_group_start = mark_run_starts(targets[order])
        unique_targets = targets[order][is_group_start]
        rows = np.cumsum(is_group_start) - 1
        slots = np.arange(len(rows)) - np.flatnonzero(is_group_start)[rows]
        backlinks = np.full((len(unique_targets), max_degree), NO_NODE, np.int32)
        backlinks[rows[slots < max_degree], slots[slots < max_degree]] = sources[
            slots < max_degree
        ]

        links = -np.sort(-np.hstack([layer[unique_targets], backlinks]), axis=1)
        layer[unique_targets] = links[:, :max_degree]
        overflow_rows = np.flatnonzero(links[:, max_degree] != NO_NODE)
        for chunk in _iter_slices(len(overflow_rows), _BATCH_SIZE):
            candidates = links[overflow_rows[chunk]]
            max_candidates = (candidates != NO_NODE).sum(axis=1).max()
            layer[unique_targets[overflow_rows[chunk]]] = self._diverse(
                unique_targets[overflow_rows[chunk]],
                candidates[:, :max_candidates],
                max_degree,
            )

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, n_neighbours: int
    ) -> np.ndarray:
        """Select ``n_neighbours`` candidates per node, preferring those closer to it than to any already selected."""
        scores = self._scores(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1)
        candidates = np.take_along_axis(candidates, order, 1)
        scores = np.take_along_axis(scores, order, 1)
        vectors = self.vectors[candidates]
        is_occluded = (
            np.matmul(vectors, vectors.transpose(0, 2, 1)) > scores[:, None, :]
        )
        is_pruned = candidates == NO_NODE
        for slot in range(candidates.shape[1] - 1):
            is_pruned[:, slot + 1 :] |= (
                is_occluded[:, slot, slot + 1 :] & ~is_pruned[:, slot, None]
            )
        return np.take_along_axis(
            candidates,
            np.argsort(is_pruned, axis=1, kind="stable")[:, :n_neighbours],
            1,
        )


def pair_similarities(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    scores = np.empty(len(rows), left.dtype)
    for chunk in _iter_slices(len(rows)):
        scores[chunk] = np.einsum("ij,ij->i", left[rows[chunk]], right[columns[chunk]])
    return scores


def _iter_slices(size: int, step: int = _PAIRS_PER_STEP) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, size, step))
