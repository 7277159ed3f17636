"""A vantage-point tree for maximum inner product search over the vectors of one shard.

Vectors are scaled into the unit ball and mapped onto the unit sphere by adding a coordinate, which is 0
for queries. A larger inner product then means a smaller distance, and the triangle inequality applies
(Bachrach et al., 2014; the tree follows Yianilos, 1993).

The tree is stored as a row ordering. Each node is a range whose first row is the vantage point and has a radius.
The first half of the remaining rows lies within that radius and the second half outside. Leaf rows have no radius.
"""

from __future__ import annotations

import numpy as np

# Floating-point tolerances for cosines and the distances derived from them.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


def build_tree(vectors: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of ``vectors`` in tree order, and the radius at each position (NaN in leaves)."""
    points = _project_to_unit_sphere(vectors)
    order = np.arange(len(points))
    radii = np.full(len(points), np.nan)
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start <= max(leaf_size, 2):
            continue
        node_points = points[order[start:end]]
        # Use an outlier as the vantage point: its distances vary the most, which improves pruning.
        vantage_idx = np.argmin(node_points @ node_points.mean(axis=0))
        distances = _cosine_to_distance(node_points @ node_points[vantage_idx])
        distances[vantage_idx] = -1
        distance_order = np.argsort(distances, kind="stable")
        order[start:end] = order[start:end][distance_order]
        inner, outer = _child_ranges(start, end)
        radii[start] = distances[distance_order[outer[0] - start]]
        stack += [inner, outer]
    return order, radii


class TreeSearch:
    """Batched nearest-neighbour search. At each node, a query first visits the subtree it falls into.

    A subtree is pruned if it cannot contain a point ``relaxation`` times closer than the farthest of the query's
    current ``count`` nearest neighbours. A relaxation of 1 therefore gives exact results.
    """

    def __init__(
        self, vectors: np.ndarray, radii: np.ndarray, count: int, relaxation: float
    ) -> None:
        self.vectors = vectors
        self.radii = radii
        self.count = count
        self.relaxation = relaxation
        self.comparisons = 0
        self._points = np.ascontiguousarray(_project_to_unit_sphere(vectors)[:, :-1])
        self._directions = self._best = np.empty((0, 0))
        self._found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def nearest(
        self, queries: np.ndarray, tie_order: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, row, inner product) for each query's top ``count``, breaking ties by lowest ``tie_order``."""
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._directions = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self._best = np.full((len(queries), self.count), -np.inf)
        self._found = []
        self._visit(
            (0, len(self._points)), np.arange(len(queries)), np.zeros(len(queries))
        )

        query_idx, row_idx, cosine = map(np.concatenate, zip(*self._found))
        is_candidate = cosine >= self._best[query_idx, 0] - _COSINE_TOLERANCE
        query_idx, row_idx = query_idx[is_candidate], row_idx[is_candidate]
        # Sum one dimension at a time so that a score does not depend on the rest of the shard or batch.
        score = sum(
            left[query_idx] * right[row_idx]
            for left, right in zip(queries.T, self.vectors.T)
        )
        order = np.lexsort((tie_order[row_idx], -score, query_idx))
        rank = np.arange(len(order)) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k = order[rank < self.count]
        return query_idx[top_k], row_idx[top_k], score[top_k]

    def _visit(
        self, node: tuple[int, int], query_idx: np.ndarray, lower_bound: np.ndarray
    ) -> None:
        should_visit = (
            lower_bound * self.relaxation
            <= _cosine_to_distance(self._best[query_idx, 0]) + _DISTANCE_TOLERANCE
        )
        query_idx = query_idx[should_visit]
        lower_bound = lower_bound[should_visit]
        start, end = node
        if not len(query_idx):
            return
        if np.isnan(self.radii[start]):
            self._compare(query_idx, start, end)
            return
        signed_distance = (
            _cosine_to_distance(self._compare(query_idx, start, start + 1)[:, 0])
            - self.radii[start]
        )
        is_inside = signed_distance <= 0
        inner, outer = _child_ranges(start, end)
        self._visit(inner, query_idx[is_inside], lower_bound[is_inside])
        self._visit(outer, query_idx, np.maximum(lower_bound, -signed_distance))
        self._visit(
            inner,
            query_idx[~is_inside],
            np.maximum(lower_bound, signed_distance)[~is_inside],
        )

    def _compare(self, query_idx: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return the cosines between queries and a row range, and update ``_best`` (column 0 is the top-k cutoff)."""
        cosines = self._directions[query_idx] @ self._points[start:end].T
        self.comparisons += cosines.size
        best = np.partition(
            np.hstack([self._best[query_idx], cosines]), -self.count, axis=1
        )[:, -self.count :]
        self._best[query_idx] = best
        query_pos, row_offset = np.nonzero(cosines >= best[:, :1] - _COSINE_TOLERANCE)
        self._found.append(
            (query_idx[query_pos], start + row_offset, cosines[query_pos, row_offset])
        )
        return cosines


def _child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def _project_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - np.square(scaled).sum(axis=1), 0))]
    )


def _cosine_to_distance(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
