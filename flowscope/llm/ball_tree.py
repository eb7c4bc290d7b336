"""Exact maximum inner product search within one shard of integer vectors.

For a query ``q``, the score of any point in a ball is at most ``q . centre + |q| * radius`` (Ram and
Gray, "Maximum inner-product search using cone trees", 2012).
"""

import heapq
from itertools import count

import numpy as np

NO_SCORE = np.iinfo(np.int64).min

# Pads every bound by a margin far larger than the floating-point rounding error.
_BOUND_TOLERANCE = 1e-9


class BallTreeNode:
    """A ball tree node. Internal nodes have two ``children``; leaves hold ``ids`` and ``points``."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self._centre = points.mean(axis=0)
        distances = np.linalg.norm(points - self._centre, axis=1)
        self._radius = distances.max() + _BOUND_TOLERANCE * (
            distances.max() + np.linalg.norm(self._centre)
        )
        self.children: list[BallTreeNode] = []
        if len(ids) <= leaf_size:
            self.ids, self.points = ids, points
            return
        left_pivot = points[distances.argmax()].astype(float)
        right_pivot = points[np.linalg.norm(points - left_pivot, axis=1).argmax()]
        halves = np.array_split(
            np.lexsort((ids, points @ (right_pivot - left_pivot))), 2
        )
        self.children = [
            BallTreeNode(ids[half], points[half], leaf_size) for half in halves
        ]

    def upper_bounds(self, queries: np.ndarray, query_norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any point in this node."""
        return queries @ self._centre + query_norms * self._radius


class TopKSearch:
    """Search for the top ``k`` ``scores`` and their ``ids`` for a block of queries, best first.

    ``min_scores`` holds a score that each query has already reached ``k`` times elsewhere, or
    ``NO_SCORE``. Lower scores are not reported, and unfilled slots hold ``NO_SCORE``.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._kth = min_scores.copy()
        self.scores = np.full((len(queries), k), NO_SCORE)
        self.ids = np.zeros((len(queries), k), np.int64)
        self.comparisons = 0

    def run(self, root: BallTreeNode) -> None:
        """Visit nodes best-first by upper bound, pruning the queries that a node cannot improve."""
        queries = self._queries.astype(float)
        query_norms = np.linalg.norm(queries, axis=1)
        heap, tie_breaker = [], count()

        def enqueue(node: BallTreeNode, rows: np.ndarray) -> None:
            bounds = node.upper_bounds(queries[rows], query_norms[rows])
            heapq.heappush(heap, (-bounds.max(), next(tie_breaker), node, rows, bounds))

        enqueue(root, np.arange(len(queries)))
        while heap:
            *_, node, rows, bounds = heapq.heappop(heap)
            # Ties are broken by id, so an equal score can still enter the top k.
            rows = rows[bounds >= self._kth[rows]]
            if not len(rows):
                continue
            for child in node.children:
                enqueue(child, rows)
            if not node.children:
                self._scan(node, rows)

    def _scan(self, leaf: BallTreeNode, rows: np.ndarray) -> None:
        scores = _inner_products(self._queries[rows], leaf.points)
        self.comparisons += scores.size
        is_candidate = (scores >= self._kth[rows, None]) & (
            self._query_ids[rows, None] != leaf.ids
        )
        has_candidates = is_candidate.any(axis=1)
        rows = rows[has_candidates]
        scores = np.where(
            is_candidate[has_candidates], scores[has_candidates], NO_SCORE
        )
        ids = np.hstack([self.ids[rows], np.broadcast_to(leaf.ids, scores.shape)])
        scores = np.hstack([self.scores[rows], scores])
        top_indices = np.lexsort((ids, ~scores))[:, : self.scores.shape[1]]
        self.scores[rows] = np.take_along_axis(scores, top_indices, axis=1)
        self.ids[rows] = np.take_along_axis(ids, top_indices, axis=1)
        self._kth[rows] = np.maximum(self._kth[rows], self.scores[rows, -1])


def _inner_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 when it loses no precision."""
    max_magnitude = (
        int(np.abs(queries).max()) * int(np.abs(points).max()) * queries.shape[1]
    )
    dtype = np.float64 if max_magnitude < 2**53 else np.int64
    return (queries.astype(dtype) @ points.T.astype(dtype)).astype(np.int64)
