"""Maximum inner-product search within a single task, using branch and bound on a ball tree.

Follows Ram and Gray, "Maximum Inner-Product Search Using Cone Trees" (2012): for a query q, the
score of any vector in a ball is at most dot(q, centre) + |q| * radius.
"""

import heapq
from itertools import count

import numpy as np

# Relative tolerance added to bounds, so that rounding error never prunes a true result or a tie.
_BOUND_TOLERANCE = 1e-9


class BallTreeNode:
    """A bounding ball for a subset of matrix rows. Non-leaf nodes have two children."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> None:
        node_points = points[rows].astype(np.float64)
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = (
            distances.max() * (1 + _BOUND_TOLERANCE)
            + np.linalg.norm(self.centre) * _BOUND_TOLERANCE
        )
        self.halves: list[BallTreeNode] = []
        if len(rows) > leaf_size:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            sorted_rows = rows[
                np.argsort(node_points @ (pivot_a - pivot_b), kind="stable")
            ]
            self.halves = [
                BallTreeNode(points, child_rows, leaf_size)
                for child_rows in np.array_split(sorted_rows, 2)
            ]


class TopKSearch:
    """Running top-k results for a batch of queries that traverse the tree together.

    Attributes:
        scores, rows: The sorted top k per query, with ties broken by the lowest row index. Row -1
            marks a missing result.
        scored: Number of inner products computed rather than pruned.
    """

    def __init__(
        self,
        queries: np.ndarray,
        lower_bounds: np.ndarray,
        excluded_rows: np.ndarray,
        k: int,
    ):
        """Initialize the search state.

        Args:
            lower_bounds: Previously known k-th best score for each query.
            excluded_rows: Row index that each query skips, to avoid matching itself.
        """
        self._queries = queries
        self._kth = lower_bounds.copy()
        self._own_rows = excluded_rows
        self._as_floats = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._as_floats, axis=1)
        self.scores = np.full((len(queries), k), lowest_score(queries.dtype))
        self.rows = np.full((len(queries), k), -1)
        self.scored = 0

    def run(self, points: np.ndarray, leaf_size: int) -> None:
        """Visit nodes by descending upper bound, pruning queries that a node cannot improve."""
        root = BallTreeNode(points, np.arange(len(points)), leaf_size)
        tie_breaker = count()
        heap = [(0.0, next(tie_breaker), root, np.arange(len(self._queries)), np.inf)]
        while heap:
            _, _, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= self._kth[active]]
            if not len(active):
                continue
            if not node.halves:
                self._score_leaf(points[node.rows], node.rows, active)
            for child in node.halves:
                bounds = (
                    self._as_floats[active] @ child.centre
                    + self._norms[active] * child.radius
                )
                heapq.heappush(
                    heap, (-bounds.max(), next(tie_breaker), child, active, bounds)
                )

    def _score_leaf(
        self, points: np.ndarray, rows: np.ndarray, active: np.ndarray
    ) -> None:
        score_bound = self._norms[active].max() * np.linalg.norm(points, axis=1).max()
        # Matrix products are much faster in float64, and exact for integers up to 2**53.
        queries = self._as_floats if score_bound < 2**52 else self._queries
        scores = (queries[active] @ points.T.astype(queries.dtype)).astype(points.dtype)
        self.scored += scores.size
        is_candidate = (scores >= self._kth[active, None]) & (
            rows != self._own_rows[active, None]
        )
        has_candidates = is_candidate.any(axis=1)
        active = active[has_candidates]
        is_candidate = is_candidate[has_candidates]
        scores = np.where(
            is_candidate, scores[has_candidates], lowest_score(points.dtype)
        )
        scores = np.hstack([self.scores[active], scores])
        rows = np.hstack([self.rows[active], np.where(is_candidate, rows, -1)])
        top_k_indices = np.lexsort((rows, -scores))[:, : self.rows.shape[1]]
        self.scores[active] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.rows[active] = np.take_along_axis(rows, top_k_indices, axis=1)
        self._kth[active] = np.maximum(self._kth[active], self.scores[active, -1])


def lowest_score(dtype: np.dtype) -> float | int:
    """Return a sentinel below every score that can be negated without overflow."""
    return -np.iinfo(np.int64).max if dtype.kind == "i" else -np.inf
