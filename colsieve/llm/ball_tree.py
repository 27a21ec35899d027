"""Branch-and-bound maximum inner product search within one shard of vectors.

See Ram and Gray, "Maximum Inner-Product Search Using Cone Trees", 2012.
"""

import heapq
from itertools import count

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Bounds are widened by a margin well above their floating-point rounding error.
_TOLERANCE = 1e-9


class BallTreeNode:
    """A bounding sphere over a subset of matrix rows, split along the direction of widest spread."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int):
        node_points = points[rows]
        self.rows = rows
        self.centre = node_points.mean(axis=0)
        distances = np.linalg.norm(node_points - self.centre, axis=1)
        self.radius = (
            distances.max() * (1 + _TOLERANCE)
            + np.linalg.norm(self.centre) * _TOLERANCE
        )
        self.children: list[BallTreeNode] = []
        if len(rows) > leaf_size:
            pivot_a = node_points[distances.argmax()]
            pivot_b = node_points[
                np.linalg.norm(node_points - pivot_a, axis=1).argmax()
            ]
            halves = np.array_split(
                rows[np.argsort(node_points @ (pivot_a - pivot_b))], 2
            )
            self.children = [BallTreeNode(points, half, leaf_size) for half in halves]

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's inner product with any vector in this node."""
        return np.maximum(queries @ self.centre + norms * self.radius, LOWEST)


class ShardSearch:
    """Top-k search over one shard for a block of queries; ties go to the smaller id.

    `bars` holds each query's pruning threshold: its kth best score so far, initialized from the
    results of other shards. A node is pruned for a query if its upper bound is below the threshold.
    """

    def __init__(
        self, query_ids: np.ndarray, queries: np.ndarray, thresholds: np.ndarray, k: int
    ):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._points = queries.astype(float)
        self._norms = np.linalg.norm(self._points, axis=1)
        self.bars = thresholds.copy()
        self.scores = np.full((len(queries), k), LOWEST)
        self.ids = np.full((len(queries), k), HIGHEST)
        self.scored = 0

    def run(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int) -> None:
        """Score one leaf per query by greedy descent, then search best-first by upper bound."""
        root = BallTreeNode(vectors.astype(float), np.arange(len(ids)), leaf_size)
        all_queries = np.arange(len(self.bars))
        first_leaf = np.empty(len(all_queries), np.int64)
        stack = [(root, all_queries)]
        while stack:
            node, active = stack.pop()
            if not node.children:
                first_leaf[active] = node.rows[0]
                self._score(active, ids[node.rows], vectors[node.rows])
            elif len(active):
                left, right = (self._bound(child, active) for child in node.children)
                stack += zip(
                    node.children, (active[left >= right], active[left < right])
                )

        tiebreaker = count()
        heap = [
            (0.0, next(tiebreaker), root, all_queries, self._bound(root, all_queries))
        ]
        while heap:
            *_, node, active, bounds = heapq.heappop(heap)
            active = active[bounds >= self.bars[active]]
            if not node.children:
                active = active[first_leaf[active] != node.rows[0]]
                self._score(active, ids[node.rows], vectors[node.rows])
            elif len(active):
                for child in node.children:
                    bounds = self._bound(child, active)
                    heapq.heappush(
                        heap, (-bounds.max(), next(tiebreaker), child, active, bounds)
                    )

    def _bound(self, node: BallTreeNode, active: np.ndarray) -> np.ndarray:
        return node.bound(self._points[active], self._norms[active])

    def _score(self, active: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = _exact_inner_products(self._queries[active], vectors)
        self.scored += scores.size
        scores[
            (ids == self._query_ids[active, None]) | (scores < self.bars[active, None])
        ] = LOWEST
        has_candidates = (scores > LOWEST).any(axis=1)
        active = active[has_candidates]
        scores = np.hstack([self.scores[active], scores[has_candidates]])
        ids = np.hstack([self.ids[active], np.tile(ids, (len(active), 1))])
        top_k = np.lexsort((ids, ~scores))[:, : self._k]
        self.scores[active] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[active] = np.take_along_axis(ids, top_k, axis=1)
        self.bars[active] = np.maximum(self.bars[active], self.scores[active, -1])


def _exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute integer inner products. Doubles are exact as long as no partial sum reaches 2**53."""
    left_points = left.astype(float)
    right_points = right.astype(float)
    max_product = np.abs(left_points).max(initial=0) * np.abs(right_points).max(
        initial=0
    )
    if max_product * left.shape[1] < 2**53:
        return (left_points @ right_points.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-HIGHEST, HIGHEST)
        .astype(np.int64)
    )
