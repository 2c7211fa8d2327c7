"""Vantage-point tree (Yianilos, 1993) for maximum inner product search over one shard of vectors.

The inner product isn't a metric, so vectors are scaled into the unit ball and lifted onto the unit
sphere with an extra coordinate. There, a larger product means a smaller distance to the query.

The tree is stored as a permutation of the rows. Each node is a contiguous range: its vantage point,
then the nearer half of the other rows, then the farther half, split at the vantage point's radius.
"""

from __future__ import annotations

import numpy as np

# Rounding tolerances on the unit sphere. Distances take a square root, so theirs is larger.
_PRODUCT_SLACK, _DISTANCE_SLACK = 1e-12, 1e-6
_PAIR_BATCH_SIZE = 4096


def _split_index(start: int, end: int) -> int:
    return (start + 1 + end) // 2


def _max_norm(vectors: np.ndarray) -> float:
    return np.linalg.norm(vectors, axis=1).max()


def build_tree(vectors: np.ndarray, leaf_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Build the tree and return its row permutation and the radius at each position."""
    scaled = vectors / _max_norm(vectors)
    points = np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1)))]
    )
    order = np.arange(len(points))
    radii = np.zeros(len(points))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start > leaf_rows:
            node_points = points[order[start:end]]
            middle = _split_index(start, end)
            # A vantage point far from the centroid gives the widest spread of distances.
            vantage = np.argmin(node_points @ node_points.mean(axis=0))
            distances = np.linalg.norm(node_points - node_points[vantage], axis=1)
            distances[vantage] = -1
            distance_order = np.argsort(distances, kind="stable")
            order[start:end] = order[start:end][distance_order]
            radii[start] = distances[distance_order[middle - start]]
            stack += [(start + 1, middle), (middle, end)]
    return order, radii


class TreeSearch:
    """Top-``k`` search for a batch of queries that traverse the tree together.

    A subtree is pruned if, by the triangle inequality, it is farther away than the query's current
    ``k``-th best distance divided by ``relaxation``. A ``relaxation`` of 1 gives an exact search.
    Unfilled result slots score ``-inf``.
    """

    def __init__(
        self,
        tree: tuple[np.ndarray, np.ndarray, np.ndarray],
        queries: tuple[np.ndarray, np.ndarray],
        k: int,
        relaxation: float,
        leaf_rows: int,
    ) -> None:
        (self._ids, self._vectors, self._radii), (self._own_ids, self._queries) = (
            tree,
            queries,
        )
        self._k = k
        self._relaxation = relaxation
        self._leaf_rows = leaf_rows
        self._scales = np.linalg.norm(self._queries, axis=1) * _max_norm(self._vectors)
        self.scores = np.full((len(self._queries), k), -np.inf)
        self.found = np.zeros((len(self._queries), k), np.int64)
        self.comparisons = 0
        self._visit(0, len(self._ids), np.arange(len(self._queries)))

    def _distances(self, products: np.ndarray, active: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, 2 - 2 * products / self._scales[active]))

    def _visit(self, start: int, end: int, active: np.ndarray) -> None:
        if start == end or not len(active):
            return
        if end - start <= self._leaf_rows:
            self._offer(start, end, active)
            return
        products = self._offer(start, start + 1, active)[:, 0]
        boundary_distance = self._distances(products, active) - self._radii[start]

        def crosses_boundary() -> np.ndarray:
            search_radius = (
                self._distances(self.scores[active, -1], active) / self._relaxation
            )
            return np.abs(boundary_distance) <= search_radius + _DISTANCE_SLACK

        middle = _split_index(start, end)
        is_outside = boundary_distance > 0
        self._visit(start + 1, middle, active[~is_outside])
        self._visit(middle, end, active[is_outside | crosses_boundary()])
        self._visit(start + 1, middle, active[is_outside & crosses_boundary()])

    def _offer(self, start: int, end: int, active: np.ndarray) -> np.ndarray:
        """Prefilter rows with a matrix product, update the top ``k`` and return the product."""
        products = self._queries[active] @ self._vectors[start:end].T
        self.comparisons += products.size
        is_not_self = self._own_ids[active, None] != self._ids[start:end]
        threshold = self.scores[active, -1]
        if end - start > self._k and np.isinf(threshold).any():
            masked_products = np.where(is_not_self, products, -np.inf)
            threshold = np.maximum(
                threshold, np.partition(masked_products, -self._k, axis=1)[:, -self._k]
            )
        threshold = threshold - _PRODUCT_SLACK * self._scales[active]
        query_indices, row_indices = np.nonzero(
            is_not_self & (products >= threshold[:, None])
        )
        for batch_start in range(0, len(row_indices), _PAIR_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _PAIR_BATCH_SIZE)
            self._keep_best(active[query_indices[batch]], start + row_indices[batch])
        return products

    def _keep_best(self, query_indices: np.ndarray, row_indices: np.ndarray) -> None:
        # Sum from left to right so that identical vectors score the same regardless of position.
        exact_scores = np.cumsum(
            self._queries[query_indices] * self._vectors[row_indices], axis=1
        )[:, -1]
        unique_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [np.repeat(unique_queries, self._k), query_indices]
        )
        scores = np.concatenate([self.scores[unique_queries].ravel(), exact_scores])
        candidate_ids = np.concatenate(
            [self.found[unique_queries].ravel(), self._ids[row_indices]]
        )
        order = np.lexsort((candidate_ids, -scores, query_indices))
        top_k = order[
            np.searchsorted(query_indices[order], unique_queries)[:, None]
            + np.arange(self._k)
        ]
        self.scores[unique_queries], self.found[unique_queries] = (
            scores[top_k],
            candidate_ids[top_k],
        )
