"""A hierarchical k-means tree with best-bin-first traversal for maximum inner product search.

Based on Muja and Lowe, "Scalable Nearest Neighbor Algorithms for High Dimensional Data", 2014.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import numpy as np

from pressbox.llm.vectors import kmeans, assign_nearest_centroids


@dataclass(frozen=True)
class _Branch:
    """An internal node whose children are branches or leaf ids.

    `promise` is a score bonus per child: the expected gain of its best descendant leaf over its own
    centroid for a unit-length query. It makes nodes at different depths comparable in a single
    priority queue.
    """

    centroids: np.ndarray
    promise: np.ndarray
    children: list[_Branch | int]


class KMeansTree:
    """A k-means tree with leaves numbered left to right, so nearby ids cover nearby regions."""

    def __init__(
        self, sample: np.ndarray, leaf_points: int, branching: int, seed: int = 0
    ) -> None:
        self._leaf_points = leaf_points
        self._branching = branching
        self._scale = np.abs(sample).max()
        leaf_centroids: list[np.ndarray] = []
        self._root = self._grow(
            sample / self._scale, leaf_centroids, np.random.default_rng(seed)
        )
        self.n_leaves = len(leaf_centroids)

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf id by following the nearest centroid at every level."""
        points = points / self._scale
        leaf_ids = np.empty(len(points), np.int64)
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                labels = assign_nearest_centroids(points[indices], node.centroids)
                stack += [
                    (child, indices[labels == i])
                    for i, child in enumerate(node.children)
                ]
        return leaf_ids

    def best_bins(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaf ids in best-bin-first order for a unit-length query."""
        tiebreaker = count()
        queue = [(0.0, next(tiebreaker), self._root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if isinstance(node, int):
                yield node
                continue
            scores = node.centroids @ query + node.promise
            for score, child in zip(scores.tolist(), node.children, strict=True):
                heapq.heappush(queue, (-score, next(tiebreaker), child))

    def _grow(
        self,
        points: np.ndarray,
        leaf_centroids: list[np.ndarray],
        rng: np.random.Generator,
    ) -> _Branch | int:
        n_clusters = min(self._branching, len(points) // self._leaf_points)
        labels = assign_nearest_centroids(
            points, centroids := kmeans(points, max(n_clusters, 1), rng)
        )
        unique_labels = np.unique(labels)
        if len(unique_labels) == 1:
            leaf_centroids.append(points.mean(axis=0))
            return len(leaf_centroids) - 1

        children, score_bonuses = [], []
        for label in unique_labels:
            first_leaf = len(leaf_centroids)
            children.append(self._grow(points[labels == label], leaf_centroids, rng))
            residuals = np.array(leaf_centroids[first_leaf:]) - centroids[label]
            score_bonuses.append(
                np.sqrt(np.mean(residuals**2) * 2 * np.log(len(residuals)))
            )
        return _Branch(centroids[unique_labels], np.array(score_bonuses), children)
