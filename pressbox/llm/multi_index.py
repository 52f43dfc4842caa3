"""Inverted multi-index whose cells are the Cartesian product of two half-vector codebooks.

Based on Babenko and Lempitsky, "The Inverted Multi-Index", 2012. All vectors must be L2-normalized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from pressbox.llm.vectors import kmeans, assign_nearest_centroids, squared_distances

_CALIBRATION_PAIRS = 4096
_ROUNDING_TOLERANCE = 1e-12


class MultiIndex:
    """Two-codebook index with cell ids `first_code * len(second_codebook) + second_code`."""

    def __init__(self, sample: np.ndarray, codewords: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        self._first, self._second = (
            kmeans(subvectors, codewords, rng)
            for subvectors in _split_subvectors(sample)
        )
        self.n_cells = len(self._first) * len(self._second)

    def cells_of(self, points: np.ndarray) -> np.ndarray:
        left, right = _split_subvectors(points)
        return assign_nearest_centroids(left, self._first) * len(
            self._second
        ) + assign_nearest_centroids(right, self._second)

    def nearest_cells(
        self, points: np.ndarray, slack: float = np.inf
    ) -> Iterator[np.ndarray]:
        """Yield the next nearest cell for every point, using a vectorized multi-sequence traversal.

        Both codebooks are sorted by distance. For each rank in the first codebook, the queue holds
        the distance to its nearest unvisited cell. Popping the minimum enqueues the next cell for
        that rank. A point gets -1 once the squared distance to its next cell exceeds that to its
        own cell by more than `slack`.
        """
        left, right = _split_subvectors(points)
        first_codes, first_distances = _sort_rows(squared_distances(left, self._first))
        second_codes, second_distances = _sort_rows(
            squared_distances(right, self._second)
        )
        second_distances = np.pad(
            second_distances, ((0, 0), (0, 1)), constant_values=np.inf
        )

        rows = np.arange(len(points))
        visited_counts = np.zeros(first_codes.shape, np.intp)
        queue = first_distances + second_distances[:, :1]
        max_distances = queue[:, 0] + slack
        for step in range(self.n_cells):
            i = queue[:, : step + 1].argmin(axis=1)
            j = visited_counts[rows, i]
            in_range = queue[rows, i] <= max_distances
            if not in_range.any():
                return
            cells = first_codes[rows, i] * len(self._second) + second_codes[rows, j]
            yield np.where(in_range, cells, -1)
            visited_counts[rows, i] = j + 1
            queue[rows, i] = first_distances[rows, i] + second_distances[rows, j + 1]

    def slack_for(
        self, sample: np.ndarray, cosine: float, recall: float, seed: int = 0
    ) -> float:
        """Estimate the slack needed to reach `recall` for neighbours at similarity `cosine`.

        Pairs exactly at the threshold are the hardest to find. Each calibration pair is generated
        by rotating a sampled vector towards another by that angle. Unlike a fixed probe count, a
        distance bound lets vectors far from a cell boundary stop early.
        """
        rng = np.random.default_rng(seed)
        points, targets = sample[
            rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))
        ]
        orthogonal = targets + 1e-3 * rng.standard_normal(points.shape)
        orthogonal -= (orthogonal * points).sum(axis=1, keepdims=True) * points
        orthogonal /= np.maximum(
            np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12
        )
        neighbour_cells = self.cells_of(
            cosine * points + np.sqrt(1 - cosine**2) * orthogonal
        )

        codebooks = (self._first, self._second)
        codes = np.divmod(neighbour_cells, len(self._second))
        required_slack = np.zeros(len(points))
        for subvectors, codebook, code in zip(
            _split_subvectors(points), codebooks, codes, strict=True
        ):
            distances = squared_distances(subvectors, codebook)
            required_slack += distances[np.arange(len(points)), code] - distances.min(
                axis=1
            )
        return (
            float(np.quantile(required_slack, recall, method="higher"))
            + _ROUNDING_TOLERANCE
        )


def _split_subvectors(points: np.ndarray) -> list[np.ndarray]:
    return np.split(np.pad(points, ((0, 0), (0, points.shape[1] % 2))), 2, axis=1)


def _sort_rows(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(distances, axis=1, kind="stable")
    return order, np.take_along_axis(distances, order, axis=1)
