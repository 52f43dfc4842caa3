"""Find cliques of near-duplicates: clusters of unit vectors in which every pair matches.

Two vectors within half the threshold angle of a centroid are within the full angle of each other,
so their matches can be counted without comparing them. Centroids come from a sample and affect only
performance: an undetected cluster falls back to pairwise comparison.
"""

from __future__ import annotations

import numpy as np

from pressbox.llm.arrays import iter_slices
from pressbox.llm.vectors import normalize_rows

# Number of leading sample vectors tried as cluster seeds. Also bounds the number of cliques.
_NUM_SEEDS = 512
# Safety margin, well above the floating-point error of a cosine.
_MARGIN = 1e-9


class Cliques:
    """Cliques containing at least `min_rows` vectors of `sample`, which must be in random order."""

    def __init__(self, sample: np.ndarray, threshold: float, min_rows: int) -> None:
        angle = np.arccos(threshold)
        self._inside = np.cos(angle / 2) + _MARGIN
        self._in_reach = np.cos(1.5 * angle) - _MARGIN

        seeds = sample[:_NUM_SEEDS]
        unassigned = sample
        centroids = []
        for chunk in iter_slices(len(seeds), 64):
            is_dense = (seeds[chunk] @ unassigned.T >= threshold).sum(
                axis=1
            ) >= min_rows
            for seed in seeds[chunk][is_dense]:
                neighbours = unassigned[unassigned @ seed >= threshold]
                if len(neighbours) < min_rows:
                    continue
                [centroid] = normalize_rows(neighbours.mean(axis=0, keepdims=True))
                is_member = unassigned @ centroid >= self._inside
                if is_member.sum() >= min_rows:
                    centroids.append(centroid)
                    unassigned = unassigned[~is_member]
        self._centres = np.reshape(centroids, (len(centroids), sample.shape[1]))

    def __len__(self) -> int:
        return len(self._centres)

    def holding(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the first clique containing each point, or -1 if there is none."""
        indices = np.where(
            points @ self._centres.T >= self._inside, np.arange(len(self)), _NUM_SEEDS
        )
        first_index = indices.min(axis=1, initial=_NUM_SEEDS)
        return np.where(first_index < _NUM_SEEDS, first_index, -1)

    def in_reach(self, points: np.ndarray) -> np.ndarray:
        """Return a (point, clique) mask of where the triangle inequality allows a match."""
        return points @ self._centres.T >= self._in_reach
