"""An R-tree over count vectors, for set similarity search.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. Within
a group, two sets share at most the smaller count, so the sum of the element-wise minima is an upper
bound on their overlap. Using a bounding box's upper corner gives a bound for every point inside it
(Zhang et al., "A Transformation-Based Framework for KNN Set Similarity Search", 2020).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from pressbox.llm.arrays import lengths_to_offsets

FANOUT = 16

_MIN_GROUPS = 64


def get_group_count(set_size: int) -> int:
    """Return the number of hash groups for a set of the given size.

    There is at least one group per token, so differences rarely cancel out and the bound is tight.
    The count is a power of two, so a larger set's groups can be folded into a smaller set's.
    """
    return max(1 << set_size.bit_length(), _MIN_GROUPS)


def pack_count_vector(tokens: np.ndarray) -> bytes:
    """Unary-encode a set's count vector (a 1 per token, a 0 per group) in under 3 bits per token."""
    n_groups = get_group_count(len(tokens))
    bits = np.zeros(len(tokens) + n_groups, bool)
    bits[np.sort(_assign_groups(tokens, n_groups)) + np.arange(len(tokens))] = True
    return np.packbits(bits).tobytes()


def stand_ins(vector: bytes) -> np.ndarray:
    """Decode a count vector into placeholder tokens, valid for bounds but not exact overlaps."""
    set_bits = np.flatnonzero(np.unpackbits(np.frombuffer(vector, np.uint8)))
    return set_bits - np.arange(len(set_bits))


def _assign_groups(tokens: np.ndarray, n_groups: int) -> np.ndarray:
    return tokens.view(np.int64) & (n_groups - 1)


@dataclass(frozen=True)
class _Level:
    """One tree level: each node's bounding-box upper corner, minimum set size and set count."""

    corners: np.ndarray
    least_sizes: np.ndarray
    held: np.ndarray

    def parents(self) -> _Level:
        starts = np.arange(0, len(self.held), FANOUT)
        return _Level(
            np.maximum.reduceat(self.corners, starts),
            np.minimum.reduceat(self.least_sizes, starts),
            np.add.reduceat(self.held, starts),
        )


class CountTree:
    """An R-tree of sets, each a non-empty ascending array of hashes identified by its position."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._sets, self._threshold = sets, threshold
        self._sizes = np.array([len(tokens) for tokens in sets])
        n_groups = get_group_count(int(self._sizes.min()))
        counts = np.array(
            [
                np.bincount(_assign_groups(tokens, n_groups), minlength=n_groups)
                for tokens in sets
            ]
        )
        self._points = counts.astype(np.min_scalar_type(counts.max()))

        self._order = self._packed(np.arange(len(sets)))
        self._place = np.argsort(self._order)
        leaf_counts = np.ones(len(sets), np.int64)
        self._levels = [
            _Level(self._points[self._order], self._sizes[self._order], leaf_counts)
        ]
        while len(self._levels[-1].held) > FANOUT:
            self._levels.append(self._levels[-1].parents())

    def __len__(self) -> int:
        return int(self._levels[-1].held.sum())

    def __contains__(self, set_id: int) -> bool:
        return bool(self._levels[0].held[self._place[set_id]])

    def remove(self, set_ids: Sequence[int]) -> None:
        nodes = self._place[set_ids]
        for level in self._levels:
            np.subtract.at(level.held, nodes, 1)
            nodes = nodes // FANOUT

    def candidates(self, set_id: int) -> np.ndarray:
        """Return ids of remaining sets whose overlap bound with `set_id` meets the threshold."""
        nodes = np.zeros(1, np.intp)
        for level in reversed(self._levels):
            nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
            nodes = nodes[nodes < len(level.held)]
            nodes = nodes[level.held[nodes] > 0]
            bounds = np.minimum(level.corners[nodes], self._points[set_id]).sum(
                1, dtype=np.int64
            )
            nodes = nodes[
                self._suffices(bounds, level.least_sizes[nodes] + self._sizes[set_id])
            ]
        return self._order[nodes]

    def similar(self, set_id: int) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity to `set_id` meets the threshold."""
        candidates = self.candidates(set_id)
        query = self._sets[set_id]
        if not len(candidates):
            return candidates
        tokens = np.concatenate([self._sets[candidate] for candidate in candidates])
        is_shared = query.take(np.searchsorted(query, tokens), mode="clip") == tokens
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(self._sizes[candidates])[:-1], dtype=np.int64
        )
        return candidates[
            self._suffices(overlaps, self._sizes[candidates] + self._sizes[set_id])
        ]

    def _suffices(self, overlaps: np.ndarray, summed_sizes: np.ndarray) -> np.ndarray:
        union_sizes = summed_sizes - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _packed(self, set_ids: np.ndarray) -> np.ndarray:
        """Order sets for top-down bulk loading by bisecting at a full-subtree boundary: by size
        while sizes differ enough to prune pairs, then along the dimension with the widest range.
        """
        if len(set_ids) <= FANOUT:
            return set_ids
        sort_key = self._sizes[set_ids]
        if sort_key.min() >= sort_key.max() * float(self._threshold):
            points = self._points[set_ids]
            sort_key = points[:, np.ptp(points, axis=0).argmax()]
        subtree_size = FANOUT
        while subtree_size * FANOUT < len(set_ids):
            subtree_size *= FANOUT
        split = subtree_size * max(len(set_ids) // subtree_size // 2, 1)
        set_ids = set_ids[np.argsort(sort_key, kind="stable")]
        return np.concatenate(
            [self._packed(set_ids[:split]), self._packed(set_ids[split:])]
        )


def cluster_similar_sets(
    sets: Sequence[np.ndarray], threshold: Fraction, verify: bool
) -> np.ndarray:
    """Label each set with the lowest set id in its connected component of the similarity graph.

    Without `verify`, similarity is decided by the overlap bound alone. Sets are removed from the
    tree once visited, so a near-duplicate cluster costs about one comparison per member, not per
    pair.
    """
    tree = CountTree(sets, threshold)
    labels = np.arange(len(sets))
    find_neighbours = tree.similar if verify else tree.candidates
    for seed in range(len(sets)):
        if seed not in tree:
            continue
        tree.remove([seed])
        stack = [seed]
        while stack and len(tree):
            neighbours = find_neighbours(stack.pop())
            tree.remove(neighbours)
            labels[neighbours] = seed
            stack.extend(neighbours.tolist())
    return labels
