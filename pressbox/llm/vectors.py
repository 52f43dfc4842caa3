"""Shared helpers for the vector operators: embedding validation, sampling and k-means."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from pressbox.llm.arrays import iter_slices
from pressbox.llm.ordering import sample_by_hash

# Maximum number of vectors used to train an index.
SAMPLE_ROWS = 32_768

_KMEANS_ITERATIONS = 10


def select_id_and_embedding(embeddings: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select only `vec_id`, `embedding` and `extra_cols` to avoid clashes with internal columns."""
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", *extra_cols
    )


def is_valid_embedding() -> Column:
    """Return a predicate for rows with a non-null id and a finite, non-zero vector."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return F.coalesce(is_valid, F.lit(False))


def get_dimensions_to_index(
    vectors: DataFrame, block_rows: int
) -> tuple[dict[int, int], bool]:
    """Return the row count for each dimension to index, and whether any rare dimensions remain.

    A dimension is rare if it is not the most frequent one and has few enough rows for a single
    task to compare them all.
    """
    dim_counts_df = vectors.groupBy(F.size("embedding").alias("length")).count()
    counts = dict(sorted(dim_counts_df.collect(), reverse=True))
    most_common_dim = max(counts, key=counts.get, default=None)
    indexed_dims = {
        dim: n for dim, n in counts.items() if dim == most_common_dim or n > block_rows
    }
    return indexed_dims, len(indexed_dims) < len(counts)


def group_by_rare_dimension(
    vectors: DataFrame, indexed_dims: Iterable[int]
) -> GroupedData:
    """Group unindexed vectors by dimension, with one `cell` that every row in a group probes."""
    rare = vectors.withColumn("length", F.size("embedding")).filter(
        ~F.col("length").isin(*indexed_dims)
    )
    return rare.withColumns({"cell": F.lit(0), "cells": F.array(F.lit(0))}).groupBy(
        "length"
    )


def to_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix, one per row."""
    if isinstance(embeddings, pa.ChunkedArray):
        embeddings = embeddings.combine_chunks()
    return (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )


def normalize_rows(points: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    points = points / np.abs(points).max(axis=1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def sample(vectors: DataFrame, total_rows: int, sample_size: int) -> pa.Table:
    """Collect a deterministic sample of about, and never more than, `sample_size` rows."""
    return sample_by_hash(
        vectors, ["vec_id", "embedding"], total_rows, sample_size
    ).toArrow()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return all squared point-to-centroid distances, omitting each point's own squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = (points[rows] for rows in iter_slices(len(points), 2048))
    return np.concatenate(
        [squared_distances(batch, centroids).argmin(axis=1) for batch in batches]
    )


def kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    """Fit at most `k` distinct centroids with Lloyd's algorithm, deduplicating the points first."""
    points = np.unique(points, axis=0)
    centroids = points[rng.permutation(len(points))[:k]]
    for _ in range(_KMEANS_ITERATIONS):
        labels = assign_nearest_centroids(points, centroids)
        order = np.argsort(labels, kind="stable")
        _, starts, counts = np.unique(
            labels[order], return_index=True, return_counts=True
        )
        centroids = np.add.reduceat(points[order], starts) / counts[:, None]
    return centroids
