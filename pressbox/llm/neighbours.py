"""Approximate nearest neighbour search by inner product, using a k-means tree.

The tree is fitted on a bounded sample, and every vector is assigned to a leaf. A brute-force search
over all vectors provides ground truth for a sample of the queries. The smallest probe count that
reaches the target recall on that sample is then used for all queries.

Each embedding dimension gets its own tree, except for rare dimensions, which use exhaustive search.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressbox import scratch, settings
from pressbox.llm import vectors
from pressbox.llm.arrays import iter_slices
from pressbox.llm.cell_join import (
    BLOCK_ROWS,
    count_rows_per_cell,
    map_in_batches,
    join_on_cells,
    iter_cell_matches,
)
from pressbox.llm.kmeans_tree import KMeansTree
from pressbox.llm.vectors import SAMPLE_ROWS, to_matrix, normalize_rows
from pressbox.operators.ranking import order_by_metric_desc, top_per_group
from pressbox.operators.skew import union_all

_log = logging.getLogger(__name__)

_HIT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_MIN_LEAF_POINTS = 8


def nearest_neighbours(
    embeddings: DataFrame,
    is_query: Column,
    k: int,
    target_recall: float = 0.95,
    leaf_rows: int = 64,
    branching: int = 16,
    sample_rows: int = SAMPLE_ROWS,
    calibration_queries: int = 256,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find the approximate top `k` other rows by inner product for each row matching `is_query`.

    Returns `query_id`, a 1-based `rank`, `vec_id` and the exact double-precision `score`. Ties are
    broken by ascending id. A query returns fewer than `k` rows only if it has too few candidates.

    Rows with a null id are excluded, as are vectors that are null, all zeros, or contain a null or
    non-finite component. A query is only compared with vectors of the same dimension. Duplicate
    rows count as separate candidates but are deduplicated as queries. Other columns are ignored.
    The result is empty if there are no vectors or no queries.
    """
    if k < 1 or branching < 2 or not 0 < target_recall <= 1:
        raise ValueError(
            "k must be positive, branching at least 2, and target_recall in (0, 1]"
        )
    vectors_df = vectors.select_id_and_embedding(embeddings, is_query.alias("is_query"))
    is_valid = vectors.is_valid_embedding()
    candidates_df = vectors_df.filter(is_valid).drop("is_query")
    queries_df = vectors_df.filter(is_valid & F.col("is_query")).groupBy("vec_id")
    queries_df = scratch.materialize(
        queries_df.agg(F.min("embedding").alias("embedding")), "queries"
    )
    counts_by_dim, has_rare_dims = vectors.get_dimensions_to_index(
        candidates_df, block_rows
    )
    if not counts_by_dim:
        return _rank_hits(
            vectors_df.sparkSession.createDataFrame(_HIT_SCHEMA.empty_table()), k
        )

    def search_exhaustively(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return (
            _search_leaves(candidates, queries, k)
            if len(queries)
            else _HIT_SCHEMA.empty_table()
        )

    options = (
        target_recall,
        leaf_rows,
        branching,
        sample_rows,
        calibration_queries,
        block_rows,
    )
    hit_dfs = []
    for dim, n_rows in counts_by_dim.items():
        dim_candidates, dim_queries = (
            df.filter(F.size("embedding") == dim) for df in (candidates_df, queries_df)
        )
        hit_dfs.append(_search_tree(dim_candidates, n_rows, dim_queries, k, *options))
    if has_rare_dims:
        dim_candidates, dim_queries = (
            vectors.group_by_rare_dimension(df, counts_by_dim)
            for df in (candidates_df, queries_df)
        )
        hit_dfs.append(
            dim_candidates.cogroup(dim_queries).applyInArrow(
                search_exhaustively, hit_dfs[0].schema
            )
        )
    return _rank_hits(union_all(hit_dfs), k)


def _search_tree(
    candidates_df: DataFrame,
    n_rows: int,
    queries_df: DataFrame,
    k: int,
    target_recall: float,
    leaf_rows: int,
    branching: int,
    sample_rows: int,
    calibration_queries: int,
    block_rows: int,
) -> DataFrame:
    """Search vectors of one dimension, returning each query's top `k` per task it is routed to."""
    spark = queries_df.sparkSession
    n_queries = queries_df.count()
    if not n_queries:
        return spark.createDataFrame(_HIT_SCHEMA.empty_table())

    sample = to_matrix(vectors.sample(candidates_df, n_rows, sample_rows)["embedding"])
    leaf_points = max(
        leaf_rows * len(sample) // n_rows, min(leaf_rows, _MIN_LEAF_POINTS)
    )
    tree = KMeansTree(sample, leaf_points, branching)
    query_sample = vectors.sample(queries_df, n_queries, calibration_queries)
    n_probes = _calibrate_probe_count(
        tree, candidates_df, query_sample, k, target_recall
    )
    _log.info(
        "visiting %d of %d leaves for a recall of %s",
        n_probes,
        tree.n_leaves,
        target_recall,
    )

    def assign_leaves(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.append_column(
            "cell", tree.leaves_of(to_matrix(batch["embedding"]))
        )

    indexed_df = scratch.materialize(
        map_in_batches(candidates_df, assign_leaves, "cell long"), "leaves"
    )
    leaf_sizes = count_rows_per_cell(indexed_df, tree.n_leaves)

    def route_queries(batch: pa.RecordBatch) -> pa.RecordBatch:
        unit_vectors = normalize_rows(to_matrix(batch["embedding"]))
        sizes = leaf_sizes.tolist()
        probe_leaves = [
            _select_probe_leaves(tree.best_bins(vector), n_probes, sizes, k)
            for vector in unit_vectors
        ]
        return batch.append_column(
            "cells", pa.array(probe_leaves, pa.list_(pa.int32()))
        )

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        return _search_leaves(candidates.sort_by("cell"), queries, k)

    # Repartition explicitly: tree traversal is far more expensive than the query data size implies.
    repartitioned_df = queries_df.repartition(
        settings.shuffle_partitions(spark), "vec_id"
    )
    routed_df = scratch.materialize(
        map_in_batches(repartitioned_df, route_queries, "cells array<int>"), "routes"
    )
    return join_on_cells(
        indexed_df, leaf_sizes, routed_df, search, _HIT_SCHEMA, block_rows
    )


def _rank_hits(hits_df: DataFrame, k: int) -> DataFrame:
    top_k_df = top_per_group(
        hits_df, ["query_id"], order_by_metric_desc("score", ["vec_id"]), k
    )
    return top_k_df.select(
        "query_id", F.col("position").alias("rank"), *hits_df.columns[1:]
    )


def _select_probe_leaves(
    leaves: Iterator[int], n_probes: int, leaf_sizes: list[int], k: int
) -> list[int]:
    """Select the first `n_probes` leaves, adding more until they hold the query plus `k` rows."""
    probe_leaves, n_candidates = [], 0
    for leaf in leaves:
        probe_leaves.append(leaf)
        n_candidates += leaf_sizes[leaf]
        if len(probe_leaves) >= n_probes and n_candidates > k:
            break
    return probe_leaves


def _calibrate_probe_count(
    tree: KMeansTree,
    candidates_df: DataFrame,
    query_sample: pa.Table,
    k: int,
    target_recall: float,
) -> int:
    """Return the smallest probe count that reaches `target_recall` on the sampled queries."""
    query_ids = query_sample["vec_id"].to_numpy()
    query_points = to_matrix(query_sample["embedding"])

    def search_exhaustively(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["vec_id"].to_numpy()
            points = to_matrix(batch["embedding"])
            hits, hit_indices = _select_top_k(
                query_points @ points.T, query_ids, query_points, ids, points, k
            )
            yield hits.append_column("leaf", tree.leaves_of(points[hit_indices]))

    hits_df = candidates_df.mapInArrow(
        search_exhaustively, "query_id long, vec_id long, score double, leaf long"
    )
    ground_truth = _rank_hits(hits_df, k).select("query_id", "leaf").toArrow()
    probe_ranks = []
    for query_id, unit_vector in zip(
        query_ids, normalize_rows(query_points), strict=True
    ):
        rank_by_leaf = np.argsort(list(tree.best_bins(unit_vector)))
        probe_ranks += list(
            rank_by_leaf[
                ground_truth["leaf"].to_numpy()[
                    ground_truth["query_id"].to_numpy() == query_id
                ]
            ]
        )
    return (
        int(np.quantile(probe_ranks, target_recall, method="higher")) + 1
        if probe_ranks
        else 1
    )


def _search_leaves(candidates: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` candidates from the leaves it probes."""
    ids = candidates["vec_id"].to_numpy()
    points = to_matrix(candidates["embedding"])
    hit_batches = []
    for batch_slice in iter_slices(len(queries), 256):
        batch = queries[batch_slice]
        query_ids = batch["vec_id"].to_numpy()
        query_points = to_matrix(batch["embedding"])
        scores = np.full((len(query_points), len(points)), -np.inf)
        for rows, leaf in iter_cell_matches(candidates, batch):
            scores[rows, leaf] = query_points[rows] @ points[leaf].T
        hit_batches.append(
            _select_top_k(scores, query_ids, query_points, ids, points, k)[0]
        )
    return pa.Table.from_batches(hit_batches)


def _select_top_k(
    scores: np.ndarray,
    query_ids: np.ndarray,
    query_points: np.ndarray,
    ids: np.ndarray,
    points: np.ndarray,
    k: int,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the top `k` hits for each row of `scores`, along with their column indices.

    Rounding error in a matrix product varies by position, so duplicate vectors could get different
    scores. To preserve ties, scores near or above the k-th are recomputed one component at a time.
    """
    scores[query_ids[:, None] == ids] = -np.inf
    kth_scores = np.partition(scores, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
    tolerance = 1e-12 * np.abs(query_points).sum(axis=1) * np.abs(points).max()
    rows, columns = np.nonzero(
        (scores >= (kth_scores - tolerance)[:, None]) & (scores > -np.inf)
    )
    exact_scores = np.zeros(len(rows))
    for query_values, point_values in zip(
        query_points.T.copy(), points.T.copy(), strict=True
    ):
        exact_scores += query_values[rows] * point_values[columns]

    order = np.lexsort((ids[columns], -exact_scores, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    hits = pa.record_batch(
        [query_ids[rows[top_k]], ids[columns[top_k]], exact_scores[top_k]],
        schema=_HIT_SCHEMA,
    )
    return hits, columns[top_k]
