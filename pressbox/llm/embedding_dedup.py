"""Cluster near-duplicate embeddings by cosine similarity, using an inverted multi-index.

Exact duplicates are indexed once, with a count of their copies. Each vector probes its nearest
cells and is compared exactly with the members that follow it in (cell, id) order, so each pair is
compared once. Tasks emit match counts and one edge per vector, never all pairs in a cluster.

Each large near-duplicate cluster (see `cliques`) gets its own cell, numbered after the grid cells.
Its members are not compared with each other, and it uses no codewords needed for other vectors.

Each embedding dimension has its own index, except rare dimensions, which are compared pairwise.
"""

from __future__ import annotations

import logging
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.functions.columns import null_to_zero
from pressbox.llm import vectors
from pressbox.llm.arrays import iter_slices, lengths_to_offsets
from pressbox.llm.cell_join import (
    BLOCK_ROWS,
    count_rows_per_cell,
    map_in_batches,
    join_on_cells,
    iter_cell_matches,
)
from pressbox.llm.cliques import Cliques
from pressbox.llm.multi_index import MultiIndex
from pressbox.llm.vectors import SAMPLE_ROWS, to_matrix, normalize_rows
from pressbox.operators.components import single_graph_components, merge_roots
from pressbox.operators.skew import union_all

_log = logging.getLogger(__name__)

MAX_CODEWORDS = 1024
CLIQUE_ROWS = 128

_MATCH_SCHEMA = pa.schema(
    dict.fromkeys(["vec_id", "version", "n_links", "first"], pa.int64())
)
_PAIR_BATCH_SIZE = 1 << 19


def cluster_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    target_recall: float = 0.995,
    cell_rows: int = 64,
    sample_rows: int = SAMPLE_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return `vec_id`, `n_links`, `component_id` (the component's lowest id) and `kept` per row.

    Candidate pairs match if their double-precision cosine similarity is at least `threshold`. The
    search is widened until it reaches `target_recall` for pairs exactly at the threshold; recall is
    higher for closer pairs, and exact duplicates are always found.

    Rows with a null id never match, nor do vectors that are null, zero, or contain a null or
    non-finite element. Vectors match only others of the same dimension. Duplicate rows count as
    copies, and rows that share an id belong to the same component. Other columns are ignored, and
    empty input produces empty output.
    """
    if not 0 < threshold <= 1 or not 0 < target_recall <= 1:
        raise ValueError("threshold and target_recall must be above 0 and at most 1")
    df = vectors.select_id_and_embedding(embeddings)
    is_valid = vectors.is_valid_embedding()
    deduped = (
        df.filter(is_valid)
        .groupBy("embedding")
        .agg(
            F.min("vec_id").alias("vec_id"),
            F.xxhash64("embedding").alias("version"),
            F.count("*").alias("copies"),
        )
    )
    deduped = scratch.materialize(deduped, "vectors")
    matches = _find_matches(
        deduped, threshold, target_recall, cell_rows, sample_rows, block_rows
    )

    counts = matches.groupBy("vec_id", "version").agg(F.sum("n_links").alias("n_links"))
    # Join duplicates to their original on a 128-bit digest to avoid shuffling the vectors again.
    digest = F.array(F.xxhash64("embedding"), F.xxhash64(F.lit(1), "embedding"))
    digests = deduped.withColumn("digest", digest).drop("embedding")
    originals = digests.join(counts, ["vec_id", "version"], "left").select(
        "digest",
        F.col("vec_id").alias("original"),
        (null_to_zero("n_links") + F.col("copies") - 1).alias("n_links"),
    )
    keyed = df.select("vec_id", F.when(is_valid, digest).alias("digest"))
    with_counts = keyed.join(originals, "digest", "left").drop("digest")
    with_counts = scratch.materialize(with_counts, "link-counts")

    edges = matches.select("vec_id", "first").union(
        with_counts.select("vec_id", "original")
    )
    labels = single_graph_components(edges.filter("vec_id <> first"), "vec_id", "first")
    component = F.coalesce("component", "vec_id")
    return with_counts.join(labels, F.col("vec_id") == F.col("node"), "left").select(
        "vec_id",
        null_to_zero("n_links").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_matches(
    deduped: DataFrame,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    sample_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return each matched vector's match count and local component root, per task."""
    dim_counts, has_rare_dims = vectors.get_dimensions_to_index(deduped, block_rows)
    if not dim_counts:
        return deduped.sparkSession.createDataFrame(_MATCH_SCHEMA.empty_table())

    def verify_all_pairs(members: pa.Table) -> pa.Table:
        return _verify(members, members, threshold)

    options = threshold, target_recall, cell_rows, sample_rows, block_rows
    match_dfs = [
        _search_index(deduped.filter(F.size("embedding") == dim), n_vectors, *options)
        for dim, n_vectors in dim_counts.items()
    ]
    if has_rare_dims:
        rare_groups = vectors.group_by_rare_dimension(deduped, dim_counts)
        match_dfs.append(
            rare_groups.applyInArrow(verify_all_pairs, match_dfs[0].schema)
        )
    return scratch.materialize(union_all(match_dfs), "findings")


def _search_index(
    deduped: DataFrame,
    n_vectors: int,
    threshold: float,
    target_recall: float,
    cell_rows: int,
    sample_rows: int,
    block_rows: int,
) -> DataFrame:
    """Index `n_vectors` vectors of the same dimension and return the matches among them."""
    sample = normalize_rows(
        to_matrix(vectors.sample(deduped, n_vectors, sample_rows)["embedding"])
    )
    cliques = Cliques(sample, threshold, max(CLIQUE_ROWS * len(sample) // n_vectors, 2))
    is_unassigned = [
        cliques.holding(sample[chunk]) < 0 for chunk in iter_slices(len(sample), 2048)
    ]
    if (is_unassigned := np.concatenate(is_unassigned)).any():
        sample = sample[is_unassigned]
    index = MultiIndex(sample, min(isqrt(n_vectors // cell_rows) + 1, MAX_CODEWORDS))
    slack = index.slack_for(sample, threshold, target_recall)
    _log.info(
        "%d cliques, and %d cells to visit within %.3g",
        len(cliques),
        index.n_cells,
        slack,
    )

    def assign_cells(batch: pa.RecordBatch) -> pa.RecordBatch:
        points = normalize_rows(to_matrix(batch["embedding"]))
        grid_cells = np.stack(list(index.nearest_cells(points, slack)), axis=1)
        clique_cells = np.where(
            cliques.in_reach(points), index.n_cells + np.arange(len(cliques)), -1
        )
        cells = np.hstack([grid_cells, clique_cells]).astype(np.int32)

        clique = cliques.holding(points)
        assigned_cell = np.where(
            clique < 0, cells[:, 0], index.n_cells + clique
        ).astype(np.int32)
        probe_mask = (
            cells >= np.where(clique < 0, assigned_cell, assigned_cell + 1)[:, None]
        )
        probes = pa.ListArray.from_arrays(
            lengths_to_offsets(probe_mask.sum(axis=1)), cells[probe_mask]
        )
        return batch.append_column("cell", assigned_cell).append_column("cells", probes)

    def verify_block(members: pa.Table, queries: pa.Table) -> pa.Table:
        return _verify(members.sort_by("cell"), queries, threshold)

    indexed = map_in_batches(deduped, assign_cells, "cell int", "cells array<int>")
    indexed = scratch.materialize(indexed, "cells")
    cell_sizes = count_rows_per_cell(indexed, index.n_cells + len(cliques))
    matches = join_on_cells(
        indexed.drop("cells"),
        cell_sizes,
        indexed,
        verify_block,
        _MATCH_SCHEMA,
        block_rows,
    )
    if len(cliques):
        matches = matches.unionByName(
            _match_within_cliques(indexed.filter(F.col("cell") >= index.n_cells))
        )
    return matches


def _match_within_cliques(members: DataFrame) -> DataFrame:
    """Match each member to the rest of its clique. The clique count is bounded, so the totals are
    safe to broadcast at any data size."""
    totals = members.groupBy("cell").agg(
        F.sum("copies").alias("total"), F.min("vec_id").alias("first")
    )
    n_links = (F.col("total") - F.col("copies")).alias("n_links")
    return members.join(F.broadcast(totals), "cell").select(
        "vec_id", "version", n_links, "first"
    )


def _verify(members: pa.Table, queries: pa.Table, threshold: float) -> pa.Table:
    columns = ["cell", "vec_id", "version", "copies"]
    combined = pa.concat_tables([members.select(columns), queries.select(columns)])
    metadata = np.stack([combined[column].to_numpy() for column in columns], axis=1)
    # Nodes are the distinct vectors from both sides, numbered in (cell, id) order.
    metadata, nodes = np.unique(metadata, axis=0, return_inverse=True)
    _, ids, versions, copies = metadata.T
    member_nodes, query_nodes = np.split(nodes.ravel(), [len(members)])
    member_vecs, query_vecs = (
        normalize_rows(to_matrix(side["embedding"])) for side in (members, queries)
    )

    n_links = np.zeros(len(ids), np.int64)
    roots = np.arange(len(ids))
    for query_rows, member_rows in iter_cell_matches(members, queries):
        dst = member_nodes[member_rows]
        for chunk in iter_slices(len(query_rows), max(_PAIR_BATCH_SIZE // len(dst), 1)):
            src = query_nodes[query_rows[chunk]]
            similarities = query_vecs[query_rows[chunk]] @ member_vecs[member_rows].T
            is_match = (similarities >= threshold) & (src[:, None] < dst)
            if is_match.any():
                n_links[src] += is_match @ copies[dst]
                n_links[dst] += copies[src] @ is_match
                src_idx, dst_idx = np.nonzero(
                    is_match & (roots[src][:, None] != roots[dst])
                )
                roots = merge_roots(roots, np.stack([src[src_idx], dst[dst_idx]]))
    matches = pa.table(
        [ids.copy(), versions.copy(), n_links, ids[roots]], schema=_MATCH_SCHEMA
    )
    return matches.filter(n_links > 0)
