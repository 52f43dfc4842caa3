"""Connected components of many graphs at once.

Graphs that pass a size check are solved in a single task. Larger ones are contracted across the
cluster by alternating large-star and small-star steps (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). In practice this converges in a logarithmic number of steps, even for
long chains, and it never collects a node's neighbours into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressbox import scratch
from pressbox.operators.skew import aggregate_by_group, split_by_size


def connected_components(
    edges: DataFrame, graph_key: Sequence[str], src: str, dst: str
) -> DataFrame:
    """Return one row per graph and `node`, with the smallest reachable node as its `component`.

    The `graph_key` columns identify the graph; `src` and `dst` are the edge endpoint columns.
    All of them must be non-null.
    """
    graph_key = list(graph_key)
    edges = _distinct_edges(edges, graph_key, src, dst)
    small_graphs, large_graphs = split_by_size(edges, graph_key)
    schema = edges.toDF(*graph_key, "node", "component").schema
    labels = small_graphs.groupBy(*graph_key).applyInArrow(_label_in_task, schema)
    return (
        labels
        if large_graphs is None
        else labels.union(_label_distributed(large_graphs, graph_key))
    )


def single_graph_components(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return `node` and `component` for one graph, always using the distributed algorithm."""
    return _label_distributed(_distinct_edges(edges, [], src, dst), [])


def merge_roots(roots: np.ndarray, endpoints: np.ndarray) -> np.ndarray:
    """Return each node's root (its smallest reachable node) after adding edges.

    The new edges run from `endpoints[0]` to `endpoints[1]`.
    """
    roots = roots.copy()
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _distinct_edges(
    edges: DataFrame, graph_key: list[str], src: str, dst: str
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return edges.select(*graph_key, *endpoints).distinct()


def _label_in_task(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["high"].to_numpy(), edges["low"].to_numpy()])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = merge_roots(np.arange(len(nodes)), endpoints.reshape(2, -1))
    key_table = edges.drop_columns(["high", "low"]).take(
        np.zeros(len(nodes), dtype=int)
    )
    return key_table.append_column("node", [nodes]).append_column(
        "component", [nodes[roots]]
    )


def _label_distributed(edges: DataFrame, graph_key: list[str]) -> DataFrame:
    edges = scratch.materialize(edges, "edges")
    stars = edges.filter(F.col("high") != F.col("low"))
    while not _is_star_forest(stars, graph_key):
        stars = scratch.materialize(
            _small_star(_large_star(stars, graph_key), graph_key), "stars"
        )
    nodes = edges.select(
        *graph_key, F.explode(F.array("high", "low")).alias("high")
    ).distinct()
    return nodes.join(stars, [*graph_key, "high"], "left").select(
        *graph_key,
        F.col("high").alias("node"),
        F.coalesce("low", "high").alias("component"),
    )


def _min_neighbours(edges: DataFrame, graph_key: list[str]) -> DataFrame:
    return aggregate_by_group(edges, [*graph_key, "high"], least=F.min("low"))


def _large_star(edges: DataFrame, graph_key: list[str]) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges, graph_key).withColumnRenamed("high", "low")
    joined = edges.join(min_neighbours, [*graph_key, "low"], "left")
    return joined.select(
        *graph_key, "high", F.coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, graph_key: list[str]) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges, graph_key), [*graph_key, "high"])
    high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(F.col("low"))
    return joined.select(
        *graph_key, high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame, graph_key: list[str]) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        *graph_key, F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy(*graph_key, "node").agg(
        ((F.max("is_high") == 1) & (F.count("*") > 1)).alias("is_unsettled")
    )
    return nodes.filter("is_unsettled").isEmpty()
