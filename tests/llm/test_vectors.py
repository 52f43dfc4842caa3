from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressbox.llm.cliques import Cliques
from pressbox.llm.embedding_dedup import cluster_near_duplicates
from pressbox.llm.kmeans_tree import KMeansTree
from pressbox.llm.multi_index import MultiIndex
from pressbox.llm.neighbours import nearest_neighbours
from pressbox.llm.vectors import normalize_rows
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<float>"


def make_invalid_vectors(dim):
    ones = [1.0] * (dim - 1)
    invalid_vectors = [
        None,
        [],
        [0.0] * dim,
        [None, *ones],
        [np.nan, *ones],
        [np.inf, *ones],
    ]
    return [(-20 * (n + 1), vector) for n, vector in enumerate(invalid_vectors)] + [
        (None, [1.0, *ones])
    ]


def make_wrong_dimension_duplicates(dim):
    return [(vec_id, [1.0] * (dim - 1)) for vec_id in (-140, -160)]


def create_embeddings_df(spark, points, extra_rows=()):
    return corpus.make_dataframe(
        spark, [*enumerate(points.tolist()), *extra_rows], SCHEMA
    )


def round_to_float32(points):
    return points.astype(np.float32).astype(np.float64)


@pytest.mark.parametrize("kind", ["uniform", "clustered with unequal lengths"])
def test_neighbours_meet_recall_target_with_exact_scores(spark, kind):
    rng = np.random.default_rng(1)
    points = normalize_rows(rng.standard_normal((4000, 24)))
    if kind != "uniform":
        points += 2 * points[rng.integers(0, 30, 4000)]
        points *= rng.lognormal(0, 0.5, (4000, 1))
    points = round_to_float32(points)
    embeddings = create_embeddings_df(
        spark, points, make_invalid_vectors(24) + make_wrong_dimension_duplicates(24)
    )
    is_query = F.col("vec_id") % 20 == 0
    options = {"sample_rows": 1500, "calibration_queries": 60, "block_rows": 500}
    rows_by_query = defaultdict(list)
    for row in sorted(
        nearest_neighbours(embeddings, is_query, 20, **options).collect()
    ):
        rows_by_query[row.query_id].append(row)

    assert rows_by_query.pop(-160) + rows_by_query.pop(-140) == [
        (-160, 1, -140, 23.0),
        (-140, 1, -160, 23.0),
    ]
    assert list(rows_by_query) == list(range(0, 4000, 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = points @ points[query_id]
        scores[query_id] = -np.inf
        assert [row.rank for row in rows] == list(range(1, 21))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[r.vec_id] for r in rows], 1e-12
        )
        hits += len({row.vec_id for row in rows} & set(np.argsort(-scores)[:20]))
    assert hits >= 0.9 * 20 * len(rows_by_query)


def test_ties_between_duplicates_are_broken_by_smallest_id(spark):
    points = normalize_rows(np.random.default_rng(2).standard_normal((600, 9)))
    points[::3] = points[0]
    actual = nearest_neighbours(
        create_embeddings_df(spark, points), F.col("vec_id") % 3 == 0, 4, block_rows=50
    )
    for row in actual.collect():
        assert (
            row.vec_id
            == [n for n in range(0, 18, 3) if n != row.query_id][row.rank - 1]
        )
    assert actual.count() == 800


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, [-2.0, 1.0]), (2, [3.0, 5.0])]
    actual = nearest_neighbours(
        corpus.make_dataframe(spark, rows, SCHEMA), F.col("vec_id") == 0, 20
    )
    assert sorted(actual.collect()) == [(0, 1, 2, 3.0), (0, 2, 1, -2.0)]


@pytest.mark.parametrize("rows", [[], [(1, None)], [(0, [1.0])]])
def test_empty_or_single_row_input_has_no_neighbours_or_edges(spark, rows):
    embeddings = corpus.make_dataframe(spark, rows, SCHEMA)
    assert nearest_neighbours(embeddings, F.lit(True), 3).collect() == []
    assert cluster_near_duplicates(embeddings).collect() == [
        (n, 0, n, True) for n, _ in rows
    ]


def test_best_bins_start_near_query_and_cover_all_leaves():
    rng = np.random.default_rng(3)
    centres = normalize_rows(rng.standard_normal((40, 16)))
    points = normalize_rows(
        np.repeat(centres, 50, axis=0) + 0.05 * rng.standard_normal((2000, 16))
    )
    tree = KMeansTree(points, leaf_points=20, branching=4)
    probe_orders = [list(tree.best_bins(point)) for point in points[::20]]
    assert all(sorted(order) == list(range(tree.n_leaves)) for order in probe_orders)
    leaf_ranks = [
        order.index(leaf)
        for order, leaf in zip(probe_orders, tree.leaves_of(points[::20]))
    ]
    assert np.quantile(leaf_ranks, 0.9) < 0.1 * tree.n_leaves


def test_multi_index_visits_all_cells_in_distance_order():
    points = normalize_rows(np.random.default_rng(4).standard_normal((200, 6)))
    index = MultiIndex(points, codewords=5)
    centroids = np.array(
        [[*first, *second] for first in index._first for second in index._second]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    visited = np.stack(list(index.nearest_cells(points)), axis=1)
    assert (visited == np.argsort(distances, axis=1)).all()
    assert (visited[:, 0] == index.cells_of(points)).all()

    is_near = np.sort(distances, axis=1) <= distances.min(axis=1, keepdims=True) + 0.3
    cells_within_slack = np.stack(list(index.nearest_cells(points, slack=0.3)), axis=1)
    assert cells_within_slack.shape[1] == is_near.sum(axis=1).max() < index.n_cells
    assert (
        cells_within_slack
        == np.where(is_near, visited, -1)[:, : cells_within_slack.shape[1]]
    ).all()


def rotate_vectors(points, cosine, rng):
    orthogonal = rng.standard_normal(points.shape)
    orthogonal = normalize_rows(
        orthogonal - (orthogonal * points).sum(axis=1, keepdims=True) * points
    )
    return cosine * points + np.sqrt(1 - cosine**2) * orthogonal


def build_adjacency_matrix(points):
    unit_vectors = normalize_rows(points)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(points), dtype=bool)


@pytest.mark.parametrize("clique_rows", [128, 10_000])
def test_near_duplicate_edge_counts_and_clusters_match_brute_force(
    spark, monkeypatch, clique_rows
):
    monkeypatch.setattr("pressbox.llm.embedding_dedup.CLIQUE_ROWS", clique_rows)
    rng = np.random.default_rng(5)
    base = normalize_rows(rng.standard_normal((900, 33)))
    dense_cluster = rotate_vectors(np.repeat(base[:1], 400, axis=0), 0.998, rng)
    near_dups = rotate_vectors(base[1:40], 0.995, rng)
    below_threshold = rotate_vectors(base[40:90], 0.94, rng)
    exact_dups = np.repeat(base[1:2], 150, axis=0)
    scaled = 8 * base[:3]
    points = np.concatenate(
        [base, dense_cluster, near_dups, below_threshold, exact_dups, scaled]
    )
    points = round_to_float32(rng.permutation(points))
    edge_case_rows = make_invalid_vectors(33) + make_wrong_dimension_duplicates(33)
    actual = cluster_near_duplicates(
        create_embeddings_df(spark, points, edge_case_rows), block_rows=100
    ).collect()

    adjacency = build_adjacency_matrix(points)
    component_ids = corpus.reference_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(points))
    ]
    expected += [(-160, 1, -160, True), (-140, 1, -160, False)]
    assert set(actual) == {
        *expected,
        *((n, 0, n, True) for n, _ in make_invalid_vectors(33)),
    }
    assert len(actual) == len(points) + len(edge_case_rows)


def make_clusters_with_outliers(rng):
    """Generate two partially interconnected dense clusters and outliers at varying distances from the first."""
    centre = normalize_rows(rng.standard_normal((1, 12)))
    centres = np.concatenate([centre, rotate_vectors(centre, 0.955, rng)])
    cluster_points = rotate_vectors(np.repeat(centres, 300, axis=0), 0.997, rng)
    outliers = rotate_vectors(
        np.repeat(centre, 60, axis=0), np.linspace(0.85, 0.99, 60)[:, None], rng
    )
    return round_to_float32(
        rng.permutation(np.concatenate([cluster_points, cluster_points[:9], outliers]))
    )


def test_cliques_are_fully_connected_and_in_reach_of_all_adjacent_points():
    points = normalize_rows(make_clusters_with_outliers(np.random.default_rng(7)))
    cliques = Cliques(points, 0.95, min_rows=100)
    adjacency = points @ points.T >= 0.95
    assert len(cliques) == 2
    for clique_id in range(2):
        is_member = cliques.holding(points) == clique_id
        assert is_member.sum() >= 100 and adjacency[is_member][:, is_member].all()
        assert cliques.in_reach(points)[
            adjacency[is_member].any(axis=0), clique_id
        ].all()
    assert len(Cliques(points, 1.0, min_rows=2)) == 0


def test_edge_counts_are_exact_for_dense_clusters_and_outliers(spark):
    points = make_clusters_with_outliers(np.random.default_rng(7))
    actual = cluster_near_duplicates(
        create_embeddings_df(spark, points), cell_rows=1000, block_rows=100
    ).collect()
    adjacency = build_adjacency_matrix(points)
    component_ids = corpus.reference_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(len(points))
    ]
    assert sorted(actual) == expected


def test_single_clique_input_skips_pairwise_verification(spark, monkeypatch):
    monkeypatch.setattr("pressbox.llm.embedding_dedup._verify", None)
    points = rotate_vectors(np.full((2000, 16), 0.25), 0.995, np.random.default_rng(8))
    actual = sorted(
        cluster_near_duplicates(create_embeddings_df(spark, points)).collect()
    )
    assert actual == [(n, 1999, 0, n == 0) for n in range(2000)]


def test_edges_just_above_threshold_meet_recall_target(spark):
    rng = np.random.default_rng(6)
    base = normalize_rows(rng.standard_normal((2000, 32)))
    points = round_to_float32(np.concatenate([base, rotate_vectors(base, 0.951, rng)]))
    actual = sorted(
        cluster_near_duplicates(
            create_embeddings_df(spark, points), cell_rows=16
        ).collect()
    )
    counts = np.array([row.n_links for row in actual])
    expected_counts = build_adjacency_matrix(points).sum(axis=1)
    assert (counts <= expected_counts).all()
    assert counts.sum() >= 0.98 * expected_counts.sum()


def test_vectors_only_match_others_of_same_dimension(spark):
    dims = [2] * 5 + [3] * 4 + [4] * 2 + [5] * 2 + [6]
    rows = [(n, [n + 1.0] * dim) for n, dim in enumerate(dims)]
    embeddings = corpus.make_dataframe(spark, rows, SCHEMA)
    expected_neighbours = []
    expected_clusters = []
    for n, dim in enumerate(dims):
        neighbour_ids = [
            m for m, other_dim in enumerate(dims) if other_dim == dim and m != n
        ][::-1]
        expected_neighbours += [
            (n, rank, m, (n + 1) * (m + 1) * dim)
            for rank, m in enumerate(neighbour_ids, 1)
        ]
        expected_clusters.append(
            (n, len(neighbour_ids), dims.index(dim), n == dims.index(dim))
        )
    assert (
        sorted(nearest_neighbours(embeddings, F.lit(True), 20, block_rows=3).collect())
        == expected_neighbours
    )
    assert (
        sorted(cluster_near_duplicates(embeddings, block_rows=3).collect())
        == expected_clusters
    )


def test_identical_rows_count_as_duplicates(spark):
    rows = [(2, [1.0, 0.0]), (2, [1.0, 0.0]), (1, [2.0, 0.1]), (3, [0.0, 1.0])]
    clusters_df = cluster_near_duplicates(
        corpus.make_dataframe(spark, [*rows, (None, [1.0, 0.0])], SCHEMA)
    )
    null_id_row, *actual = clusters_df.orderBy("vec_id").collect()
    assert null_id_row == (None, 0, None, True)
    assert actual == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (2, 2, 1, False),
        (3, 0, 3, True),
    ]
