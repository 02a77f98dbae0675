"""Test embedding deduplication and nearest-neighbour search against brute-force matrix products."""

import numpy as np
import pyarrow as pa
import pytest

from scoregap.llm.centroids import CentroidGraph, fit_balanced_centroids
from scoregap.llm.embedding_dedup import TiledComparison, cluster_duplicate_embeddings
from scoregap.llm.neighbours import IndexConfig, build_index
from scoregap.llm.shard_search import search_top_k
from scoregap.llm.vectors import normalize_rows
from tests.comparing import collect_rows, collect_sorted_rows, to_pandas
from tests.llm.corpora import find_connected_components, table, add_conflicting_columns

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]


def make_clustered_vectors(
    num_rows: int, dim: int, num_clusters: int, noise: float
) -> np.ndarray:
    rng = np.random.default_rng(0)
    points = rng.normal(size=(num_clusters, dim))[
        rng.integers(num_clusters, size=num_rows)
    ]
    return (points + noise * rng.normal(size=points.shape)) * rng.uniform(
        0.5, 2, (num_rows, 1)
    )


def test_clusters_match_brute_force_across_blocks_and_tiles(spark):
    points = make_clustered_vectors(1800, 48, 150, 0.29)
    points[::3] = points[0]
    labels = np.arange(len(points)) % 7 // 5
    rows = [
        (vec_id, point.tolist(), int(label))
        for vec_id, (point, label) in enumerate(zip(points, labels))
    ]
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(points), dtype=bool)
    )
    component_ids = find_connected_components(
        range(len(points)), np.argwhere(np.triu(adjacency)).tolist()
    )
    input_df = add_conflicting_columns(
        table(spark, rows + rows[:9], EMBEDDINGS_SCHEMA), "block", "n_links", "kept"
    )
    expected = [
        (vec_id, adjacency[vec_id].sum(), root, vec_id == root)
        for vec_id, root in component_ids.items()
    ]
    assert (
        collect_sorted_rows(cluster_duplicate_embeddings(input_df, block_rows=500))
        == expected
    )


def test_handles_edge_case_vectors_and_null_labels(spark):
    rows = [
        (1, [1e300, 0.0], 1),
        (2, [1e-300], 1),
        (3, [1.0, 0.0], None),
        (4, [1.0, 0.0], None),
        (5, [-1.0, 0.0], 1),
    ]
    rows += [(10 + i, vector, 1) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)]
    actual = collect_sorted_rows(
        cluster_duplicate_embeddings(
            table(spark, rows, EMBEDDINGS_SCHEMA), threshold=1.0
        )
    )
    assert actual == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        *((vec_id, 0, vec_id, True) for vec_id, *_ in rows[2:]),
    ]


def test_similarity_bound_prunes_only_dissimilar_pairs():
    unit_vectors = normalize_rows(np.random.default_rng(1).normal(size=(200, 64)))
    rows, columns = TiledComparison(np.eye(64), 0.93, 16).survivors(
        unit_vectors[:101], unit_vectors[100:]
    )
    assert (rows.tolist(), columns.tolist()) == ([100], [0])


@pytest.mark.parametrize("noise", [0.3, 30], ids=["clustered", "without structure"])
def test_recall_against_brute_force(spark, noise):
    points = make_clustered_vectors(4000, 24, 40, noise)
    rows = [(vec_id, point.tolist(), None) for vec_id, point in enumerate(points)]
    input_df = add_conflicting_columns(
        table(spark, rows, EMBEDDINGS_SCHEMA), "rank", "list_id"
    )
    index = build_index(
        input_df, IndexConfig(list_rows=40, max_sample_rows=2000, shard_rows=150)
    )
    assert (
        index.postings().select("vec_id").distinct().count()
        == 4000
        < index.postings().count()
    )
    results = to_pandas(
        index.search(input_df.where("vec_id % 8 = 0"), count=10).orderBy(
            "query_id", "rank"
        )
    )
    dot_products = points @ points.T
    np.fill_diagonal(dot_products, -np.inf)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(0, 4000, 8)
        for vec_id in np.argsort(-dot_products[query_id])[:10]
    }
    assert len(ground_truth & set(zip(results.query_id, results.vec_id))) >= 0.9 * len(
        ground_truth
    )
    assert results["rank"].tolist() == list(range(1, 11)) * 500
    assert results.score.to_numpy() == pytest.approx(
        dot_products[results.query_id, results.vec_id], rel=1e-12
    )
    assert not (results.groupby("query_id").score.diff() > 0).any()


def test_search_breaks_ties_by_lowest_id_and_skips_invalid_vectors(spark):
    rows = [(vec_id, [0.1, 0.7], 0) for vec_id in range(100, 400)] + [
        (1, [5.0], 0),
        (1, [5.0], 0),
        (None, [9.0, 9.0], 0),
    ]
    input_df = table(
        spark,
        rows + [(10 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS)],
        EMBEDDINGS_SCHEMA,
    )
    index = build_index(input_df, IndexConfig(list_rows=10, shard_rows=50))
    actual = collect_sorted_rows(
        index.search(input_df.where("vec_id <= 100"), count=3),
        "query_id",
        "rank",
        "vec_id",
    )
    assert actual == [
        (1, 1, 100),
        (1, 2, 101),
        (1, 3, 102),
        (100, 1, 1),
        (100, 2, 101),
        (100, 3, 102),
    ]
    assert index.search(input_df.where("vec_id = 1"), count=1000).count() == 300


def test_query_matches_only_vectors_in_its_probed_lists():
    columns = ["vec_id", "embedding", "lists"]
    postings = pa.table(
        [[1, 2, 3, 4], [[1.0], [2.0], [3.0], [4.0]], [[0], [0, 1], [1], [2]]], columns
    )
    queries = pa.table([[3, 8, 9], [[1.0], [-1.0], [1.0]], [[0, 1], [2], [5]]], columns)
    actual = search_top_k(queries, postings, width=1, count=3).to_pydict()
    assert actual == {
        "query_id": [3, 3, 8],
        "vec_id": [2, 1, 4],
        "score": [2.0, 1.0, -4.0],
    }
    assert (
        len(search_top_k(queries[:0], postings, 1, 3))
        == len(search_top_k(queries, postings[:0], 1, 3))
        == 0
    )


def test_graph_search_finds_nearest_centroid_without_visiting_most_nodes():
    points = make_clustered_vectors(20_000, 8, 300, 0.5).astype(np.float32)
    graph = CentroidGraph.of(
        fit_balanced_centroids(points, 2000, np.random.default_rng(0))
    )
    distances = graph.search(points[:200], 1.0)
    exact_nearest = np.linalg.norm(points[:200, None] - graph.centroids, axis=2).argmin(
        axis=1
    )
    assert (
        np.mean(distances.argmin(axis=1) == exact_nearest) > 0.98
        and np.isfinite(distances).mean() < 0.5
    )


def test_empty_tables(spark):
    empty_df = table(spark, [], EMBEDDINGS_SCHEMA)
    assert (
        collect_rows(cluster_duplicate_embeddings(empty_df))
        == collect_rows(build_index(empty_df).search(empty_df))
        == []
    )
    assert (
        collect_rows(
            build_index(table(spark, [(1, [1.0], 0)], EMBEDDINGS_SCHEMA)).search(
                empty_df
            )
        )
        == []
    )
