"""Test learned partitions for balance and edge cut, and nearest-neighbor search against brute force."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from millrace.llm.learned_partitions import partition_graph, build_knn_graph
from millrace.llm.neighbors import build_index, nearest_neighbors
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, frame, collect_tuples


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        frame(spark, "vec_id long, embedding array<double>", rows)
    )


def generate_clustered_vectors(num_vectors, num_clusters=40):
    rng = np.random.default_rng(0)
    return 2 * rng.normal(size=(num_clusters, 16))[
        rng.integers(num_clusters, size=num_vectors)
    ] + rng.normal(size=(num_vectors, 16))


def test_partitions_are_balanced_with_low_edge_cut():
    neighbors = build_knn_graph(generate_clustered_vectors(2000))
    labels = partition_graph(neighbors, 3, np.random.default_rng(0))
    assert all(225 <= size <= 275 for size in np.bincount(labels))
    assert (labels[neighbors] != labels[:, None]).mean() < 0.1


@pytest.mark.parametrize(
    "clusters, most_probes", [(40, 6), (1, 24)], ids=["clustered", "shapeless"]
)
def test_reaches_target_recall_probing_a_subset_of_partitions(
    spark, clusters, most_probes
):
    points = generate_clustered_vectors(3000, clusters)
    embeddings_df = make_embeddings_df(spark, enumerate(points.tolist()))
    index = build_index(embeddings_df, sample_rows=1500)
    results = collect_tuples(
        nearest_neighbors(
            index, embeddings_df.filter(col("vec_id") % 50 == 0), tile_rows=40
        )
    )
    distances = {
        query_id: np.linalg.norm(points - points[query_id], axis=1)
        for query_id in range(0, 3000, 50)
    }
    ground_truth = {
        (query_id, neighbor_id)
        for query_id, row in distances.items()
        for neighbor_id in np.argsort(row)[1:11]
    }
    assert (
        index.vectors.count() == 3000
        and index.probes <= most_probes
        and index.recall >= 0.98
    )
    assert len(
        ground_truth
        & {(query_id, neighbor_id) for query_id, _, neighbor_id, _ in results}
    ) >= 0.95 * len(ground_truth)
    assert all(
        math.isclose(score, distances[query_id][neighbor_id])
        for query_id, _, neighbor_id, score in results
    )
    assert [
        rank for _, rank, _, _ in sorted(results, key=lambda row: (row[0], row[3]))
    ] == [*range(1, 11)] * 60


def test_duplicate_vectors_are_ranked_by_id(spark):
    points = [[1e6, 1e6 + 1e-3] if n % 3 == 0 else [1e6 + n, 1e6] for n in range(600)]
    embeddings_df = make_embeddings_df(spark, enumerate(points))
    neighbors_df = nearest_neighbors(
        build_index(embeddings_df),
        embeddings_df.filter(col("vec_id") == 3),
        k=3,
        tile_rows=16,
    )
    assert_rows_equal(neighbors_df, [(3, 1, 0, 0), (3, 2, 6, 0), (3, 3, 9, 0)])


def test_ignores_invalid_vectors_and_deduplicates_by_id(spark):
    valid_rows = [(0, [1, 0]), (1, [1, 3]), (1, [1, 3]), (1, [1, 9]), (2, [4, 0])]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [1, math.inf],
        [1, 0, 0],
    ]
    embeddings_df = make_embeddings_df(
        spark, [*valid_rows, (None, [1, 0]), *enumerate(invalid_vectors, start=10)]
    )
    neighbors_df = nearest_neighbors(
        build_index(embeddings_df), embeddings_df.filter(~col("vec_id").eqNullSafe(1))
    )
    assert_rows_equal(
        neighbors_df,
        [(0, 1, 1, 3), (0, 2, 2, 3), (2, 1, 0, 3), (2, 2, 1, math.sqrt(18))],
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_has_no_neighbors(spark, rows):
    embeddings_df = make_embeddings_df(spark, rows)
    assert_rows_equal(nearest_neighbors(build_index(embeddings_df), embeddings_df), [])
