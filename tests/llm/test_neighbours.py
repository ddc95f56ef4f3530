"""Test NN-descent against a brute-force all-pairs comparison."""

import math

import numpy as np
import pytest

from haulhouse.llm.neighbours import NNDescentConfig, find_near_duplicate_vectors
from tests.llm.test_simhash import reference_component_labels
from tests.support import create_df, collect_tuples

INPUT_SCHEMA = "vec_id long, embedding array<float>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def generate_clustered_vectors(
    cluster_sizes: list[int], noise: float = 0.07
) -> np.ndarray:
    rng = np.random.default_rng(5)
    centroids = np.repeat(
        rng.standard_normal((len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    return (centroids + noise * rng.standard_normal(centroids.shape)).astype(np.float32)


def brute_force_components(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = reference_component_labels(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (i, adjacency[i].sum(), component_ids[i], component_ids[i] == i)
        for i in range(len(unit_vectors))
    ]


def search(spark, vectors: np.ndarray, labels: np.ndarray, config: NNDescentConfig):
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    return find_near_duplicate_vectors(
        create_df(spark, INPUT_SCHEMA, rows), ["label"], config
    )


def test_matches_brute_force_including_cluster_over_neighbour_limit(spark):
    vectors = generate_clustered_vectors([1200, 40, 12] + [2] * 60 + [1] * 400)
    vectors = np.concatenate([vectors, vectors[1190:1260]])
    labels = (np.arange(len(vectors)) % 11 == 0).astype(int)
    assert collect_tuples(
        search(spark, vectors, labels, NNDescentConfig()), *RESULT_COLUMNS
    ) == brute_force_components(vectors, labels)


def test_large_clusters_connected_by_one_edge_match_brute_force(spark):
    angles = np.r_[np.zeros(1000), 0.1, 0.29, np.full(1000, 0.39)]
    noise = 0.002 * np.random.default_rng(5).standard_normal((len(angles), 30))
    vectors = np.c_[np.cos(angles), np.sin(angles), noise].astype(np.float32)
    labels = np.zeros(len(angles), int)
    expected = brute_force_components(vectors, labels)
    assert [row[:3] for row in expected if row[1] != 1000] == [
        (1000, 1001, 0),
        (1001, 1001, 0),
    ]
    assert (
        collect_tuples(
            search(spark, vectors, labels, NNDescentConfig()), *RESULT_COLUMNS
        )
        == expected
    )


def test_descent_and_recall_audit_recover_from_poor_initialization(spark):
    vectors = generate_clustered_vectors([30] * 5 + [2] * 100)
    labels = np.zeros(350, int)
    result_df = search(
        spark,
        vectors,
        labels,
        NNDescentConfig(trees=1, leaf=8, min_gain=0.05, min_recall=0.95),
    )
    rows = collect_tuples(result_df, "vec_id", "n_links", "recall")
    expected = brute_force_components(vectors, labels)
    recalls = [row[1] / expected_row[1] for row, expected_row in zip(rows, expected)]
    assert max(recalls) == 1 and np.mean(recalls) >= 0.95
    assert rows[0][2] == pytest.approx(np.mean(recalls), abs=0.03)


def test_recall_audit_ignores_edges_within_rounding_error_of_threshold(spark):
    vectors = generate_clustered_vectors([1] * 40)
    result_df = search(
        spark,
        np.concatenate([vectors, 2 * vectors]),
        np.zeros(80, int),
        NNDescentConfig(threshold=1.0),
    )
    assert set(collect_tuples(result_df, "n_links", "recall")) <= {(0, 1.0), (1, 1.0)}


def test_invalid_or_incomparable_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ] * 2
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors)]
    rows += [
        (20, [1.0, 2.0], None),
        (21, [1.0, 2.0], None),
        (22, [1.0, 2.0], 2),
        (23, [1.0, 2.0, 0.0], 1),
    ]
    expected_isolated = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    rows += [
        (30, [1.0, 2.0], 1),
        (30, [1.0, 2.0], 1),
        (31, [1e38, 2e38], 1),
        (None, [1e-40, 2e-40], 1),
    ]
    expected_connected = [(30, 3, 30, True), (30, 3, 30, True), (31, 3, 30, False)]
    result_df = find_near_duplicate_vectors(
        create_df(spark, INPUT_SCHEMA, rows), ["label"]
    )
    assert collect_tuples(result_df, *RESULT_COLUMNS) == [
        (None, 3, 30, False),
        *expected_isolated,
        *expected_connected,
    ]
