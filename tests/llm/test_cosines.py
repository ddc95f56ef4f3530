"""Test link counts within and across large components against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from haulhouse.llm.cosines import (
    count_links_across_components,
    count_links_within_components,
)
from tests.support import collect_dict, create_df

INPUT_SCHEMA = "node long, component long, embedding array<double>, copies long"


def generate_single_cluster(noise_scales: list[float], dim: int) -> np.ndarray:
    rng = np.random.default_rng(dim)
    return np.ones(dim) + np.array(noise_scales)[:, None] * rng.standard_normal(
        (len(noise_scales), dim)
    )


@pytest.mark.parametrize("block_rows", [16, 1024])
def test_link_counts_within_components_match_brute_force(spark, block_rows):
    angles = np.arange(100) * np.pi / 100
    half_circle = np.c_[np.cos(angles), np.sin(angles)]
    clusters = [
        generate_single_cluster([0.02] * 100, 32),
        generate_single_cluster([0.15] * 100, 24),
        generate_single_cluster(np.linspace(0, 0.25, 200).tolist(), 3),
        np.r_[half_circle, -half_circle],
        np.array([[1.0, 0.0], [-1.0, 0.0]]),
    ]
    rows, expected = [], []
    for component, vectors in enumerate(clusters):
        unit_vectors, copies = (
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True),
            np.arange(len(vectors)) % 3 + 1,
        )
        rows += [
            (component, vector, count)
            for vector, count in zip(vectors.tolist(), copies.tolist())
        ]
        expected += ((unit_vectors @ unit_vectors.T >= 0.98) @ copies - copies).tolist()
    members = create_df(
        spark, INPUT_SCHEMA, [(node, *row) for node, row in enumerate(rows)]
    ).repartition(3)
    counts = (
        count_links_within_components(members, 0.98, block_rows)
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    assert collect_dict(counts, "node", "links") == dict(enumerate(expected))


def test_tight_cluster_skips_pairwise_block_comparison(spark):
    vectors = generate_single_cluster([0.02] * 400, 32).tolist()
    members = create_df(
        spark,
        INPUT_SCHEMA,
        [(node, 0, vector, 1) for node, vector in enumerate(vectors)],
    )
    assert [
        row.links
        for row in count_links_within_components(members, 0.98, block_rows=16).collect()
    ] == [399] * 400


def test_link_counts_across_components_match_brute_force(spark):
    nodes = np.arange(240)
    angles = nodes % 120 * 0.03
    scopes = nodes // 120
    copies = nodes % 3 + 1
    unit_vectors = np.c_[np.cos(angles), np.sin(angles)]
    in_large_component = nodes // 20 % 3 > 0
    components = np.where(in_large_component, nodes // 20 * 20, nodes)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (scopes[:, None] == scopes)
        & (components[:, None] != components)
    )
    adjacency &= in_large_component[:, None] | in_large_component
    rows = zip(
        *(
            column.tolist()
            for column in (
                nodes,
                components,
                unit_vectors,
                copies,
                scopes,
                in_large_component,
            )
        )
    )
    result = count_links_across_components(
        create_df(spark, f"{INPUT_SCHEMA}, scope long, crowded boolean", rows), 0.98, 3
    ).collect()
    counts = np.bincount(
        [row.node for row in result], [row.links for row in result], len(nodes)
    )
    assert counts.tolist() == (adjacency @ copies).tolist()
    component_edges = {
        frozenset((row.component, row.host))
        for row in result
        if row.component != row.host
    }
    assert component_edges == set(
        map(frozenset, components[np.argwhere(adjacency)].tolist())
    )
