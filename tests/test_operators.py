"""Tests for the generic operators, checked against brute-force reference implementations."""

import random
from collections import defaultdict
from datetime import timedelta
from itertools import groupby, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from haulhouse.operators import ranking
from haulhouse.operators.graphs import connected_components, shortest_paths
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.runs import find_runs_above_threshold
from haulhouse.operators.versions import get_latest_records, upsert
from tests.samples import NOON
from tests.support import create_df, sort_nulls_first, settings, collect_tuples

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_get_latest_records_keeps_one_whole_row_regardless_of_input_order(spark):
    rows = [
        ("a", 1, "z", 9),
        ("a", 2, None, 8),
        ("a", 2, "b", None),
        ("a", 2, "b", None),
        (None, None, "x", 1),
    ]
    rows += [(None, 0, None, None)]
    for input_rows in (rows, rows[::-1]):
        versions_df = create_df(
            spark, "id string, day int, text string, number int", input_rows
        ).repartition(3)
        assert collect_tuples(get_latest_records(versions_df, ["id"], "day")) == [
            (None, 0, None, None),
            ("a", 2, "b", None),
        ]


def test_upsert_replaces_by_key_and_never_matches_null(spark):
    target_df = create_df(
        spark, "id string, value int", [("a", 1), ("b", 1), (None, 1)]
    )
    updates_df = create_df(
        spark, "id string, value int", [("b", None), ("c", 2), (None, 2)]
    )
    assert collect_tuples(upsert(target_df, updates_df, "id")) == [
        (None, 1),
        (None, 2),
        ("a", 1),
        ("b", None),
        ("c", 2),
    ]


def test_skew_aware_join_matches_null_keys_only_when_null_safe(spark):
    left_df = create_df(spark, "id string", [("a",), ("b",), (None,)])
    right_df = create_df(spark, "id string, value int", [("a", 1), (None, 2)])
    assert collect_tuples(skew_aware_join(left_df, right_df, "id")) == [
        (None, None),
        ("a", 1),
        ("b", None),
    ]
    assert collect_tuples(
        skew_aware_join(left_df, right_df, "id", "inner", null_safe=True)
    ) == [(None, 2), ("a", 1)]


def test_skew_aware_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError, match="id"):
        skew_aware_join(
            create_df(spark, "id int", []), create_df(spark, "id long", []), "id"
        )


def test_row_number_and_ntile_match_window_functions(spark):
    rng = random.Random(3)
    group_sizes = {"one": 1, "nine": 9, "ten": 10, "eleven": 11, None: 257}
    rows = [
        (group, n, rng.choice([None, 1, 2, 3]))
        for group, size in group_sizes.items()
        for n in range(size)
    ]
    df = create_df(spark, "team string, id int, score int", rows)
    order_by = [F.desc_nulls_last("score"), F.asc("id")]
    window = Window.partitionBy("team").orderBy(*order_by)
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ranking.with_row_number(df, order_by, ["team"]).select(
            "team", "id", "position", ranking.ntile_from_position(10)
        )
    assert collect_tuples(numbered_df) == collect_tuples(
        df.select("team", "id", F.row_number().over(window), F.ntile(10).over(window))
    )


def test_rank_matches_window_function(spark):
    rng = random.Random(4)
    df = create_df(
        spark,
        "id int, score long",
        [(n, rng.choice([None, 0, 0, 0, 5, 9])) for n in range(200)],
    )
    expected_df = df.withColumn(
        "rank", F.rank().over(Window.orderBy(F.desc_nulls_last("score")))
    )
    with settings(spark, NO_COALESCE_CONF):
        numbered_df = ranking.with_row_number(
            df, [F.desc_nulls_last("score"), F.asc("id")]
        )
    assert collect_tuples(
        ranking.with_rank(numbered_df, "score", "rank"), *expected_df.columns
    ) == collect_tuples(expected_df)
    assert collect_tuples(
        ranking.with_rank_by_count(df.dropna(), "score", "rank")
    ) == collect_tuples(expected_df.dropna())


@pytest.mark.parametrize("block_seconds", [60, 420, 86_400])
def test_runs_above_threshold_match_sequential_scan_for_any_block_size(
    spark, block_seconds
):
    rng = random.Random(5)
    levels = {
        "mixed": [7, 8, 9, 11],
        "mostly warm": [8] + [9] * 20,
        "always warm": [9, 10],
        "never warm": [8],
    }
    readings, expected = [], []
    for key, choices in levels.items():
        series = [
            (NOON + timedelta(minutes=minute), float(rng.choice(choices)))
            for minute in range(120)
        ]
        readings += [(key, *reading) for reading in series]
        segments = [
            list(segment)
            for _, segment in groupby(series, lambda reading: reading[1] > 8)
        ]
        for segment, next_segment in zip(segments, [*segments[1:], [(None, None)]]):
            if (peak := max(value for _, value in segment)) > 8:
                expected.append(
                    (
                        key,
                        segment[0][0],
                        segment[-1][0],
                        next_segment[0][0],
                        len(segment),
                        peak,
                    )
                )
    readings_df = create_df(spark, "key string, ts timestamp, level double", readings)
    runs_df = find_runs_above_threshold(readings_df, "key", "level", 8, block_seconds)
    assert collect_tuples(
        runs_df, "key", "start_ts", "end_ts", "recovered_ts", "readings", "peak"
    ) == sort_nulls_first(expected)


def test_shortest_paths_match_floyd_warshall(spark):
    rng, nodes = random.Random(6), "abcdefghijkl"
    edges = [
        (rng.choice(nodes), rng.choice(nodes), rng.choice([1, 2, 3, 2**31 - 1]))
        for _ in range(30)
    ]
    edges += [("a", "a", 1), *edges[:3]]
    shortest = defaultdict(lambda: (float("inf"), 0))
    for src, dst, length in edges:
        shortest[src, dst] = min(shortest[src, dst], (length, 1))
    for via, src, dst in product(nodes, repeat=3):
        shortest[src, dst] = min(
            shortest[src, dst],
            tuple(map(sum, zip(shortest[src, via], shortest[via, dst]))),
        )
    expected = [
        (a, b, *shortest[a, b])
        for a, b in product("abc", nodes)
        if a != b and shortest[a, b][0] < float("inf")
    ]

    sources_df = create_df(
        spark, "source string", [("a",), ("b",), ("c",), ("island",)]
    )
    assert (
        collect_tuples(
            shortest_paths(
                create_df(spark, "src string, dst string, length int", edges),
                sources_df,
            )
        )
        == expected
    )


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(7)
    chain = rng.sample([f"n{number:02}" for number in range(40)], 40)
    graphs = {
        "chain": list(zip(chain, chain[1:])),
        "scattered": [tuple(rng.choices(chain, k=2)) for _ in range(25)]
        + [("loop", "loop")],
        None: [("hub", node) for node in chain],
        "odd": [("loop", "loop"), ("ｚ", "\U0001f69a"), ("", "é"), ("é", "")],
    }
    expected = []
    for name, graph_edges in graphs.items():
        components = []
        for edge in map(set, graph_edges):
            merged = edge.union(
                *[component for component in components if component & edge]
            )
            components = [
                merged,
                *[component for component in components if not component & edge],
            ]
        expected += [
            (name, node, min(component), len(component))
            for component in components
            for node in component
        ]

    edges = [
        (name, *edge) for name, graph_edges in graphs.items() for edge in graph_edges
    ]
    components_df = connected_components(
        create_df(spark, "name string, src string, dst string", edges), ["name"]
    )
    assert collect_tuples(components_df) == sort_nulls_first(expected)
