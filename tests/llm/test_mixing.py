"""Test source mixing: targets against SQL and hand-computed values, sampling rates, and rounding."""

import numpy as np
import pytest

from haulhouse.crosscheck import SqlCatalog
from haulhouse.llm.mixing import mix_sources, plan_mix
from haulhouse.llm.queries import source_mix
from tests.support import (
    assert_same_rows,
    collect_dict,
    get_data_dir,
    create_df,
    settings,
    query_duckdb,
    collect_tuples,
)

INPUT_SCHEMA = "doc_id long, text string, source string"


def test_sample_mix_meets_targets_and_is_deterministic(spark):
    mix = source_mix(spark, get_data_dir("sf0.01")).toArrow()
    expected = query_duckdb(
        SqlCatalog().statement("source_targets"), get_data_dir("sf0.01")
    )
    assert_same_rows(mix.select(expected.column_names), expected)
    for _, source in mix.to_pandas().groupby("source"):
        sizes = source["size"]
        target = source.target.iloc[0]
        uncapped = source[source.rate < 2]
        assert (source.rate * sizes).sum() == pytest.approx(target, rel=1e-5)
        assert (
            uncapped.empty or np.ptp(np.log(uncapped.rate) / uncapped["size"]) < 1e-12
        )
        assert abs(source.taken.sum() - target) <= sizes.max() / 2
        assert (abs(source.copies - source.rate) < 1).all() and source.copies.max() <= 2
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"},
    ):
        assert_same_rows(source_mix(spark, get_data_dir("sf0.01")), mix)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"B": 10, "a": 45, "é": 200, None: 145}
    rows = [
        (None, "one", source) for source, size in sizes.items() for _ in range(size)
    ] + [(1, None, "B")]
    plan = plan_mix(
        create_df(spark, INPUT_SCHEMA, rows), (5, 2, 1), budget=1.5
    ).toPandas()
    by_source = plan.assign(taken=plan.copies * plan["size"]).groupby(
        "source", dropna=False
    )
    assert (
        by_source.target.first().tolist()
        == by_source.taken.sum().tolist()
        == [20, 90, 200, 290]
    )
    assert plan[plan["size"] == 0].copies.tolist() == [0]


def test_rates_match_named_weights_without_length_bias_or_upsampling(spark):
    rows = [
        (doc_id, "word " * (1 + doc_id % 10), source)
        for source in "abc"
        for doc_id in range(100)
    ]
    plan = plan_mix(
        create_df(spark, INPUT_SCHEMA, rows),
        {"a": 3, "b": 1},
        budget=1 / 3,
        max_copies=1,
        length_bias=0,
    )
    rates = plan.select("source", "rate").distinct()
    assert rates.count() == 3
    assert collect_dict(rates, "source", "rate") == pytest.approx(
        {"a": 0.75, "b": 0.25, "c": 0}, abs=1e-4
    )


def test_mix_contains_planned_copies(spark):
    docs = create_df(
        spark,
        INPUT_SCHEMA,
        [(1, "a b", "x"), (1, "a b", "x"), (2, "c", None), (3, "", "x")],
    )
    mixed = mix_sources(docs, [1], budget=5)
    assert collect_tuples(mixed, "doc_id", "copy") == [
        (1, 1),
        (1, 2),
        (1, 3),
        (1, 4),
        (2, 1),
        (2, 2),
    ]
