"""Tests for the query plan properties needed on a large cluster, where a hot key may hold a third of all rows."""

import re
from datetime import UTC, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.dataset import Dataset
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.versions import get_latest_records
from haulhouse.plans.standalone import gold_star_build
from haulhouse.reports import fleet, performance, trends
from haulhouse.semantic.query import Filters, evaluate
from haulhouse.sources.files import Folder
from haulhouse.sources.tables import Table
from tests.samples import NOON
from tests.support import assert_same_rows, settings

# Lower the AQE thresholds and disable automatic broadcast joins so that a few megabytes behave like terabytes.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df: DataFrame) -> str:
        capsys.readouterr()
        with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def skewed(spark):
    df = spark.range(300_000, numPartitions=8)
    return df.selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS key", "xxhash64(id) AS value"
    )


def test_get_latest_records_deduplicates_map_side_before_single_shuffle(
    skewed, plan_of
):
    plan_nodes = re.findall(
        r"Exchange|WindowGroupLimit.*Partial",
        plan_of(get_latest_records(skewed, ["key"], "value")),
    )
    assert [node.split()[0] for node in plan_nodes] == ["Exchange", "WindowGroupLimit"]


def test_skew_aware_join_splits_hot_key_between_aggregations_on_join_key(
    spark, skewed, plan_of
):
    with settings(spark, LARGE_SCALE_CONF):
        totals_df = (
            skew_aware_join(skewed, skewed.groupBy("key").count(), "key")
            .groupBy("key")
            .max("value", "count")
        )
        assert len(totals_df.collect()) == 1_001
        assert "skew=true" in plan_of(totals_df)


def test_skewed_partition_is_written_by_multiple_tasks(spark, skewed, tmp_path):
    schema = schemas.columns(key=schemas.TEXT, value=schemas.LONG)
    table = Table(
        Folder(spark, str(tmp_path)), schema, lambda: F.substring("key", 1, 1)
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert table.replace(skewed) == 300_000
    assert len(table.read(["h"]).inputFiles()) >= 4


@pytest.mark.parametrize(
    "report", [performance.carrier_measures, performance.margin_decomposition]
)
def test_large_scale_plans_return_same_rows(spark, awkward, report):
    expected = report(spark, awkward).toArrow()
    with settings(spark, LARGE_SCALE_CONF):
        assert_same_rows(report(spark, awkward), expected)


def test_facts_scan_bronze_once_without_python_udfs_or_nested_loop_joins(
    spark, awkward, plan_of
):
    plan = plan_of(Dataset(spark, awkward).star.facts)
    assert plan.count("raw_shipments.parquet") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_nested_measures_materialize_derived_facts_but_not_stored_facts(
    spark, awkward, lake, plan_of
):
    gold_star_build(spark, awkward, lake.root.path)
    derived_df, stored_df = (
        trends.nested_measures_over_time(spark, location)
        for location in (awkward, lake.root.path)
    )
    assert "raw_shipments.parquet" not in plan_of(derived_df)
    assert "staged-" not in plan_of(stored_df)
    assert_same_rows(derived_df, stored_df)


def test_evaluate_handles_empty_derived_facts(spark, awkward):
    star = Dataset(spark, awkward).star
    exclude_all_filter = Filters(facts=F.lit(False))
    assert evaluate(
        star, ["shipments", "lanes_below"], ["year_month"], exclude_all_filter
    ).isEmpty()


def test_carriers_and_lanes_are_not_shuffled_once_per_window(spark, awkward, plan_of):
    with settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(trends.nested_measures_over_time(spark, awkward))
    shuffles = re.findall(r"Exchange hashpartitioning.*", plan)
    assert shuffles and not [
        keys
        for keys in shuffles
        if "time_calc" in keys and re.search("carrier_id|lane_id", keys)
    ]


@pytest.mark.parametrize(
    ("by", "join"),
    [("year_month", "BroadcastHashJoin"), ("carrier_id", "SortMergeJoin")],
)
def test_lane_totals_are_broadcast_only_when_grouped_by_calendar_columns(
    spark, awkward, plan_of, by, join
):
    with settings(spark, LARGE_SCALE_CONF):
        plan = plan_of(
            evaluate(
                Dataset(spark, awkward).star, ["lanes_below"], [by], time_calc="YTD"
            )
        )
    assert re.findall(r"(\w+Join) \[[^\]]*time_calc", plan) == [join]


def test_reports_on_stored_gold_prune_columns_dimensions_and_dates(
    spark, awkward, lake, plan_of
):
    gold_star_build(spark, awkward, lake.root.path)
    plan = plan_of(
        performance.analyze_by(spark, lake.root.path, ["service_type"], ["cost_per_km"])
    )
    read_schemas = re.findall(r"ReadSchema: struct<(\S+)>", plan)
    assert read_schemas == ["service_type:string,distance_km:int,total_cost_eur:double"]
    date_bounds = re.findall(
        r"\(pickup_ts,(\d{4}-\d\d-\d\d)",
        plan_of(trends.kpi_band(spark, lake.root.path)),
    )
    assert len(date_bounds) == 4


def test_dashboard_tile_pushes_down_time_filter(spark, awkward, plan_of):
    plan = plan_of(
        fleet.alert_rate_last_hour(
            spark, awkward, NOON.replace(tzinfo=UTC) + timedelta(hours=1)
        )
    )
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThan\(ts,", plan)
