"""Tests for the SQL tables and views published for the gold layer and finance mart."""

import pytest

from haulhouse.cli import main
from haulhouse.layers import marts
from haulhouse.plans import conform, publish
from haulhouse.plans.runs import LoadContext
from haulhouse.plans.warehouse import Warehouse
from haulhouse.sources.lakehouse import Lakehouse
from tests.samples import DAY, bronze, carrier, lane, make_shipment
from tests.support import assert_same_rows, create_df, collect_tuples


def test_gold_refresh_updates_lane_view_but_not_snapshot_or_other_environments(
    spark, tmp_path
):
    lake = Lakehouse(spark, tmp_path / "finance's [lake]")
    warehouse = Warehouse(lake, "gold_live", "mart_live")
    carriers = bronze(spark, "raw_carriers", [carrier()])
    other_env_args = [
        "--lake",
        str(tmp_path / "other"),
        "--gold-namespace",
        "gold_other",
        "--mart-namespace",
        "mart_other",
    ]
    assert main(["publish", *other_env_args]) == 0

    def load_and_publish(row):
        conform.load_shipments(
            lake,
            bronze(spark, "raw_shipments", [row]),
            carriers,
            LoadContext(row["landing_date"]),
        )
        publish.refresh_gold(lake)
        warehouse.publish_gold()

    def collect_lane_metrics():
        return collect_tuples(
            warehouse.lanes_beside_snapshot(),
            "lane_id",
            "margin_eur",
            "margin_rank",
            "snapshot_shipments",
        )

    conform.conform_dimension(lake, "dim_carriers", carriers, LoadContext())
    conform.conform_dimension(
        lake,
        "dim_lanes",
        bronze(spark, "raw_lanes", [lane("L1"), lane("L2")]),
        LoadContext(),
    )
    load_and_publish(make_shipment("A"))
    warehouse.snapshot_scorecard()
    assert collect_lane_metrics() == [("L1", 40.0, 1, 1)]
    load_and_publish(
        make_shipment(
            "B", DAY.replace(day=20), lane_id="L2", customer_revenue_eur="200"
        )
    )
    assert collect_lane_metrics() == [("L1", 40.0, 2, 1), ("L2", 90.0, 1, 1)]
    assert spark.table("mart_other.v_lane_profitability").isEmpty()


@pytest.mark.parametrize("size", [7, 43])
def test_view_ranking_matches_report_with_ties_nulls_and_extreme_margin_ratios(
    spark, size
):
    amounts = [
        (0.1, 0.3),
        (0.7, 2.1),
        (None, 5.0),
        (1.0, 0.0),
        (-900.0, 1.0),
        (-800.0, 1.0),
        (70.0, 1.0),
        (1.0, 3.0001),
    ]
    rows = [(f"L{i}", *amounts[i % len(amounts)], 1.5) for i in range(size)]
    facts = create_df(
        spark,
        "lane_id string, margin_eur double, customer_revenue_eur double, cost_per_km_eur double",
        rows,
    )
    lanes = facts.selectExpr(
        "lane_id", "'Ash' AS origin_city", "string(NULL) AS dest_city"
    )
    view = spark.sql(
        marts.rank_lanes_sql("{facts}", "{lanes}"), facts=facts, lanes=lanes
    )
    report = marts.rank_lanes(facts, lanes)
    assert view.dtypes == report.dtypes
    assert_same_rows(view, report)
