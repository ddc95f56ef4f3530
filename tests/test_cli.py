"""End-to-end CLI tests of the operator workflow: set up an environment, load data and run queries."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from haulhouse.cli import REPORTS, main
from haulhouse.plans import standalone
from haulhouse.sources.lakehouse import Lakehouse
from tests.samples import (
    DAY,
    make_arrow_table,
    write_landing_master_data,
    write_landing_shipments,
    write_landing_text,
    message,
    make_ping,
    make_shipment,
)
from tests.support import assert_same_rows, collect_tuples

NEXT_DAY = DAY + timedelta(days=1)


def test_new_environment_from_bootstrap_to_reports(spark, lake, landing, tmp_path):
    def run_cli(command: str, *extra_args: str) -> int:
        return main(
            [
                *command.format(lake=lake.root.path, landing=landing.root.path).split(),
                *map(str, extra_args),
            ]
        )

    def run_query(command: str, *extra_args: str) -> list[tuple]:
        output_path = tmp_path / f"answer-{len(list(tmp_path.iterdir()))}"
        assert run_cli(command, *extra_args, "--out", output_path) == 0
        return collect_tuples(spark.read.parquet(str(output_path)))

    write_landing_master_data(landing)
    write_landing_text(landing, "depots/depots.csv", "depot_id\nD1\n")
    write_landing_shipments(
        landing, DAY, make_shipment("A"), make_shipment("B", lane_id="L2")
    )
    assert run_cli("onboard --lake {lake} dim_depots depots") == 0
    assert (
        run_cli(
            "nightly --lake {lake} --landing {landing} --full-reload --load-date", DAY
        )
        == 1
    )
    assert lake.bronze("dim_depots").read().count() == 1

    write_landing_shipments(
        landing, NEXT_DAY, make_shipment("C", NEXT_DAY), make_shipment("late")
    )
    assert (
        run_cli("catch-up --lake {lake} --landing {landing} --through", NEXT_DAY) == 0
    )
    assert run_cli("live-shipments --lake {lake} --once") == 0
    missing_shipments_sql = "SELECT shipment_id FROM silver_live_shipments EXCEPT SELECT shipment_id FROM silver_shipments"
    assert run_query("sql --lake {lake}", missing_shipments_sql) == [("late",)]
    assert run_cli("backfill --lake {lake} --volume-band 1 9", DAY) == 0
    assert run_cli("watermark --lake {lake} shipments", NEXT_DAY) == 0
    assert (
        run_cli("catch-up --lake {lake} --landing {landing} --through", NEXT_DAY) == 0
    )
    assert run_cli("scorecard --lake {lake} 2026-03") == 0
    assert run_query(
        "sql --lake {lake}", "SELECT carrier_id, shipments FROM mart_carrier_scorecard"
    ) == [("C1", 4)]
    lanes_sql = "SELECT lane_id, shipments FROM mart_lane_profitability"
    assert run_query("sql --lake {lake}", lanes_sql) == [("L1", 3), ("L2", 1)]
    qualified_sql = "SELECT lane_id, shipments FROM mart.v_lane_profitability JOIN gold.dim_lanes USING (lane_id)"
    assert run_query("sql --lake {lake} --publish", qualified_sql) == [
        ("L1", 3),
        ("L2", 1),
    ]
    assert run_cli("superseded --lake {lake}") == 0

    assert (
        run_cli(
            "load-list --lake {lake} user_regions",
            write_landing_text(landing, "u.csv", "upn,origin_city\nkim,Cedar\n"),
        )
        == 0
    )
    assert run_query(
        "measures --data {lake} --user Kim shipments margin --by year"
    ) == [(2026, 1, 40.0)]
    with pytest.raises(PermissionError):
        run_cli("measures --data {lake} --carrier C1 margin")

    inbox_file = write_landing_text(landing, "inbox/1.parquet", "")
    pq.write_table(
        make_arrow_table(
            "ping_messages", [message(1, make_ping(event_type="harsh_brake"))]
        ),
        inbox_file,
    )
    assert run_cli("telematics --lake {lake} --once --inbox", inbox_file.parent) == 0
    assert (
        run_cli("compact --lake {lake}")
        == run_cli("superseded --lake {lake} --journals")
        == 0
    )
    assert run_query("report --data {lake} fleet_health") == [("T1", 80.0, 1, 1)]


@pytest.fixture(scope="module")
def stored(spark, awkward, tmp_path_factory):
    lake = Lakehouse(spark, tmp_path_factory.mktemp("stored"))
    for job in (
        standalone.gold_star_build,
        standalone.silver_fuel_purchases,
        standalone.carrier_scorecard,
    ):
        job(spark, awkward, lake.root.path)
    lake.user_regions.replace(spark.read.parquet(f"{awkward}/user_regions.parquet"))
    return lake.root.path


@pytest.mark.parametrize(
    "name",
    [
        "analyze_by",
        "star_slice",
        "semantic_query",
        "shipment_drill_through",
        "fuel_surcharge_recovery",
    ],
)
def test_report_returns_same_rows_for_stored_tables_and_extracts(
    spark, awkward, stored, name
):
    assert_same_rows(REPORTS[name](spark, stored), REPORTS[name](spark, awkward))
