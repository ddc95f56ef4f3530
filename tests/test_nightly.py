"""End-to-end tests for the batch jobs, on a lakehouse bootstrapped with a full reload of two pickup days."""

import shutil
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.layers import gold
from haulhouse.layers.quality import VolumeBand
from haulhouse.plans import control, publish, standalone
from haulhouse.plans.backfill import backfill
from haulhouse.plans.conform import TRANSFORMS, conform_shipments
from haulhouse.plans.gate import QualityGateError
from haulhouse.plans.ingest import catch_up, build_catch_up_report
from haulhouse.plans.nightly import run_nightly
from haulhouse.plans.runs import LoadContext, run_step, yesterday
from haulhouse.reports import finance, operations, performance
from haulhouse.sources.lakehouse import Grain, Lakehouse
from haulhouse.sources.landing import Landing
from tests.samples import (
    DAY,
    bronze,
    write_landing_csv,
    write_landing_master_data,
    write_landing_shipments,
    lane,
    make_shipment,
)
from tests.support import collect_dict, collect_tuples

FEBRUARY_DATE = date(2026, 2, 20)
SECOND, THIRD, FOURTH = (DAY + timedelta(days=offset) for offset in (1, 2, 3))
LOW_VOLUME_BAND = VolumeBand("volume_in_band", 1, 100)


@pytest.fixture(scope="module")
def bootstrapped(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("bootstrapped")
    landing = Landing(spark, root / "landing")
    write_landing_master_data(landing)
    write_landing_shipments(
        landing,
        FEBRUARY_DATE,
        make_shipment("old", FEBRUARY_DATE),
        make_shipment("unmapped", FEBRUARY_DATE, lane_id="L3"),
    )
    write_landing_shipments(
        landing,
        DAY,
        make_shipment("A"),
        make_shipment("A"),
        make_shipment("B", carrier_id="C2", lane_id="L2"),
    )
    return root, run_nightly(
        Lakehouse(spark, root / "lake"),
        landing,
        DAY,
        full_reload=True,
        volume_band=LOW_VOLUME_BAND,
    )


@pytest.fixture(autouse=True)
def own_copy(bootstrapped, tmp_path):
    shutil.copytree(bootstrapped[0], tmp_path, dirs_exist_ok=True)


def read_shipment_ids(table):
    return [
        shipment_id for (shipment_id,) in collect_tuples(table.read(), "shipment_id")
    ]


def watermark(lake):
    return collect_dict(lake.control.read(), "table_name", "watermark_value")[
        "shipments"
    ]


def assert_gold_consistent_with_silver(lake):
    expected_df = gold.build_shipment_costs(
        lake.shipments.read(),
        gold.get_latest_dimension_rows(lake.silver("dim_lanes").read(), "lane_id"),
    )
    assert collect_tuples(lake.facts.read()) == collect_tuples(
        expected_df, *schemas.STORED_FACT.names
    )


def test_full_reload_builds_all_layers_and_is_idempotent(
    spark, bootstrapped, lake, landing
):
    rerun_report = run_nightly(
        lake, landing, DAY, full_reload=True, volume_band=LOW_VOLUME_BAND
    )
    for report in (bootstrapped[1], rerun_report):
        assert report.status == "Succeeded"
        assert collect_dict(report.stages(spark), "stage", "row_count") == {
            "dim_carriers": 2,
            "dim_lanes": 2,
            "fuel_purchases": 1,
            "shipments": 4,
            "quarantine": 0,
            "gate": 0,
            "gold": 3,
            "scorecard": 2,
        }
    assert read_shipment_ids(lake.bronze("shipments")) == [
        "A",
        "A",
        "B",
        "old",
        "unmapped",
    ]
    assert watermark(lake) == f"{DAY}T08:00:00"


def test_nightly_run_merges_batch_and_rebuilds_only_changed_partitions(
    spark, lake, landing
):
    write_landing_shipments(
        landing,
        SECOND,
        make_shipment("A", SECOND, customer_revenue_eur="200"),
        make_shipment("C", SECOND),
    )
    before = lake.facts.fingerprints()
    report = run_nightly(lake, landing, SECOND, volume_band=LOW_VOLUME_BAND)

    assert (report.status, report.gold.result.rows) == ("Succeeded", 4)
    assert_gold_consistent_with_silver(lake)
    after = lake.facts.fingerprints()
    assert {day for day in after if after[day] != before.get(day)} == {
        str(DAY),
        str(SECOND),
    }
    assert collect_dict(lake.scorecard.read(), "carrier_id", "total_revenue_eur") == {
        "C1": 350,
        "C2": 150,
    }


def test_switching_partition_grain_preserves_rows(spark, lake):
    for grain, day in ((Grain.MONTH, SECOND), (Grain.DAY, THIRD)):
        repartitioned_lake = Lakehouse(spark, lake.root.path, grain)
        updates_df = bronze(spark, "raw_shipments", [make_shipment("A", day)])
        conform_shipments(repartitioned_lake, "shipments", updates_df, LoadContext(day))
        assert publish.refresh_gold(repartitioned_lake).rows == 3
    assert_gold_consistent_with_silver(lake)


def test_lane_changes_propagate_to_historical_facts(lake, landing):
    write_landing_csv(
        landing,
        "lanes/lanes.csv",
        "dim_lanes",
        [lane("L1", distance_km="400"), lane("L3")],
    )
    run_nightly(lake, landing, DAY, "dim_lanes", volume_band=LOW_VOLUME_BAND)
    assert collect_dict(lake.facts.read(), "shipment_id", "distance_km") == {
        "A": 400,
        "old": 400,
        "unmapped": 200,
    }
    assert publish.find_stale_partitions(lake) == set()

    lake.silver("dim_lanes").replace(
        lake.silver("dim_lanes").read().withColumn("std_transit_hours", F.lit(9.0))
    )
    publish.refresh_gold(lake)
    assert_gold_consistent_with_silver(lake)


def test_gold_written_outside_completed_refresh_is_stale(lake):
    lake.facts.replace(lake.facts.read().limit(0), partitions=[str(DAY)])
    assert publish.find_stale_partitions(lake) == {str(DAY)}
    lake.dim_lanes.replace(lake.dim_lanes.read())
    assert publish.find_stale_partitions(lake) is None
    assert publish.refresh_gold(lake).rows == 3
    assert_gold_consistent_with_silver(lake)


def test_failed_quality_gate_blocks_gold_until_batch_is_corrected(spark, lake, landing):
    write_landing_shipments(
        landing,
        SECOND,
        make_shipment("C", SECOND, linehaul_cost_eur="0"),
        make_shipment("D", SECOND, weight_kg="0"),
    )
    gold_before = collect_tuples(lake.facts.read()), collect_tuples(
        lake.scorecard.read()
    )
    report_fns = [
        finance.carrier_rate_audit,
        finance.fuel_surcharge_recovery,
        performance.carrier_measures,
    ]
    reports_before = [
        collect_tuples(report_fn(spark, lake.root.path)) for report_fn in report_fns
    ]
    report = run_nightly(lake, landing, SECOND, volume_band=LOW_VOLUME_BAND)

    statuses = collect_dict(report.stages(spark), "stage", "status")
    assert [statuses[stage] for stage in ("gate", "gold", "scorecard")] == [
        "DQFailed",
        "Skipped",
        "Skipped",
    ]
    assert (
        collect_tuples(lake.facts.read()),
        collect_tuples(lake.scorecard.read()),
    ) == gold_before
    assert [
        collect_tuples(report_fn(spark, lake.root.path)) for report_fn in report_fns
    ] == reports_before
    blocked_load = (
        SECOND,
        1,
        False,
        "no_nonpositive_measures,quarantine_rate_below_1pct",
        1,
        0,
    )
    assert collect_tuples(
        operations.load_history(spark, lake.root.path).drop("load_id")
    ) == [(DAY, 1, True, "", 0, 0), blocked_load]
    assert collect_tuples(operations.operations_report(spark, lake.root.path)) == [
        (DAY, 1, 0, 4, 0, 0, 4, True, ""),
        (
            SECOND,
            1,
            1,
            1,
            1,
            0,
            1,
            False,
            "no_nonpositive_measures,quarantine_rate_below_1pct",
        ),
    ]
    assert watermark(lake) == f"{SECOND}T08:00:00"
    failed_checks = collect_tuples(
        lake.quality_results.read().filter("NOT passed"), "check_name", "observed"
    )
    assert failed_checks == [
        ("no_nonpositive_measures", 1),
        ("quarantine_rate_below_1pct", 1),
    ]
    assert (
        collect_dict(
            operations.run_outcomes(spark, lake.root.path), "run_id", "outcome"
        )[report.load.run_id]
        == "Failed"
    )
    assert collect_tuples(lake.failure_notices.read(), "load_date") == [(SECOND,)]

    write_landing_shipments(
        landing, SECOND, make_shipment("C", SECOND), make_shipment("D", SECOND)
    )
    assert (
        run_nightly(
            lake, landing, SECOND, "shipments", volume_band=LOW_VOLUME_BAND
        ).status
        == "Succeeded"
    )
    assert (read_shipment_ids(lake.facts), read_shipment_ids(lake.quarantine)) == (
        ["A", "B", "C", "D", "old"],
        [],
    )
    assert collect_tuples(
        operations.load_history(spark, lake.root.path).drop("load_id")
    )[1] == (SECOND, 2, True, "", 0, 0)
    assert collect_tuples(operations.operations_report(spark, lake.root.path))[1] == (
        SECOND,
        2,
        1,
        2,
        0,
        0,
        2,
        True,
        "",
    )


def test_rerun_overwrites_batch_so_downward_correction_reaches_gold(lake, landing):
    dim_fingerprints = [
        table.fingerprints()
        for table in (lake.dim_carriers, lake.dim_lanes, lake.dim_date)
    ]
    for revenue in ("15000", "15"):
        write_landing_shipments(
            landing, DAY, make_shipment("A", customer_revenue_eur=revenue)
        )
        assert (
            run_nightly(
                lake, landing, DAY, "shipments", volume_band=LOW_VOLUME_BAND
            ).status
            == "Succeeded"
        )
    assert (
        collect_dict(lake.facts.read(), "shipment_id", "customer_revenue_eur")["A"]
        == 15
    )
    assert read_shipment_ids(lake.bronze("shipments")) == ["A", "old", "unmapped"]
    assert [
        table.fingerprints()
        for table in (lake.dim_carriers, lake.dim_lanes, lake.dim_date)
    ] == dim_fingerprints


def test_pickup_with_timezone_offset_loads_on_utc_date(lake, landing):
    offset_shipments = [
        make_shipment(shipment_id, pickup_ts=f"{day} 23:30:00-05:00")
        for shipment_id, day in (("in", DAY), ("out", SECOND))
    ]
    write_landing_shipments(landing, SECOND, *offset_shipments)
    catch_up(lake, landing, SECOND)
    assert read_shipment_ids(lake.shipments) == ["A", "B", "in", "old", "unmapped"]
    assert watermark(lake) == f"{SECOND}T04:30:00"


def test_run_step_preserves_end_of_long_error_message():
    def raise_long_error():
        raise OSError("frame " * 5_000 + "root cause")

    assert run_step("gold", None, raise_long_error).error.endswith("root cause")


def test_load_date_defaults_to_yesterday_and_missing_folder_fails_run(lake, landing):
    report = run_nightly(lake, landing, table_filter="shipments")
    assert (report.load.load_date, report.status, report.gold) == (
        yesterday(),
        "Failed",
        None,
    )
    assert "NothingLanded" in report.sources[0].error
    assert watermark(lake) == f"{DAY}T08:00:00"


def test_rejects_table_filter_matching_no_source(lake, landing):
    with pytest.raises(ValueError, match="Shipments"):
        run_nightly(lake, landing, DAY, "Shipments")


def test_backfill_merges_late_arriving_records(lake, landing):
    late_shipments = [
        make_shipment("A", weight_kg="7"),
        make_shipment("B", weight_kg="0"),
        make_shipment("missed"),
        make_shipment("other", FEBRUARY_DATE),
    ]
    write_landing_shipments(
        landing, SECOND, make_shipment("C", SECOND), *late_shipments
    )
    catch_up(lake, landing, SECOND)
    carrier_fingerprints = lake.silver("dim_carriers").fingerprints()

    _, shipments_df = backfill(lake, DAY)
    assert collect_dict(shipments_df, "shipment_id", "merge_action") == {
        "A": "updated",
        "missed": "inserted",
        **dict.fromkeys(["B", "C", "old", "unmapped"], "untouched"),
    }
    assert read_shipment_ids(lake.quarantine) == ["B"]
    assert watermark(lake) == f"{DAY}T08:00:00"
    assert lake.silver("dim_carriers").fingerprints() == carrier_fingerprints


def test_catch_up_resumes_after_failure_without_skipping_or_duplicating_days(
    spark, lake, landing
):
    write_landing_shipments(landing, SECOND)
    write_landing_shipments(
        landing,
        THIRD,
        make_shipment("A", THIRD),
        make_shipment(None, THIRD),
        make_shipment("bad", THIRD, weight_kg="0"),
    )
    write_landing_shipments(landing, FOURTH, make_shipment("C", FOURTH))

    def fail_on_third_day(lake, source, df, load):
        if load.load_date == THIRD:
            raise OSError("lost disk")
        return conform_shipments(lake, source, df, load)

    interrupted = catch_up(
        lake,
        landing,
        FOURTH,
        transforms={**TRANSFORMS, "conform_shipments": fail_on_third_day},
    )
    assert watermark(lake) == str(SECOND)
    resumed = catch_up(Lakehouse(spark, lake.root.path), landing, FOURTH)

    assert collect_tuples(build_catch_up_report(spark, interrupted | resumed)) == [
        (SECOND, 0, 0, 0, 4, str(SECOND)),
        (THIRD, 1, 1, 1, 5, f"{THIRD}T08:00:00"),
        (FOURTH, 1, 0, 0, 6, f"{FOURTH}T08:00:00"),
    ]
    assert read_shipment_ids(lake.quarantine) == ["bad"]
    assert read_shipment_ids(lake.bronze("shipments")) == [
        None,
        "A",
        "A",
        "A",
        "B",
        "C",
        "bad",
        "old",
        "unmapped",
    ]
    assert collect_tuples(
        lake.run_log.read().filter(F.col("load_date") == THIRD), "status"
    ) == [("Failed",), ("Succeeded",)]


def test_catch_up_rejects_future_watermark(lake, landing):
    control.store_watermark(lake, "shipments", "2126-03-10T08:00:00")
    with pytest.raises(ValueError, match="future"):
        catch_up(lake, landing, FOURTH)


def test_forward_only_watermark_does_not_move_backward(lake):
    control.store_watermark(lake, "shipments", str(FEBRUARY_DATE), forward_only=True)
    assert control.get_watermark_date(lake, "shipments") == DAY
    control.store_watermark(lake, "shipments", str(SECOND), forward_only=True)
    assert control.get_watermark_date(lake, "shipments") == SECOND


def test_rebuilding_scorecard_month_leaves_other_months_unchanged(lake):
    march_rows = collect_tuples(lake.scorecard.read())
    assert publish.build_scorecard(lake, "2026-02").rows == 1
    assert collect_tuples(lake.scorecard.read())[1:] == march_rows
    publish.replace_scorecard_month(
        lake, lake.facts.read().limit(0), lake.dim_carriers.read(), "2026-02"
    )
    assert collect_tuples(lake.scorecard.read()) == march_rows


def test_enforced_quality_gate_raises_after_recording_all_failed_checks(
    spark, awkward, lake
):
    with pytest.raises(
        QualityGateError,
        match="total_volume_in_band.*no_null_keys.*delivery_after_pickup",
    ):
        standalone.quality_gate_full(spark, awkward, lake.root.path, enforce=True)
    assert lake.quality_results.read().filter("NOT gate_passed").count() == 7
