"""Tests for report values and column types, using a small dataset with hand-calculated results."""

from datetime import date, timedelta
from functools import partial

import pytest

from haulhouse.reports import (
    access,
    audits,
    finance,
    fleet,
    operations,
    performance,
    trends,
)
from haulhouse.semantic.periods import TimeCalc
from tests.samples import (
    DAY,
    NOON,
    carrier,
    lane,
    make_ping,
    make_purchase,
    make_shipment,
    write_extracts,
)
from tests.support import assert_same_rows, create_df

LAST_YEAR = date(2025, 3, 10)
TWO_DAYS_ON = DAY + timedelta(days=2)
APRIL = date(2026, 4, 2)
LOSS_MAKING_SHIPMENT = {
    "linehaul_cost_eur": "120",
    "customer_revenue_eur": "100",
    "delivery_ts": f"{DAY} 20:00:00",
}


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Write extracts for four facts with margins A: 40, B: -32 (late), C: 80 (corrected in April), D: 40 (prior year)."""
    return write_extracts(
        tmp_path_factory.mktemp("history"),
        raw_shipments=[
            *[make_shipment("A")] * 2,
            make_shipment(
                "B",
                carrier_id="C2",
                lane_id="L2",
                service_type="LTL",
                **LOSS_MAKING_SHIPMENT,
            ),
            make_shipment("C", on_time_flag="False"),
            make_shipment(
                "C",
                on_time_flag="False",
                customer_revenue_eur="190",
                landing_date=APRIL,
            ),
            make_shipment("D", LAST_YEAR),
            make_shipment("E", weight_kg="0"),
            make_shipment("F", carrier_id="C9", landing_date=TWO_DAYS_ON),
            make_shipment("G", lane_id="L9", weight_kg="n/a"),
            make_shipment("H", status="Cancelled", weight_kg=None),
        ],
        raw_carriers=[
            carrier("C1"),
            carrier("C2"),
            carrier("C2"),
            carrier("C3", fleet_size="many"),
        ],
        raw_lanes=[lane("L1"), lane("L2", origin_city="Cedar")],
        raw_fuel=[make_purchase()],
        raw_pings=[
            make_ping("T1", 0, shipment_id="A", temp_c=9.0),
            make_ping(
                "T1",
                1,
                shipment_id="A",
                temp_c=11.0,
                received_at=NOON + timedelta(minutes=3),
            ),
            make_ping("T2", 2, shipment_id="S9", event_type="harsh_brake"),
            make_ping("T2", 3, shipment_id="A", temp_c=4.0),
        ],
        cities=[
            {"city": "Ash", "lat": 52.0, "lon": 5.0},
            {"city": "Birch", "lat": 53.0, "lon": 6.0},
        ],
        user_regions=[
            {"upn": upn, "origin_city": city}
            for upn, city in [
                ("kim", "Ash"),
                ("kim", "Cedar"),
                ("lee", "Cedar"),
                ("lee", "Cedar"),
                ("sam", "Nowhere"),
            ]
        ],
    )


# Each case is (report function, row filter, expected schema, expected rows).
CASES = {
    "scorecard_restatement": (
        finance.scorecard_restatement,
        "true",
        "year_month string, carrier_id string, current_shipments long,"
        " closed_margin_eur decimal(14,2), current_margin_eur decimal(14,2)",
        [("2026-03", "C1", 2, 80, 120)],
    ),
    "carrier_rate_audit": (
        finance.carrier_rate_audit,
        "true",
        "carrier_id string, year_month string, billed_eur double, contracted_eur double,"
        " overbilled_shipments long, overbilled_eur double",
        [
            ("C1", "2025-03", 100, 100, 0, 0),
            ("C1", "2026-03", 200, 200, 0, 0),
            ("C2", "2026-03", 120, 100, 1, 20),
        ],
    ),
    "fuel_surcharge_recovery": (
        finance.fuel_surcharge_recovery,
        "year_month = '2026-03'",
        "carrier_id string, litres long, fuel_spend_eur double, surcharge_eur double, recovery_ratio double",
        [("C1", 300, 525, 20, 20 / 525), ("C2", 0, 0, 12, None)],
    ),
    "shipment_drill_through": (
        partial(finance.shipment_drill_through, decile=2),
        "true",
        "shipment_id string, year_month string, origin_city string, margin_eur double",
        [("B", "2026-03", "Cedar", -32)],
    ),
    "on_time_definitions": (
        performance.on_time_definitions,
        "year_month = '2026-03'",
        "service_type string, otd_pct double, otd_flag_pct double, flagged_but_late long, unflagged_but_on_time long",
        [("FTL", 1, 0.5, 0, 1), ("LTL", 0, 1, 1, 0)],
    ),
    "lane_volume_map": (
        performance.lane_volume_map,
        "true",
        "origin_city string, origin_lat double, dest_lon double, lanes long, shipments long, total_revenue double",
        [("Ash", 52, 6, 1, 3, 490), ("Cedar", None, 6, 1, 1, 100)],
    ),
    "margin_decomposition": (
        performance.margin_decomposition,
        "depth < 2 OR carrier_name = 'Haulier C2'",
        "depth int, origin_city string, shipments long, margin double, share_of_parent double",
        [
            (0, None, 4, 128, None),
            (1, "Ash", 3, 160, 1.25),
            (1, "Cedar", 1, -32, -0.25),
            (3, "Cedar", 1, -32, 1),
        ],
    ),
    "top_lanes": (
        partial(performance.top_lanes, limit=1),
        "true",
        "lane_id string, demand_rank int, shipments long, demand_share double",
        [("L1", 1, 3, 0.75)],
    ),
    "time_calc_matrix": (
        trends.time_calc_matrix,
        "period_start = DATE '2026-03-01' AND measure = 'total_revenue'",
        "time_calc string, measure_value double",
        [
            (calc.value, {TimeCalc.PY: 150, TimeCalc.YOY: 290 / 150}.get(calc, 440))
            for calc in TimeCalc
        ],
    ),
    "nested_measures_over_time": (
        trends.nested_measures_over_time,
        "year_month = '2026-03'",
        "time_calc string, carriers_below_sla long, lanes_below long",
        [(calc.value, 2, 1) for calc in (TimeCalc.CURRENT, TimeCalc.YTD, TimeCalc.PY)],
    ),
    "daily_volume": (
        trends.daily_volume,
        "date_key BETWEEN 20260309 AND 20260310",
        "date_key int, day_name string, shipments long, total_revenue double",
        [(20260309, "Mon", 0, None), (20260310, "Tue", 3, 440)],
    ),
    "role_user_region": (
        access.role_user_region,
        "true",
        "upn string, visible_lanes long, shipments long, total_revenue double",
        [("kim", 2, 4, 590), ("lee", 1, 1, 100), ("sam", 0, 0, None)],
    ),
    "quality_history": (
        operations.quality_history,
        f"load_date = DATE '{DAY}'",
        "rows_in_scope long, quarantined long, null_keys long, failed_checks int, passed boolean",
        [(5, 2, 0, 2, False)],
    ),
    "quarantine_trend": (
        operations.quarantine_trend,
        "true",
        "load_date date, quarantine_reason string, quarantined long, batch_rows long, quarantine_share double",
        [(DAY, "invalid_weight", 1, 7, 1 / 7), (DAY, "unknown_carrier", 1, 7, 1 / 7)],
    ),
    "late_arrivals": (
        operations.late_arrivals,
        "true",
        "load_date date, late_rows long, missed_shipments long, resent_shipments long, max_delay_days int",
        [(DAY, 2, 1, 1, 23)],
    ),
    "feed_latency": (
        operations.feed_latency,
        "true",
        "carrier_id string, hour_start timestamp, prompt long, delayed long, max_delay_seconds long",
        [("C1", NOON, 3, 1, 120)],
    ),
    "duplicate_keys": (
        audits.duplicate_keys,
        "true",
        "table_name string, key_value string, row_count long, versions long",
        [
            ("raw_carriers", "C2", 2, 1),
            ("raw_shipments", "A", 2, 1),
            ("raw_shipments", "C", 2, 2),
        ],
    ),
    "foreign_key_orphans": (
        audits.foreign_key_orphans,
        "true",
        "table_name string, key_value string, orphan_rows long",
        [
            ("raw_pings", "S9", 1),
            ("raw_shipments", "C9", 1),
            ("raw_shipments", "L9", 1),
        ],
    ),
    "conversion_failures": (
        audits.conversion_failures,
        "missing + unreadable > 0",
        "column_name string, converted long, missing long, unreadable long",
        [("fleet_size", 3, 0, 1), ("weight_kg", 8, 1, 1)],
    ),
    "shipment_reconciliation": (
        audits.shipment_reconciliation,
        "landing_date >= DATE '2026-01-01'",
        "landing_date date, superseded long, quarantined long, not_delivered long, no_lane long, in_fact long",
        [(DAY, 2, 1, 1, 1, 2), (TWO_DAYS_ON, 0, 1, 0, 0, 0), (APRIL, 0, 0, 0, 0, 1)],
    ),
    "cold_chain_exposure": (
        fleet.cold_chain_exposure,
        "true",
        "shipment_id string, customer_revenue_eur double, readings long, excursions long, critical_excursions long,"
        " max_temp double, first_excursion_ts timestamp",
        [("A", 150, 3, 2, 1, 11, NOON)],
    ),
    "carrier_safety_profile": (
        fleet.carrier_safety_profile,
        "true",
        "carrier_id string, trucks long, pings long, harsh_per_1000 double, shipments long, otd_pct double",
        [
            ("C1", 2, 4, 250, 3, 1),
            ("C2", 0, 0, None, 1, 0),
            ("C3", 0, 0, None, 0, None),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_report_matches_expected_schema_and_rows(spark, history, name):
    report_fn, condition, schema, rows = CASES[name]
    expected_df = create_df(spark, schema, rows)
    actual_df = report_fn(spark, history).filter(condition).select(expected_df.columns)
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
