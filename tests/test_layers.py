"""Tests for the silver layer, quality checks, gold layer and finance marts against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from haulhouse.dataset import Dataset
from haulhouse.layers import gold, marts, quality, silver
from tests.samples import DAY, bronze, carrier, lane, make_shipment, write_extracts
from tests.support import collect_dict, records, collect_tuples

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture
def carriers(spark):
    return bronze(spark, "raw_carriers", [carrier("C1"), carrier("C1"), carrier(None)])


@pytest.fixture
def dataset(spark, tmp_path):
    def build_dataset(shipments, lanes=(lane(),)):
        extracts = write_extracts(
            tmp_path, raw_shipments=shipments, raw_carriers=[carrier()], raw_lanes=lanes
        )
        return Dataset(spark, extracts)

    return build_dataset


def test_invalid_rows_get_quarantine_reason(spark, carriers):
    rows = [
        make_shipment("healthy"),
        make_shipment("no weight", weight_kg=None),
        make_shipment("no carrier", carrier_id=None),
        make_shipment("weightless", weight_kg="0"),
        make_shipment("both faults", weight_kg="-1", carrier_id="X"),
        make_shipment("miscased", carrier_id="c1"),
        make_shipment("stranger without weight", weight_kg="n/a", carrier_id="X"),
    ]
    assert collect_dict(
        silver.build_full_batch(bronze(spark, "raw_shipments", rows), carriers),
        "shipment_id",
        silver.QUARANTINE_REASON_COL,
    ) == {
        **dict.fromkeys(["healthy", "no weight", "no carrier"]),
        **dict.fromkeys(["weightless", "both faults"], "invalid_weight"),
        **dict.fromkeys(["miscased", "stranger without weight"], "unknown_carrier"),
    }


def test_deduplication_keeps_latest_version_even_if_invalid(spark, carriers):
    rows = [
        make_shipment("spoiled"),
        make_shipment("spoiled", weight_kg="0", landing_date=NEXT_DAY),
        make_shipment("rivals", weight_kg="9"),
        make_shipment("rivals", weight_kg="10"),
    ]
    batch_df = silver.build_full_batch(bronze(spark, "raw_shipments", rows), carriers)
    assert collect_tuples(
        silver.filter_valid_rows(batch_df), "shipment_id", "weight_kg"
    ) == [("rivals", 10)]
    assert collect_tuples(silver.filter_quarantined_rows(batch_df), "shipment_id") == [
        ("spoiled",)
    ]


def test_daily_batch_filters_by_pickup_date_not_landing_date(spark, carriers):
    rows = [
        make_shipment("late", landing_date=NEXT_DAY),
        make_shipment("last moment", pickup_ts=f" {DAY}T23:59:59.999999"),
        make_shipment("early", NEXT_DAY, landing_date=DAY),
        make_shipment("unreadable", pickup_ts=f"{DAY} at dawn"),
    ]
    batch_df = silver.build_daily_batch(
        bronze(spark, "raw_shipments", rows), carriers, DAY
    )
    assert collect_tuples(batch_df, "shipment_id") == [("last moment",), ("late",)]


def test_each_quality_check_counts_its_own_violations(spark, carriers):
    rows = [
        *[
            make_shipment(shipment_id)
            for shipment_id in ("thrice", "thrice", "thrice", None, None)
        ],
        make_shipment("free", linehaul_cost_eur="0"),
        make_shipment(
            "unknown figures", weight_kg=None, linehaul_cost_eur=None, delivery_ts=None
        ),
        make_shipment("instant", delivery_ts=f"{DAY} 08:00:00"),
        make_shipment("no carrier", carrier_id=None),
        make_shipment("stranger", carrier_id="X"),
    ]
    batch_df = silver.convert_shipments(
        bronze(spark, "raw_shipments", rows)
    ).withColumn(silver.QUARANTINE_REASON_COL, F.lit(None))
    assert collect_dict(
        quality.run_quality_checks(batch_df, carriers, quality.DAILY_VOLUME),
        "check_name",
        "observed",
    ) == {
        "daily_volume_in_band": 10,
        "no_null_keys": 3,
        "shipment_id_unique": 2,
        "no_nonpositive_measures": 1,
        "delivery_after_pickup": 1,
        "carrier_fk_integrity": 2,
        "quarantine_rate_below_1pct": 0,
    }


@pytest.mark.parametrize(
    ("good", "bad", "failing"),
    [
        (0, 0, ["daily_volume_in_band"]),
        (499, 0, ["daily_volume_in_band"]),
        (500, 5, []),
        (500, 6, ["quarantine_rate_below_1pct"]),
        (10_000, 0, []),
        (10_001, 0, ["daily_volume_in_band"]),
    ],
)
def test_volume_and_quarantine_thresholds_are_inclusive(
    spark, carriers, good, bad, failing
):
    rows = [
        make_shipment(f"S{n}", weight_kg="1" if n < good else "0")
        for n in range(good + bad)
    ]
    batch_df = silver.build_full_batch(bronze(spark, "raw_shipments", rows), carriers)
    checks = records(
        quality.run_quality_checks(batch_df, carriers, quality.DAILY_VOLUME)
    )
    assert [check["check_name"] for check in checks if not check["passed"]] == failing
    assert [check["gate_passed"] for check in checks] == [not failing] * 7


def test_fact_table_contains_delivered_shipments_on_known_lanes_with_costs(dataset):
    rows = [
        make_shipment("plain"),
        make_shipment("half a cent", linehaul_cost_eur="1.005", fuel_surcharge_pct="0"),
        make_shipment("no surcharge", fuel_surcharge_pct=None),
        make_shipment("no distance", lane_id="L0"),
        make_shipment("cancelled", status="Cancelled"),
        make_shipment("off the map", lane_id="L9"),
    ]
    lanes = [
        lane(),
        lane(distance_km="999", landing_date=date(2025, 1, 1)),
        lane("L0", distance_km="0"),
    ]
    facts_df = dataset(rows, lanes).star.facts
    assert collect_tuples(
        facts_df, "shipment_id", "total_cost_eur", "margin_eur", "cost_per_km_eur"
    ) == [
        ("half a cent", 1.01, 148.99, 0.005),
        ("no distance", 110.0, 40.0, None),
        ("no surcharge", None, None, None),
        ("plain", 110.0, 40.0, 0.55),
    ]


def test_calendar(spark):
    days = {day[0]: day[1:] for day in collect_tuples(gold.calendar(spark))}
    assert len(days) == 911
    assert days[date(2026, 12, 6)] == (20261206, 2026, 12, "Dec", "Q4", 49, "Sun", True)
    assert days[date(2027, 1, 1)] == (20270101, 2027, 1, "Jan", "Q1", 53, "Fri", False)
    with pytest.raises(ValueError, match="whole months"):
        gold.calendar(spark, date(2025, 1, 2))


def test_scorecard_returns_null_for_zero_denominator_and_ignores_null_flags(dataset):
    flags = ["True", "True", "False", None]
    rows = [
        make_shipment(f"S{n}", on_time_flag=flag, customer_revenue_eur="0")
        for n, flag in enumerate(flags)
    ]
    assert collect_tuples(
        dataset(rows).scorecard,
        "year_month",
        "shipments",
        "margin_eur",
        "margin_pct",
        "otd_pct",
    ) == [("2026-03", 4, Decimal("-440.00"), None, Decimal("0.667"))]


def test_scorecard_revenue_is_rounded_once(dataset):
    rows = [
        make_shipment("A", customer_revenue_eur="100.004999999"),
        make_shipment("B", customer_revenue_eur="150"),
    ]
    assert collect_tuples(
        dataset(rows).scorecard, "total_revenue_eur", "margin_pct"
    ) == [(Decimal("250.00"), Decimal("0.120"))]


@pytest.mark.parametrize(("lanes", "flagged"), [(9, []), (11, [("L0",)])])
def test_only_bottom_decile_of_lanes_is_flagged_for_repricing(dataset, lanes, flagged):
    rows = [
        make_shipment(f"S{n}", lane_id=f"L{n}", customer_revenue_eur=str(120 + n))
        for n in range(lanes)
    ]
    star = dataset(rows, [lane(f"L{n}") for n in range(lanes)]).star
    assert (
        collect_tuples(
            marts.rank_lanes(star.facts, star.lanes).filter("reprice_flag = 1"),
            "lane_id",
        )
        == flagged
    )
