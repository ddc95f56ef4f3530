"""Tests for measures, time calculations and roles, using a small star schema with hand-calculated results."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.dataset import Dataset
from haulhouse.layers import gold, marts
from haulhouse.semantic import roles
from haulhouse.semantic.measures import MEASURES
from haulhouse.semantic.periods import TimeCalc
from haulhouse.semantic.query import Filters, evaluate, evaluate_windows
from haulhouse.semantic.star import Star
from haulhouse.session import checkpointed
from tests.samples import carrier, lane, make_shipment, write_extracts
from tests.support import collect_dict, create_df, records, collect_tuples


def build_stored_star(spark, folder, shipments) -> Star:
    """Build the star schema as stored in gold, where the fact table omits most dimension columns."""
    carriers = [carrier("C1"), carrier("C2", home_country="DE"), carrier("idle")]
    lanes = [
        lane("L1"),
        lane("L2", origin_city="Cedar", std_transit_hours="4.2"),
        lane("unused"),
    ]
    star = Dataset(
        spark,
        write_extracts(
            folder, raw_shipments=shipments, raw_carriers=carriers, raw_lanes=lanes
        ),
    ).star
    tables = (star.facts.select(*schemas.STORED_FACT.names), star.carriers, star.lanes)
    return Star(*map(checkpointed, tables), star.calendar)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    shipments = [
        make_shipment("last year", date(2025, 3, 10), customer_revenue_eur="100"),
        make_shipment(
            "january", date(2026, 1, 5), customer_revenue_eur="440", on_time_flag=None
        ),
        make_shipment(
            "on the limit",
            lane_id="L2",
            carrier_id="C2",
            delivery_ts="2026-03-10 18:12:00",
        ),
        make_shipment(
            "a second over",
            lane_id="L2",
            carrier_id="C2",
            delivery_ts="2026-03-10 18:12:01",
        ),
        make_shipment(
            "undated", pickup_ts=None, carrier_id=None, customer_revenue_eur=None
        ),
    ]
    return build_stored_star(spark, tmp_path_factory.mktemp("star"), shipments)


def test_base_measures(star):
    assert records(evaluate(star, list(MEASURES)))[0] == pytest.approx(
        {
            "shipments": 5,
            "total_revenue": 840,
            "total_cost": 550,
            "margin": 290,
            "margin_pct": 290 / 840,
            "total_km": 1_000,
            "cost_per_km": 0.55,
            "margin_per_km": 0.29,
            "otd_pct": 3 / 5,
            "otd_flag_pct": 4 / 5,
            "avg_transit_hours": (1.5 + 1.5 + 10.2 + 10.2 + 1 / 3_600) / 4,
            "revenue_per_tonne": 840 / 2.5,
        }
    )


@pytest.mark.parametrize(
    ("time_calc", "revenue", "margin_pct"),
    [
        ("CURRENT", 300, 80 / 300),
        ("MTD", 300, 80 / 300),
        ("YTD", 740, 410 / 740),
        ("PY", 100, -0.1),
        ("YOY", 2, (80 / 300 + 0.1) / -0.1),
    ],
)
def test_time_calculations_use_dates_outside_date_filter(
    star, time_calc, revenue, margin_pct
):
    march_filter = Filters(dates=F.col("year_month") == "2026-03")
    (values,) = collect_tuples(
        evaluate(
            star,
            ["total_revenue", "margin_pct"],
            filters=march_filter,
            time_calc=time_calc,
        )
    )
    assert values == pytest.approx((revenue, margin_pct))


def test_date_filter_outside_calendar_returns_no_rows(star):
    assert evaluate(
        star,
        ["shipments"],
        ["year"],
        Filters(dates=F.col("year") == 1999),
        TimeCalc.YTD,
    ).isEmpty()


def test_daily_running_totals_match_explicit_windows(star):
    measures = ["shipments", "margin_pct"]
    group_by = ["carrier_id", "date"]
    calcs = [TimeCalc.MTD, TimeCalc.YTD]
    running_totals = [
        row
        for calc in calcs
        for row in collect_tuples(evaluate_windows(star, measures, group_by, [calc]))
    ]
    assert sorted(running_totals) == collect_tuples(
        evaluate_windows(star, measures, group_by, calcs)
    )


def test_monthly_running_totals_match_explicit_windows(spark, tmp_path):
    shipments = [
        make_shipment("before the calendar", date(2025, 1, 5)),
        make_shipment("no revenue", date(2025, 2, 5), customer_revenue_eur=None),
        *[make_shipment("repeated", date(2025, 5, 5))] * 2,
        make_shipment("no carrier", date(2025, 5, 6), carrier_id=None, lane_id="L2"),
        make_shipment(None, date(2025, 12, 31), carrier_id=None),
        make_shipment("next year", date(2026, 2, 5)),
        make_shipment("undated", pickup_ts=None),
    ]
    calendar = gold.calendar(spark, date(2025, 2, 1), date(2026, 6, 30))
    edge_case_star = replace(
        build_stored_star(spark, tmp_path, shipments), calendar=calendar
    )
    measures = ["shipments", "total_revenue", "carriers_below_sla", "lanes_below"]
    group_by = ["carrier_id", "year", "month_num"]
    calcs = [TimeCalc.CURRENT, TimeCalc.MTD, TimeCalc.YTD, TimeCalc.PY]

    running_totals = collect_tuples(
        evaluate_windows(
            edge_case_star, measures, [*group_by, "year_month"], calcs
        ).drop("year_month")
    )
    assert running_totals == collect_tuples(
        evaluate_windows(edge_case_star, measures, group_by, calcs)
    )
    assert {("C1", 2025, 4, "YTD", 1, None), ("C1", 2025, 12, "YTD", 2, 150)} <= {
        row[:6] for row in running_totals
    }
    assert evaluate_windows(
        replace(edge_case_star, facts=edge_case_star.facts.limit(0)),
        measures,
        ["year_month"],
        calcs,
    ).isEmpty()


def test_prior_year_february_includes_leap_day(spark, tmp_path):
    leap_year_star = build_stored_star(
        spark, tmp_path, [make_shipment("leap day", date(2024, 2, 29))]
    )
    leap_year_star = replace(
        leap_year_star,
        calendar=gold.calendar(spark, date(2024, 1, 1), date(2025, 12, 31)),
    )
    for filters in (Filters(), Filters(dates=F.col("year") == 2025)):
        assert collect_tuples(
            evaluate(
                leap_year_star, ["shipments"], ["year_month"], filters, TimeCalc.PY
            )
        ) == [("2025-02", 1)]


def test_dimension_counts_include_members_without_facts_and_respect_filters(star):
    measures = [
        "shipments",
        "carriers",
        "idle_carriers",
        "carriers_below_sla",
        "lanes",
        "lanes_below",
    ]
    assert collect_tuples(evaluate(star, measures)) == [(5, 3, 1, 2, 3, 1)]
    filters = Filters(
        carriers=F.col("home_country") == "NL",
        facts=F.col("customer_revenue_eur") > 100,
    )
    assert collect_tuples(evaluate(star, measures, filters=filters)) == [
        (1, 2, 1, 1, 3, 2)
    ]


@pytest.mark.parametrize(
    ("measures", "by"), [([], []), (["profit"], []), (["shipments"], ["colour"])]
)
def test_rejects_invalid_measures_and_grouping_columns(star, measures, by):
    with pytest.raises(ValueError):
        evaluate(star, measures, by)


def test_regional_manager_sees_only_lanes_in_region(star):
    role = roles.regional_manager(["Cedar", "ash"])
    assert collect_tuples(evaluate(star, ["shipments", "lanes"], role=role)) == [(2, 1)]
    with pytest.raises(PermissionError):
        role.view_scorecard(marts.scorecard(star.facts, star.carriers), star)


def test_user_sees_only_granted_cities_without_duplicates(spark, star):
    # The user principal names (UPNs) are fictitious.
    grants_df = create_df(
        spark,
        "upn string, origin_city string",
        [("Kim", "Ash"), ("kim", "Ash"), (None, "Cedar")],
    )
    for upn, expected in {"KIM": {"Ash": 3}, "stranger": {}}.items():
        totals_df = evaluate(
            star,
            ["shipments"],
            ["origin_city"],
            role=roles.signed_in_user(grants_df, upn),
        )
        assert collect_dict(totals_df, "origin_city", "shipments") == expected


@pytest.mark.parametrize(
    "measure",
    ["margin", "margin_pct", "margin_per_km", "avg_lane_margin", "lanes_below"],
)
def test_carrier_role_is_denied_margin_based_measures(star, measure):
    with pytest.raises(PermissionError, match=measure):
        evaluate(
            star, [measure], time_calc=TimeCalc.YOY, role=roles.carrier_portal("C2")
        )


def test_carrier_role_cannot_access_margin_by_grouping_or_filtering(star):
    role = roles.carrier_portal("C2")
    assert collect_tuples(evaluate(star, ["shipments"], ["carrier_id"], role=role)) == [
        ("C2", 2)
    ]
    with pytest.raises(PermissionError):
        evaluate(star, ["shipments"], ["margin_eur"], role=role)
    with pytest.raises(AnalysisException):
        evaluate(
            star,
            ["shipments"],
            filters=Filters(facts=F.col("margin_eur") > 0),
            role=role,
        )

    scorecard_df = role.view_scorecard(marts.scorecard(star.facts, star.carriers), star)
    assert collect_tuples(scorecard_df, "carrier_id") == [("C2",)]
    assert not [name for name in scorecard_df.columns if "margin" in name]
