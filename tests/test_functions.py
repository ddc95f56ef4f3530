"""Tests for string parsing, UTC time handling, exact monetary arithmetic and distances."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from haulhouse.functions import geo, money, parsing, times
from tests.support import collect_dict, create_df, settings, collect_tuples

TIME_ZONES = ["UTC", "America/Los_Angeles"]


def apply_parser(spark, parser, texts):
    df = create_df(spark, "text string", [(text,) for text in texts])
    return collect_dict(df.withColumn("value", parser(F.col("text"))), "text", "value")


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


@pytest.mark.parametrize(
    ("parser", "readable", "unreadable"),
    [
        (
            parsing.parse_int,
            {" 12 ": 12, "+7": 7, "-2147483648": -(2**31)},
            ["2147483648", "1 2"],
        ),
        (
            parsing.parse_double,
            {" 1.50 ": 1.5, "-3": -3.0},
            ["2d", "1.5f", "NaN", "Infinity", "1e999"],
        ),
        (
            parsing.parse_flag,
            {"TRUE": True, " false ": False, "1": True, "0": False},
            ["2"],
        ),
        (
            parsing.parse_date,
            {" 2026-03-14 ": date(2026, 3, 14)},
            ["2026-02-30", "14-03-2026", "2026-03-14 soon"],
        ),
    ],
)
def test_unparseable_strings_become_null(spark, parser, readable, unreadable):
    expected = readable | dict.fromkeys([*unreadable, None, "", " ", "n/a", "12,5"])
    assert apply_parser(spark, parser, expected) == expected


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_timestamps_parse_as_utc_in_any_session_time_zone(spark, zone):
    expected = {
        "2026-03-08 02:30:00": datetime(2026, 3, 8, 2, 30),
        " 2026-03-14T08:00:00.1234567 ": datetime(2026, 3, 14, 8, 0, 0, 123456),
    } | dict.fromkeys(
        [
            "12:30",
            "31/02/2026 08:00",
            "14-03-2026 08:00:00",
            "2026-02-30 08:00:00",
            "now",
            "",
            None,
        ]
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        assert apply_parser(spark, parsing.parse_timestamp, expected) == expected
        assert apply_parser(spark, parsing.parse_moment, ["2026-03-14"]) == {
            "2026-03-14": datetime(2026, 3, 14)
        }


@pytest.mark.parametrize("zone", TIME_ZONES)
def test_dates_and_time_buckets_use_utc_in_any_session_time_zone(spark, zone):
    df = create_df(
        spark,
        "ts timestamp",
        [(datetime(1969, 12, 31, 23, 59, 59, 500_000),), (datetime(2026, 1, 1, 0, 7),)],
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        result_df = df.select(
            times.date_key(times.utc_date("ts")),
            times.floor_timestamp("ts", 300),
            times.format_iso_seconds("ts"),
        )
        assert collect_tuples(result_df) == [
            (19691231, datetime(1969, 12, 31, 23, 55), "1969-12-31T23:59:59"),
            (20260101, datetime(2026, 1, 1, 0, 5), "2026-01-01T00:07:00"),
        ]


def test_month_end():
    assert times.month_end(date(2028, 2, 1)) == date(2028, 2, 29)
    assert times.month_end(date(2026, 12, 31)) == date(2026, 12, 31)


def test_rounding_matches_decimal_arithmetic(spark):
    rng = random.Random(1)
    pairs = [
        (Decimal(rng.randint(-(10**6), 10**6)) / 100, Decimal(rng.randint(0, 8)) / 40)
        for _ in range(2_000)
    ]
    high_precision_pairs = [
        ("1000.05", "0.099999999"),
        ("100.004999999", "0"),
        ("-0.005", "-0.00000000000000000001"),
    ]
    pairs += [(Decimal(amount), Decimal(rate)) for amount, rate in high_precision_pairs]
    df = create_df(
        spark,
        "n int, amount double, rate double",
        [(n, *map(float, pair)) for n, pair in enumerate(pairs)],
    )
    exact_total = money.apply_surcharge("amount", "rate")
    rounded_total = money.round_half_away(
        F.col("amount") * (1 + F.col("rate")), exact_total, 2
    )
    expected = {
        n: float(round_half_up(amount * (1 + rate), 2))
        for n, (amount, rate) in enumerate(pairs)
    }
    assert collect_dict(df.withColumn("total", rounded_total), "n", "total") == expected


def test_exact_sum_is_independent_of_partitioning(spark):
    rng = random.Random(2)
    amounts = [
        Decimal(rng.randint(-(10**9), 10**9)).scaleb(-rng.choice([2, 3, 8]))
        for _ in range(5_000)
    ]
    df = create_df(spark, "amount double", [(float(amount),) for amount in amounts])
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(money.exact_sum("amount")).first()[
            0
        ] == sum(amounts)


def test_full_precision_sum_preserves_sub_cent_digits(spark):
    rng = random.Random(3)
    groups = {
        "just under a half": [Decimal("100.004999999")],
        "a half together": [Decimal("0.004999991"), *[Decimal("0.000000003")] * 3],
        "whole cents": [Decimal("0.1"), Decimal("0.2"), Decimal("-999999999999.99")],
        "many": [
            Decimal(rng.randint(-(10**14), 10**14)).scaleb(-rng.randint(6, 18))
            for _ in range(2_000)
        ],
    }
    amounts = [
        (name, float(amount)) for name, group in groups.items() for amount in group
    ]
    df = create_df(
        spark, "name string, amount double", [*amounts, ("none", None)]
    ).repartition(5)
    sums = collect_dict(
        df.groupBy("name").agg(money.full_precision_sum("amount").alias("total")),
        "name",
        "total",
    )
    assert sums == {"none": None} | {name: sum(group) for name, group in groups.items()}


def test_exact_sum_is_zero_for_offsetting_values_and_null_for_all_nulls(spark):
    df = create_df(
        spark,
        "name string, amount double",
        [("a", 0.1), ("a", 0.2), ("a", -0.3), ("a", None), ("b", None)],
    )
    sums_df = df.groupBy("name").agg(money.exact_sum("amount").alias("total"))
    assert collect_dict(sums_df, "name", "total") == {"a": 0, "b": None}


def test_rounded_ratio_rounds_once_and_away_from_zero(spark):
    cases = {
        ("1", "2000"): Decimal("0.001"),
        ("-1", "2000"): Decimal("-0.001"),
        ("499999999.99", "1000000000000"): Decimal("0.000"),
        ("1", "0"): None,
        ("10000000000000", "0.00000001"): None,
    }
    df = create_df(
        spark,
        "a decimal(32,8), b decimal(32,8)",
        [tuple(map(Decimal, pair)) for pair in cases],
    )
    assert [
        row[0] for row in df.select(money.rounded_ratio(df.a, df.b, 3)).collect()
    ] == list(cases.values())


def test_relative_change(spark):
    df = create_df(
        spark,
        "now int, prior int",
        [(120, 100), (None, 100), (120, None), (120, 0), (-50, -100)],
    )
    changes = [
        row[0] for row in df.select(money.relative_change("now", "prior")).collect()
    ]
    assert changes == [0.2, -1.0, None, None, -0.5]


def test_great_circle_distance_up_to_the_antipode(spark):
    def make_point(lat, lon):
        return F.struct(F.lit(lat).alias("lat"), F.lit(lon).alias("lon"))

    points = [make_point(52.0, 5.0), make_point(53.0, 5.0), make_point(-52.0, -175.0)]
    distances = (
        spark.range(1)
        .select(*[geo.great_circle_km(points[0], point) for point in points])
        .first()
    )
    assert list(distances) == pytest.approx([0, 111.195, 20_015.087], abs=0.001)
