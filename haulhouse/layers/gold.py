"""Silver-to-gold transformations: the fact table and three dimensions of the star schema."""

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.functions.money import (
    to_decimal_amount,
    ratio,
    round_half_away,
    apply_surcharge,
)
from haulhouse.functions.times import date_key, month_end, utc_date
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.versions import get_latest_records

# The reporting calendar: from the first month of operations to a year past the planning horizon.
CALENDAR_START = date(2025, 1, 1)
CALENDAR_END = date(2027, 6, 30)

# Reports broadcast the date dimension, so its size is capped.
MAX_CALENDAR_YEARS = 100


def get_latest_dimension_rows(versions: DataFrame, key: str) -> DataFrame:
    """Deduplicate a dimension to the latest row per key by landing date, so that joins do not fan out fact rows."""
    return get_latest_records(
        versions.filter(F.isnotnull(key)), [key], "landing_date"
    ).drop("landing_date")


def is_delivered() -> Column:
    """Return whether a shipment was delivered and therefore counts toward revenue and cost."""
    return F.col("status") == "Delivered"


def build_shipment_costs(shipments: DataFrame, lanes: DataFrame) -> DataFrame:
    """Compute cost, margin and cost per kilometre for delivered shipments on known lanes.

    The resulting fact rows include all shipment and lane columns; the stored fact table keeps
    only a subset. A null operand produces a null amount without dropping the row.
    """
    joined = skew_aware_join(
        shipments.filter(is_delivered()), lanes, "lane_id", "inner"
    )
    return joined.withColumns(_date_and_cost_columns()).withColumns(
        _cost_derived_columns()
    )


@cache
def _date_and_cost_columns() -> dict[str, Column]:
    linehaul = F.col("linehaul_cost_eur")
    surcharge = F.col("fuel_surcharge_pct")
    return {
        "date_key": date_key(utc_date("pickup_ts")),
        "total_cost_eur": round_half_away(
            linehaul * (1 + surcharge), apply_surcharge(linehaul, surcharge), 2
        ),
    }


@cache
def _cost_derived_columns() -> dict[str, Column]:
    revenue = F.col("customer_revenue_eur")
    cost = F.col("total_cost_eur")
    distance = F.col("distance_km")
    return {
        "margin_eur": round_half_away(
            revenue - cost, to_decimal_amount(revenue) - to_decimal_amount(cost), 2
        ),
        "cost_per_km_eur": round_half_away(
            ratio(cost, distance), F.try_divide(to_decimal_amount(cost), distance), 3
        ),
    }


def calendar(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension. It must span whole months so that reports can aggregate by month instead of by day."""
    if (
        start.day != 1
        or end != month_end(end)
        or not start < end
        or end.year - start.year >= MAX_CALENDAR_YEARS
    ):
        raise ValueError(
            f"a calendar spans whole months and less than {MAX_CALENDAR_YEARS} years"
        )
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return offsets.selectExpr(f"DATE '{start}' + int(id) AS date").withColumns(
        _date_attributes()
    )


@cache
def _date_attributes() -> dict[str, Column]:
    day = F.col("date")
    return {
        "date_key": date_key(day),
        "year": F.year(day),
        "month_num": F.month(day),
        "month": F.monthname(day),
        "quarter": F.date_format(day, "QQQ"),
        "week_of_year": F.weekofyear(day),
        "day_name": F.dayname(day),
        "is_weekend": F.weekday(day) >= 5,
    }
