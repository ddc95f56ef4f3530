"""Forecast daily shipments per origin city, for capacity planning and for setting volume bands.

Most cities have too little volume to estimate their own weekly seasonality, so the forecast is
top-down. Network volume is forecast from its recent level, weekday profile and last year's
seasonality, then allocated to cities by their recent share of shipments.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.functions.money import zero_if_null
from haulhouse.functions.times import utc_date, within_days
from haulhouse.layers.gold import CALENDAR_START
from haulhouse.models.scoring import ModelResult
from haulhouse.semantic.star import Star
from haulhouse.session import checkpointed

HORIZON_DAYS = 28
LEVEL_WINDOW_DAYS = 28
YEAR_DAYS = 52 * 7
SHARE_HALF_LIFE_DAYS = 120

# Smoothing prior, in shipments: shrinks last year's seasonal factor toward 1 when data is sparse.
PRIOR_SHIPMENTS = 2_000


def volume_forecast(
    spark: SparkSession, location: str, learn_through: date = date(2026, 6, 2)
) -> DataFrame:
    """Return forecast and actual shipments for the four weeks after ``learn_through``."""
    star = open_dataset(spark, location).star
    return forecast_volume(star, CALENDAR_START, learn_through).reported(
        "volume forecast"
    )


def forecast_volume(star: Star, learn_from: date, learn_through: date) -> ModelResult:
    """Forecast every city with shipments in the training period. The baseline repeats each city's last week."""
    in_date_range = within_days(
        "pickup_ts", learn_from, learn_through + timedelta(days=HORIZON_DAYS)
    )
    facts_df = star.facts_with("origin_city").filter(
        F.isnotnull("origin_city") & in_date_range
    )
    days_ahead_expr = F.datediff(utc_date("pickup_ts"), F.lit(learn_through)).alias(
        "ahead"
    )
    daily_df = checkpointed(
        facts_df.groupBy("origin_city", days_ahead_expr).agg(
            F.count("*").alias("shipments")
        )
    )
    days_ahead = F.col("ahead")
    history_df = daily_df.filter("ahead <= 0")

    decayed_volume = F.sum(
        F.col("shipments") * F.pow(F.lit(2), days_ahead / SHARE_HALF_LIFE_DAYS)
    )
    weekly_profile = _estimate_weekly_profile(
        history_df, (learn_through - learn_from).days + 1, decayed_volume
    )
    last_week = F.array(
        *[_sum_shipments_where(days_ahead == -(-offset % 7)) for offset in range(7)]
    )
    cities_df = history_df.groupBy("origin_city").agg(
        decayed_volume.alias("weight"), last_week.alias("last_week")
    )
    forecast_df = (
        cities_df.withColumn(
            "ahead", F.explode(F.sequence(F.lit(1), F.lit(HORIZON_DAYS)))
        )
        .join(daily_df, ["origin_city", "ahead"], "left")
        .select(
            "origin_city",
            F.date_add(F.lit(learn_through), days_ahead).alias("date"),
            (F.col("weight") * F.lit(weekly_profile)[days_ahead % 7]).alias(
                "forecast_shipments"
            ),
            zero_if_null("shipments").alias("actual_shipments"),
            F.col("last_week")[days_ahead % 7].alias("baseline"),
        )
    )
    metrics_df = forecast_df.selectExpr(
        "avg(pow(forecast_shipments - actual_shipments, 2)) AS mean_squared_error",
        "avg(pow(baseline - actual_shipments, 2)) AS baseline_error",
    )
    return ModelResult(forecast_df.drop("baseline"), metrics_df.first().asDict())


def _sum_shipments_where(condition: Column) -> Column:
    return zero_if_null(F.sum(F.when(condition, F.col("shipments"))))


def _estimate_weekly_profile(
    history_df: DataFrame, training_days: int, weight: Column
) -> list[float]:
    """Return the expected shipments per unit of city weight, indexed by days ahead modulo 7."""
    days_ahead = F.col("ahead")
    (
        total_weight,
        recent_volume,
        last_year_before_cutoff,
        last_year_after_cutoff,
        *weekday_totals,
    ) = history_df.agg(
        weight,
        _sum_shipments_where(days_ahead > -LEVEL_WINDOW_DAYS),
        _sum_shipments_where(
            (days_ahead + YEAR_DAYS).between(1 - LEVEL_WINDOW_DAYS, 0)
        ),
        _sum_shipments_where((days_ahead + YEAR_DAYS).between(1, LEVEL_WINDOW_DAYS)),
        *[
            _sum_shipments_where(F.pmod(days_ahead, F.lit(7)) == offset)
            for offset in range(7)
        ],
    ).first()
    if not total_weight:
        return [0.0] * 7
    has_last_year_data = (
        training_days >= YEAR_DAYS + LEVEL_WINDOW_DAYS and last_year_before_cutoff > 0
    )
    seasonal_factor = (
        (last_year_after_cutoff + PRIOR_SHIPMENTS)
        / (last_year_before_cutoff + PRIOR_SHIPMENTS)
        if has_last_year_data
        else 1
    )
    weekly_volume = (
        7 * recent_volume / min(LEVEL_WINDOW_DAYS, training_days) * seasonal_factor
    )
    return [
        weekly_volume * shipments / sum(weekday_totals) / total_weight
        for shipments in weekday_totals
    ]
