"""Trend reports: monthly, period-to-date and year-over-year measures."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.functions.money import relative_change
from haulhouse.semantic.measures import MEASURES
from haulhouse.semantic.periods import TimeCalc, expand_calendar_grains
from haulhouse.semantic.query import (
    HEADLINE_MEASURES,
    Filters,
    evaluate_with_prior_year,
    evaluate,
    evaluate_windows,
)

KPIS = ("total_revenue", "margin_pct", "otd_pct", "cost_per_km")


def monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return the headline measures per calendar month, with a chronological ``sort_order``.

    The unpartitioned window processes only one row per month.
    """
    month_cols = ["year", "month_num", "month"]
    trend = evaluate(
        open_dataset(spark, location).star, HEADLINE_MEASURES, by=month_cols
    )
    sort_order = (
        F.row_number().over(Window.orderBy("year", "month_num")).alias("sort_order")
    )
    return trend.select(*month_cols, sort_order, *HEADLINE_MEASURES)


def daily_volume(spark: SparkSession, location: str) -> DataFrame:
    """Return shipment count and revenue for every calendar date. Dates without shipments have a count of 0."""
    star = open_dataset(spark, location).star
    per_day = evaluate(star, ["shipments", "total_revenue"], by=["date"])
    return star.calendar.join(per_day, "date", "left").fillna({"shipments": 0})


def measures_mtd(spark: SparkSession, location: str) -> DataFrame:
    """Return month-to-date measures per origin city and day, carried forward to the end of the month."""
    return evaluate(
        open_dataset(spark, location).star,
        HEADLINE_MEASURES,
        ["origin_city", "date"],
        time_calc=TimeCalc.MTD,
    )


def measures_ytd(spark: SparkSession, location: str) -> DataFrame:
    """Return year-to-date measures per carrier and month, carried forward through December."""
    return evaluate(
        open_dataset(spark, location).star,
        HEADLINE_MEASURES,
        ["carrier_id", "year_month"],
        time_calc=TimeCalc.YTD,
    )


def measures_prior_year(spark: SparkSession, location: str) -> DataFrame:
    """Return daily measures per service, with the values for the same date in the prior year."""
    measures = ["shipments", "total_revenue", "margin_pct"]
    return evaluate_with_prior_year(
        open_dataset(spark, location).star, measures, ["service_type", "date"]
    ).drop("has_prior")


def lane_yoy(spark: SparkSession, location: str) -> DataFrame:
    """Return the year-over-year change per lane and quarter, including lanes with shipments only in the prior year."""
    measures = ["shipments", "total_revenue", "margin", "otd_pct"]
    star = open_dataset(spark, location).star
    changes = evaluate(
        star, measures, ["lane_id", "year", "quarter"], time_calc=TimeCalc.YOY
    )
    return changes.withColumnsRenamed({name: f"{name}_yoy" for name in measures})


def time_calc_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate all ``MEASURES`` under every time calculation per month, quarter and year, dropping null values."""
    star = open_dataset(spark, location).star
    period_cols = ["grain", "period_start"]
    window_calcs = [calc for calc in TimeCalc if calc != TimeCalc.YOY]
    wide_measures = evaluate_windows(
        replace(star, calendar=expand_calendar_grains(star.calendar)),
        list(MEASURES),
        period_cols,
        window_calcs,
    )
    return (
        wide_measures.unpivot(
            [*period_cols, "time_calc"], list(MEASURES), "measure", "measure_value"
        )
        .groupBy(*period_cols, "measure")
        .pivot("time_calc", [calc.value for calc in window_calcs])
        .max("measure_value")
        .withColumn(
            TimeCalc.YOY.value,
            relative_change(TimeCalc.CURRENT.value, TimeCalc.PY.value),
        )
        .unpivot(
            [*period_cols, "measure"],
            [calc.value for calc in TimeCalc],
            "time_calc",
            "measure_value",
        )
        .dropna(subset="measure_value")
    )


def nested_measures_over_time(spark: SparkSession, location: str) -> DataFrame:
    """Count underperforming carriers and lanes per month for the current, year-to-date and prior-year windows.

    Carriers and lanes are evaluated independently in each window.
    """
    window_calcs = [TimeCalc.CURRENT, TimeCalc.YTD, TimeCalc.PY]
    star = open_dataset(spark, location).star
    return evaluate_windows(
        star, ["carriers_below_sla", "lanes_below"], ["year_month"], window_calcs
    )


def kpi_band(
    spark: SparkSession,
    location: str,
    first: date = date(2026, 1, 1),
    last: date = date(2026, 6, 30),
) -> DataFrame:
    """Return the four KPIs for a date range, each with its prior-year value and year-over-year change."""
    date_filter = Filters(dates=F.col("date").between(first, last))
    kpi_structs = [
        F.struct(
            F.lit(name).alias("kpi"),
            F.col(name).alias("current_value"),
            F.col(f"py_{name}").alias("prior_value"),
        )
        for name in KPIS
    ]
    kpi_rows = evaluate_with_prior_year(
        open_dataset(spark, location).star, KPIS, filters=date_filter
    ).select(F.inline(F.array(*kpi_structs)))
    return kpi_rows.withColumn("yoy", relative_change("current_value", "prior_value"))
