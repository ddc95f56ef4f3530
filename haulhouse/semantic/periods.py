"""Time calculations: the date windows over which each period's measures are aggregated."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from enum import StrEnum
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.functions.times import (
    month_end,
    utc_date,
    utc_month,
    within_days,
    year_month,
)
from haulhouse.semantic.measures import (
    select_base_measures,
    get_base_measure_columns,
    aggregate_base_measures,
)
from haulhouse.semantic.star import Star


class TimeCalc(StrEnum):
    """Time calculations: current period, month to date, year to date, prior year and year-over-year change."""

    CURRENT = "CURRENT"
    MTD = "MTD"
    YTD = "YTD"
    PY = "PY"
    YOY = "YOY"


# The period at whose start each to-date calculation resets.
_RESET_PERIODS = {TimeCalc.MTD: "month", TimeCalc.YTD: "year"}

# Calendar columns at month grain or coarser.
_MONTHLY_COLUMNS = {
    "year",
    "quarter",
    "month_num",
    "month",
    "year_month",
    "grain",
    "period_start",
}


def get_period_columns(star: Star) -> list[str]:
    """Return the calendar columns that a report can group by."""
    return [*star.calendar.columns, "year_month"]


def expand_calendar_grains(calendar: DataFrame) -> DataFrame:
    """Return one row per date and ``grain`` (month, quarter, year), with the corresponding ``period_start``."""
    grain = F.explode(F.array(*map(F.lit, ("month", "quarter", "year"))))
    return calendar.withColumn("grain", grain).withColumn(
        "period_start", F.expr("trunc(date, grain)")
    )


def select_dated_base_measures(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str],
    calcs: Sequence[TimeCalc],
    date_filter: Column | None = None,
) -> DataFrame:
    """Select base measures for facts that may fall in a time window, with their day or month as ``_unit``.

    ``_unit`` is omitted when the query does not use the calendar. Only then do facts outside the calendar
    count toward the totals.
    """
    period_cols, dimension_cols = _split_grouping_columns(star, by)
    if not period_cols and date_filter is None and list(calcs) == [TimeCalc.CURRENT]:
        return select_base_measures(star, measures, by)
    if date_filter is not None:
        star = replace(
            star,
            facts=star.facts.filter(
                _build_pickup_range_filter(_filter_calendar(star, date_filter), calcs)
            ),
        )
    unit = (
        utc_month("pickup_ts")
        if _is_monthly(period_cols, date_filter)
        else utc_date("pickup_ts")
    )
    return select_base_measures(star, measures, dimension_cols, _unit=unit)


def aggregate_time_windows(
    star: Star,
    measures_df: DataFrame,
    by: Sequence[str],
    calcs: Sequence[TimeCalc],
    date_filter: Column | None = None,
) -> DataFrame:
    """Sum the output of :func:`select_dated_base_measures` per group and ``time_calc``, omitting empty windows.

    A period is the set of calendar dates that match ``date_filter`` and share the same values for the
    calendar columns in ``by``. The input is scanned once, regardless of the number of ``calcs``.
    """
    if "_unit" not in measures_df.columns:
        return aggregate_base_measures(
            measures_df.withColumn("time_calc", F.lit(calcs[0].value)),
            [*by, "time_calc"],
        )

    period_cols, dimension_cols = _split_grouping_columns(star, by)
    filtered_calendar = _filter_calendar(star, date_filter)
    is_monthly = _is_monthly(period_cols, date_filter)
    calendar_units = star.calendar.select(
        _truncate_to_grain("date", is_monthly).alias("_unit")
    )

    if "date" in period_cols and len(calcs) == 1 and calcs[0] in _RESET_PERIODS:
        daily_totals = aggregate_base_measures(
            measures_df.join(F.broadcast(calendar_units), "_unit", "left_semi"),
            [*dimension_cols, "_unit"],
        )
        running_totals = _compute_running_totals(
            daily_totals, dimension_cols, _RESET_PERIODS[calcs[0]]
        ).withColumn("time_calc", F.lit(calcs[0].value))
        return running_totals.join(
            F.broadcast(filtered_calendar.select(*period_cols)), "date"
        )

    if set(calcs) & set(_RESET_PERIODS):
        # Each day or month belongs to many to-date windows, so pre-aggregate before the join fans out.
        measures_df = aggregate_base_measures(measures_df, [*dimension_cols, "_unit"])
    bridge = _build_period_bridge(filtered_calendar, period_cols, calcs, is_monthly)
    if list(calcs) != [TimeCalc.CURRENT]:
        bridge = bridge.join(F.broadcast(calendar_units), "_unit", "left_semi")
    if is_monthly and "year_month" in period_cols and TimeCalc.YTD in calcs:
        return _aggregate_monthly_windows(
            measures_df.join(F.broadcast(calendar_units.distinct()), "_unit"),
            bridge,
            by,
            dimension_cols,
        )
    return aggregate_base_measures(
        measures_df.join(F.broadcast(bridge), "_unit"), [*by, "time_calc"]
    )


def _split_grouping_columns(
    star: Star, by: Sequence[str]
) -> tuple[list[str], list[str]]:
    period_cols = [name for name in by if name in get_period_columns(star)]
    return period_cols, [name for name in by if name not in period_cols]


def _is_monthly(period_cols: Sequence[str], date_filter: Column | None) -> bool:
    return date_filter is None and set(period_cols) <= _MONTHLY_COLUMNS


def _filter_calendar(star: Star, date_filter: Column | None) -> DataFrame:
    calendar = star.calendar.withColumn("year_month", year_month("date"))
    return calendar if date_filter is None else calendar.filter(date_filter)


def _build_pickup_range_filter(
    filtered_calendar: DataFrame, calcs: Sequence[TimeCalc]
) -> Column:
    """Build a ``pickup_ts`` predicate covering every window of the selected dates, so scans can skip other data."""
    min_date, max_date = filtered_calendar.agg(F.min("date"), F.max("date")).first()
    if min_date is None:
        return F.lit(False)
    date_ranges = {
        TimeCalc.CURRENT: (min_date, max_date),
        TimeCalc.MTD: (date(min_date.year, min_date.month, 1), max_date),
        TimeCalc.YTD: (date(min_date.year, 1, 1), max_date),
        TimeCalc.PY: (
            date(min_date.year - 1, min_date.month, 1),
            month_end(date(max_date.year - 1, max_date.month, 1)),
        ),
    }
    return reduce(or_, [within_days("pickup_ts", *date_ranges[calc]) for calc in calcs])


def _truncate_to_grain(date_col: Column | str, is_monthly: bool) -> Column:
    return F.trunc(date_col, "month") if is_monthly else F.to_date(date_col)


def _build_period_bridge(
    filtered_calendar: DataFrame,
    period_cols: Sequence[str],
    calcs: Sequence[TimeCalc],
    is_monthly: bool,
) -> DataFrame:
    """Build a bridge table with one row per period, ``time_calc`` and day or month (``_unit``) in its window.

    The table's size is bounded by the calendar. ``_last`` is the last unit of the period itself.
    """
    period_units = filtered_calendar.groupBy(*period_cols).agg(
        F.collect_set(_truncate_to_grain("date", is_monthly)).alias("units")
    )
    last_unit = F.array_max("units")
    step = F.expr("INTERVAL 1 MONTH" if is_monthly else "INTERVAL 1 DAY")

    def build_window_struct(calc: TimeCalc) -> Column:
        if calc in _RESET_PERIODS:
            units = F.sequence(
                F.trunc(last_unit, _RESET_PERIODS[calc]), last_unit, step
            )
        elif calc == TimeCalc.PY:
            units = F.array_distinct(
                F.flatten(F.transform("units", _shift_to_prior_year))
            )
        else:
            units = F.col("units")
        return F.struct(F.lit(calc.value).alias("time_calc"), units.alias("window"))

    windows = period_units.select(
        *period_cols,
        last_unit.alias("_last"),
        F.inline(F.array(*map(build_window_struct, calcs))),
    )
    return windows.select(
        *period_cols, "_last", "time_calc", F.explode("window").alias("_unit")
    )


def _shift_to_prior_year(unit: Column) -> Column:
    """Return the prior-year dates for one of a period's ``units``, including any leap day for a full February."""
    prior_year_unit = F.add_months(unit, -12)
    is_full_month_end = (unit == F.last_day(unit)) & F.array_contains(
        "units", F.trunc(unit, "month")
    )
    return F.sequence(
        prior_year_unit,
        F.when(is_full_month_end, F.last_day(prior_year_unit)).otherwise(
            prior_year_unit
        ),
    )


def _aggregate_monthly_windows(
    monthly_totals: DataFrame,
    bridge: DataFrame,
    by: Sequence[str],
    dimension_cols: Sequence[str],
) -> DataFrame:
    """Compute window totals for single-month periods, given one row per ``dimension_cols`` group and month.

    YTD is the running total at a group's latest month in the window, and every other window is a
    single month, so the bridge join's output needs no further shuffle or aggregation.
    Each window partition holds at most twelve rows.
    """
    window_spec = Window.partitionBy(*dimension_cols, F.year("_unit")).orderBy("_unit")
    measure_cols = get_base_measure_columns(monthly_totals)
    is_ytd = F.col("time_calc") == TimeCalc.YTD.value
    ytd_sums = {f"{name}_ytd": F.sum(name).over(window_spec) for name in measure_cols}
    running_totals = monthly_totals.withColumns(
        {**ytd_sums, "_next": F.lead("_unit").over(window_spec)}
    )
    is_latest_month = F.isnull("_next") | (F.col("_next") > F.col("_last"))
    totals = [
        F.when(is_ytd, F.col(f"{name}_ytd")).otherwise(F.col(name)).alias(name)
        for name in measure_cols
    ]
    return (
        running_totals.join(F.broadcast(bridge), "_unit")
        .filter(~is_ytd | is_latest_month)
        .select(*by, "time_calc", *totals)
    )


def _compute_running_totals(
    daily_totals: DataFrame, by: Sequence[str], reset_period: str
) -> DataFrame:
    """Compute running totals per ``date``, forward-filling days without facts to the end of the month or year.

    For daily rows this takes one addition per result, whereas a bridge join would fan each day out to
    up to 366 windows. Each window partition holds at most 366 rows.
    """
    period_start = F.trunc("_unit", reset_period)
    window_spec = Window.partitionBy(*by, period_start).orderBy("_unit")
    next_change_date = F.coalesce(
        F.lead("_unit").over(window_spec),
        F.add_months(period_start, 12 if reset_period == "year" else 1),
    )
    running_sums = {
        name: F.sum(name).over(window_spec)
        for name in get_base_measure_columns(daily_totals)
    }
    running_totals = daily_totals.withColumns(
        {**running_sums, "_until": F.date_sub(next_change_date, 1)}
    )
    return running_totals.select(
        *by, F.explode(F.sequence("_unit", "_until")).alias("date"), *running_sums
    )
