"""Measures that evaluate a condition per dimension member (carrier or lane) and count the results.

Members without facts are included. They all have the same result, so their count is derived
arithmetically, which avoids a cross join of members and groups.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.money import zero_if_null, ratio
from haulhouse.operators.joins import skew_aware_join
from haulhouse.semantic.measures import exact_margin

# The percentage of shipments that a carrier has agreed to deliver on time.
SLA_PERCENT = 85

# The cardinality of these columns is bounded by the calendar, regardless of data volume.
_TIME_COLUMNS = {*schemas.CALENDAR.names, "year_month", "time_calc"}


def _with_member_count(
    groups_df: DataFrame, members_df: DataFrame, by: Sequence[str], count_column: str
) -> DataFrame:
    """Add each group's member count. Only grouping by the dimension's own columns narrows the count."""
    dimension_columns = [column for column in by if column in members_df.columns]
    counts_df = members_df.groupBy(*dimension_columns).agg(
        F.count("*").alias(count_column)
    )
    if not dimension_columns:
        return groups_df.withColumn(count_column, counts_df.scalar())
    return skew_aware_join(
        groups_df, counts_df, dimension_columns, null_safe=True
    ).fillna({count_column: 0})


def count_carriers(
    per_carrier: DataFrame, carriers: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Count total, idle and below-SLA carriers per group. Idle carriers count as below the SLA.

    ``per_carrier`` holds the base measures of ``otd_pct`` per group and carrier.
    """
    is_active = F.isnotnull("carrier_id")
    meets_sla = is_active & (F.col("_on_time") * 100 >= F.col("_facts") * SLA_PERCENT)
    groups_df = per_carrier.groupBy(*by).agg(
        F.count_if(is_active).alias("active"), F.count_if(meets_sla).alias("punctual")
    )
    return _with_member_count(groups_df, carriers, by, "carriers").select(
        *by,
        "carriers",
        (F.col("carriers") - F.col("active")).alias("idle_carriers"),
        (F.col("carriers") - F.col("punctual")).alias("carriers_below_sla"),
    )


def count_lanes(per_lane: DataFrame, lanes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's lane count, mean lane margin and number of lanes below half that mean.

    ``per_lane`` holds the base measures of ``margin`` per group and lane. Unused lanes have a margin of 0.
    Group totals are joined back to the lanes, as a window function would put each group in a single task.
    """
    margins_df = per_lane.select(
        *by, "lane_id", zero_if_null(exact_margin()).alias("own")
    )
    totals_df = _with_member_count(
        margins_df.groupBy(*by).agg(F.sum("own").alias("total")), lanes, by, "lanes"
    )
    if set(by) <= _TIME_COLUMNS:
        totals_df = F.broadcast(totals_df)
    joined_df = skew_aware_join(margins_df, totals_df, by, "inner", null_safe=True)
    used_below_count = F.count_if(
        F.isnotnull("lane_id") & (F.col("own") * 2 * F.col("lanes") < F.col("total"))
    )
    unused_below_count = F.when(
        F.col("total") > 0, F.col("lanes") - F.count("lane_id")
    ).otherwise(0)
    counts_df = joined_df.groupBy(*by, "lanes", "total").agg(
        (used_below_count + unused_below_count).alias("lanes_below")
    )
    return counts_df.select(
        *by, "lanes", ratio("total", "lanes").alias("avg_lane_margin"), "lanes_below"
    )


@dataclass(frozen=True)
class MemberMeasures:
    """The ``measures`` that ``count`` derives from a ``basis`` measure evaluated per ``dimension`` member."""

    dimension: str
    basis: str
    count: Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]
    measures: tuple[str, ...]


MEMBER_MEASURES = (
    MemberMeasures(
        "carriers",
        "otd_pct",
        count_carriers,
        ("carriers", "idle_carriers", "carriers_below_sla"),
    ),
    MemberMeasures(
        "lanes", "margin", count_lanes, ("lanes", "avg_lane_margin", "lanes_below")
    ),
)
