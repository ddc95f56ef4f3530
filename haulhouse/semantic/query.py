"""Reporting entry point: evaluate measures over the star schema with grouping, filters, a time calculation and a role."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.money import relative_change
from haulhouse.operators.joins import skew_aware_join
from haulhouse.semantic.measures import MEASURES, build_measure_columns
from haulhouse.semantic.members import MEMBER_MEASURES
from haulhouse.semantic.periods import (
    TimeCalc,
    select_dated_base_measures,
    get_period_columns,
    aggregate_time_windows,
)
from haulhouse.semantic.roles import UNRESTRICTED, Role
from haulhouse.semantic.star import DIMENSIONS, Star
from haulhouse.session import materialize_to_parquet

# The measures that most report pages show.
HEADLINE_MEASURES = (
    "shipments",
    "total_revenue",
    "margin",
    "margin_pct",
    "cost_per_km",
    "otd_pct",
)

ALL_MEASURES = (
    *MEASURES,
    *[name for measure_group in MEMBER_MEASURES for name in measure_group.measures],
)


@dataclass(frozen=True)
class Filters:
    """Report filters, one per table in the star schema. A fact must match every filter that is set.

    ``dates`` selects the periods to show. A time calculation can still read outside that range:
    year-to-date for March includes January even if only March is selected.
    """

    dates: Column | None = None
    carriers: Column | None = None
    lanes: Column | None = None
    facts: Column | None = None

    def apply(self, star: Star) -> Star:
        """Apply every filter except ``dates`` to the star schema."""
        for dimension in DIMENSIONS:
            if (condition := getattr(self, dimension)) is not None:
                star = star.where(dimension, condition)
        return (
            star
            if self.facts is None
            else replace(star, facts=star.facts.filter(self.facts))
        )


NO_FILTERS = Filters()


def evaluate(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters = NO_FILTERS,
    time_calc: TimeCalc | str = TimeCalc.CURRENT,
    role: Role = UNRESTRICTED,
) -> DataFrame:
    """Compute ``measures`` for each ``by`` group whose window contains a fact visible to ``role``.

    With ``YOY``, return each measure's relative change, only for groups with prior-year facts.
    Unknown names raise ``ValueError``; names hidden from the role raise ``PermissionError``.
    """
    time_calc = TimeCalc(time_calc)
    if time_calc != TimeCalc.YOY:
        return evaluate_windows(star, measures, by, [time_calc], filters, role).drop(
            "time_calc"
        )
    comparison_df = evaluate_with_prior_year(star, measures, by, filters, role).filter(
        "has_prior"
    )
    return comparison_df.select(
        *by, *[relative_change(name, f"py_{name}").alias(name) for name in measures]
    )


def evaluate_with_prior_year(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str] = (),
    filters: Filters = NO_FILTERS,
    role: Role = UNRESTRICTED,
) -> DataFrame:
    """Return each group's measures, their prior-year values as ``py_<measure>``, and whether it ``has_prior`` facts."""
    windows_df = evaluate_windows(
        star, measures, by, [TimeCalc.CURRENT, TimeCalc.PY], filters, role
    )
    is_prior_year = F.col("time_calc") == TimeCalc.PY.value
    return windows_df.groupBy(*by).agg(
        *[F.max(F.when(~is_prior_year, F.col(name))).alias(name) for name in measures],
        *[
            F.max(F.when(is_prior_year, F.col(name))).alias(f"py_{name}")
            for name in measures
        ],
        F.bool_or(is_prior_year).alias("has_prior"),
    )


def evaluate_windows(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str],
    time_calcs: Sequence[TimeCalc],
    filters: Filters = NO_FILTERS,
    role: Role = UNRESTRICTED,
) -> DataFrame:
    """Like :func:`evaluate`, for several time calculations (except ``YOY``), identified by a ``time_calc`` column."""
    role.refuse_hidden([*measures, *by])
    _validate_query(star, measures, by, time_calcs)
    filtered_star = filters.apply(role.view(star))
    group_columns = [*by, "time_calc"]

    fact_measures = [name for name in measures if name in MEASURES]
    measure_groups = {
        DIMENSIONS[group.dimension][0]: group
        for group in MEMBER_MEASURES
        if set(group.measures) & set(measures)
    }
    required_measures = [
        *fact_measures,
        *[group.basis for group in measure_groups.values()],
    ]
    base_df = select_dated_base_measures(
        filtered_star,
        required_measures,
        list(dict.fromkeys([*by, *measure_groups])),
        time_calcs,
        filters.dates,
    )
    if star.is_derived and bool(fact_measures) + len(measure_groups) > 1:
        # Materialize once, or each aggregation would repeat the shipment deduplication and dimension joins.
        base_df = materialize_to_parquet(base_df)

    result_dfs = []
    if fact_measures:
        result_dfs.append(
            aggregate_time_windows(
                filtered_star, base_df, by, time_calcs, filters.dates
            ).select(*group_columns, *build_measure_columns(fact_measures))
        )
    for dimension_key, measure_group in measure_groups.items():
        per_member_df = aggregate_time_windows(
            filtered_star,
            base_df,
            list(dict.fromkeys([*by, dimension_key])),
            time_calcs,
            filters.dates,
        )
        result_dfs.append(
            measure_group.count(
                per_member_df,
                getattr(filtered_star, measure_group.dimension),
                group_columns,
            )
        )
    joined_df = reduce(
        lambda left, right: skew_aware_join(
            left, right, group_columns, "inner", null_safe=True
        ),
        result_dfs,
    )
    return joined_df.select(*group_columns, *measures)


def _validate_query(
    star: Star,
    measures: Sequence[str],
    by: Sequence[str],
    time_calcs: Sequence[TimeCalc],
) -> None:
    if not measures:
        raise ValueError("name at least one measure")
    if unknown := [name for name in measures if name not in ALL_MEASURES]:
        raise ValueError(
            f"unknown measure {', '.join(unknown)}; choose from {', '.join(ALL_MEASURES)}"
        )
    valid_columns = {
        *schemas.FACT.names,
        *schemas.CARRIER.names,
        *schemas.LANE.names,
        *get_period_columns(star),
    }
    if unknown := [name for name in by if name not in valid_columns]:
        raise ValueError(f"the star has no column {', '.join(unknown)}")
    if TimeCalc.YOY in time_calcs:
        raise ValueError("YOY compares two windows; use evaluate or beside_prior_year")
