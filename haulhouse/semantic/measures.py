"""The twelve fact-level measures.

Each measure is a formula over additive *base measures*. Reports can aggregate and re-aggregate the
base measures over any groups or periods, and apply the formula last, so a ratio is never an average
of ratios.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.functions.money import (
    cents_to_decimal,
    remainder_microcents,
    zero_if_null,
    ratio,
    whole_cents,
)
from haulhouse.functions.times import HOUR
from haulhouse.semantic.star import Star

# A shipment is on time if it exceeds its lane's standard transit time by at most this many hours.
GRACE_HOURS = 6


def is_within_standard() -> Column:
    """Check the transit time against the lane standard. A null transit time is false; a null standard counts as 0.

    Transit times are whole seconds. The limit has a one-microsecond tolerance, so floating-point
    error in values like 10.2 hours cannot mark a shipment that arrived exactly on the limit as late.
    """
    allowed_seconds = (zero_if_null("std_transit_hours") + GRACE_HOURS) * HOUR + 1e-6
    return F.coalesce(_transit_seconds() <= allowed_seconds, F.lit(False))


def _transit_seconds() -> Column:
    return F.rint(F.col("transit_hours") * HOUR)


# Row-level expression for each base measure. All are whole numbers, so their sums are exact in any order.
_BASE_MEASURES: dict[str, Callable[[], Column]] = {
    "_facts": lambda: F.lit(1),
    "_revenue_cents": lambda: whole_cents("customer_revenue_eur"),
    "_revenue_rest": lambda: remainder_microcents("customer_revenue_eur"),
    "_cost_cents": lambda: whole_cents("total_cost_eur"),
    "_km": lambda: F.col("distance_km"),
    "_kg": lambda: F.col("weight_kg"),
    "_on_time": lambda: is_within_standard().cast("int"),
    "_flagged": lambda: zero_if_null(F.col("on_time_flag").cast("int")),
    "_seconds": _transit_seconds,
    "_timed": lambda: F.isnotnull("transit_hours").cast("int"),
}
_REVENUE_BASE_MEASURES = ("_revenue_cents", "_revenue_rest")
_MARGIN_BASE_MEASURES = (*_REVENUE_BASE_MEASURES, "_cost_cents")


def _revenue() -> Column:
    return F.expr("(_revenue_cents + _revenue_rest / 1e6) / 100")


def _cost() -> Column:
    return F.expr("_cost_cents / 100")


def _margin_cents() -> Column:
    """Return revenue minus cost. A null operand counts as 0, but the margin is null if both are null."""
    return F.expr(
        "coalesce(_revenue_cents - _cost_cents, _revenue_cents, 0 - _cost_cents)"
    )


def _margin() -> Column:
    return (_margin_cents() + zero_if_null("_revenue_rest") / 1e6) / 100


def exact_margin() -> Column:
    """Return the ``margin`` measure as a decimal, for comparisons that need exact equality."""
    return cents_to_decimal(_margin_cents(), zero_if_null("_revenue_rest"))


@dataclass(frozen=True)
class Measure:
    """A ``formula`` over the sums of the base measures listed in ``parts``."""

    parts: tuple[str, ...]
    formula: Callable[[], Column]


MEASURES = {
    "shipments": Measure(("_facts",), lambda: F.col("_facts")),
    "total_revenue": Measure(_REVENUE_BASE_MEASURES, _revenue),
    "total_cost": Measure(("_cost_cents",), _cost),
    "margin": Measure(_MARGIN_BASE_MEASURES, _margin),
    "margin_pct": Measure(_MARGIN_BASE_MEASURES, lambda: ratio(_margin(), _revenue())),
    "total_km": Measure(("_km",), lambda: F.col("_km")),
    "cost_per_km": Measure(("_cost_cents", "_km"), lambda: ratio(_cost(), "_km")),
    "margin_per_km": Measure(
        (*_MARGIN_BASE_MEASURES, "_km"), lambda: ratio(_margin(), "_km")
    ),
    "otd_pct": Measure(("_on_time", "_facts"), lambda: ratio("_on_time", "_facts")),
    "otd_flag_pct": Measure(
        ("_flagged", "_facts"), lambda: ratio("_flagged", "_facts")
    ),
    "avg_transit_hours": Measure(
        ("_seconds", "_timed"), lambda: ratio("_seconds", "_timed") / HOUR
    ),
    "revenue_per_tonne": Measure(
        (*_REVENUE_BASE_MEASURES, "_kg"), lambda: ratio(_revenue(), "_kg") * 1000
    ),
}


def get_required_base_measures(measures: Iterable[str]) -> list[str]:
    """Return the distinct base measures that ``measures`` depend on."""
    return list(
        dict.fromkeys(
            base_measure for name in measures for base_measure in MEASURES[name].parts
        )
    )


def select_base_measures(
    star: Star, measures: Iterable[str], by: Sequence[str], **derived_columns: Column
) -> DataFrame:
    """Project each fact row to the ``by`` columns, ``derived_columns`` and the required base measures."""
    base_measures = get_required_base_measures(measures)
    facts_df = star.facts_with(
        *by, *(["std_transit_hours"] if "_on_time" in base_measures else [])
    )
    return facts_df.select(
        *by,
        *[column.alias(name) for name, column in derived_columns.items()],
        *map(_build_base_measure_column, base_measures),
    )


@cache
def _build_base_measure_column(name: str) -> Column:
    return _BASE_MEASURES[name]().alias(name)


def get_base_measure_columns(df: DataFrame) -> list[str]:
    """Return the names of the base measure columns in ``df``."""
    return [name for name in df.columns if name in _BASE_MEASURES]


def build_base_measure_sums(df: DataFrame) -> list[Column]:
    """Build a sum expression for each base measure in ``df``, aliased to its original name."""
    return [F.expr(f"sum({name}) AS {name}") for name in get_base_measure_columns(df)]


def aggregate_base_measures(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the base measures in ``df`` per group."""
    return df.groupBy(*by).agg(*build_base_measure_sums(df))


def build_measure_columns(measures: Iterable[str]) -> list[Column]:
    """Build the expressions that compute ``measures`` from aggregated base measures."""
    return list(map(_build_measure_column, measures))


@cache
def _build_measure_column(name: str) -> Column:
    return MEASURES[name].formula().alias(name)
