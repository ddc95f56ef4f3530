"""Resample sources to target weights with entropy balancing, using only built-in Spark functions.

Each source gets a target word count. Entropy balancing (Hainmueller, 2012) finds the sampling rates
closest to 1 in relative entropy that meet all targets, subject to a cap on copies. The rates are
exponential tilts, ``min(max_copies, exp(multiplier * size))``, whose multipliers minimise a convex dual.
Each document has one source, so the dual's Hessian is diagonal and a Newton step is one join and one
aggregation. Neither documents nor sources are collected to the driver.

Rates are then rounded to integer copy counts so that each source is within half a document of its target.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulhouse.llm.frames import (
    document_key,
    join_documents,
    checkpoint_to_parquet,
    deterministic_uniform,
    text_or_empty,
)
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.ranking import with_row_number
from haulhouse.session import checkpointed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

Weights = Mapping[str | None, float] | Sequence[float]

_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    length_bias: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    ``weights`` maps sources to weights; omitted sources get 0. A sequence is instead assigned round-robin
    to the sources in code point order, nulls last. ``budget`` times the total word count is allocated by
    weight. Each target is capped at ``max_copies`` times its source's size, and the excess is redistributed.
    Rates are tilted by ``size ** length_bias``: 1 is standard entropy balancing, where long documents
    absorb most of the adjustment; 0 gives all documents in a source the same rate.

    Returns one row per input row, with ``key`` (see :func:`document_key`), ``doc_id``, ``source``, ``size``
    in words, ``source_size``, the source's ``target``, ``rate`` and ``copies``. Null is treated as a regular
    source. Null and empty texts have size 0 and are never sampled. Duplicate rows are counted separately.
    Empty input gives empty output. The result is deterministic for the same rows and ``seed``.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    sizes_df = checkpoint_to_parquet(
        docs.select(
            document_key().alias("key"), "doc_id", "source", word_count.alias("size")
        )
    )
    histogram_df = checkpoint_to_parquet(
        sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    sources_df = histogram_df.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets_df = _allocate_word_targets(
        checkpointed(_with_weights(sources_df, weights)), budget, max_copies
    )

    feature = F.pow("size", length_bias)
    duals_df = _solve_dual(histogram_df, targets_df, feature, max_copies)
    rates_df = skew_aware_join(
        sizes_df, duals_df, "source", "inner", null_safe=True
    ).withColumn("rate", _sampling_rate(feature, max_copies))
    plan_df = _round_rates_to_copies(
        rates_df, bins=max(math.isqrt(sizes_df.count()), 1), seed=seed
    )
    return plan_df.select(
        "key", "doc_id", "source", "size", "source_size", "target", "rate", "copies"
    )


def mix_sources(docs: DataFrame, weights: Weights, **options) -> DataFrame:
    """Resample ``docs`` according to :func:`plan_mix`, adding a 1-based ``copy`` index.

    Rows with the same id and text become copies of one document. An existing ``copy`` column is overwritten.
    """
    copies_df = (
        plan_mix(docs, weights, **options)
        .filter("copies > 0")
        .groupBy("key")
        .agg(F.sum("copies").alias("copy"))
    )
    mixed_df = join_documents(
        docs, checkpoint_to_parquet(copies_df), "inner", once=True
    )
    return mixed_df.withColumn("copy", F.explode(F.sequence(F.lit(1), "copy")))


def _with_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(0 <= weight < math.inf for weight in values):
        raise ValueError("weights must be given, finite and not negative")
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_idx = ((F.col("position") - 1) % len(values)).cast("int")
    weight = F.lit([float(weight) for weight in values])[weight_idx]
    return with_row_number(sources_df, [F.asc_nulls_last("source")]).select(
        "source", "source_size", weight.alias("weight")
    )


def _allocate_word_targets(
    sources_df: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate targets by water-filling: raise words per unit weight until uncapped sources use up the budget."""
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_copies)
    level = 0.0
    while True:
        is_capped = weight * level >= cap
        remaining_budget = F.sum(
            F.col("source_size") * float(budget) - F.when(is_capped, cap).otherwise(0.0)
        )
        next_level = sources_df.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level * (1 + 1e-14):
            return sources_df.select(
                "source", "source_size", F.least(weight * level, cap).alias("target")
            )
        level = next_level


def _exponential_tilt(feature: Column) -> Column:
    return F.exp(F.col("multiplier") * feature)


def _sampling_rate(feature: Column, max_copies: int) -> Column:
    return F.when(
        F.col("size") > 0, F.least(_exponential_tilt(feature), F.lit(float(max_copies)))
    ).otherwise(0.0)


def _solve_dual(
    histogram_df: DataFrame, targets_df: DataFrame, feature: Column, max_copies: int
) -> DataFrame:
    """Solve for every source's ``multiplier`` in parallel using Newton's method.

    The gradient is the expected word count minus the target, and only uncapped documents contribute to the
    curvature. The cap makes the gradient non-smooth, so a step that leaves the solution's bracket falls back
    to bisection. A target of zero or of the source's full capacity has an infinite multiplier.
    """
    multiplier = F.col("multiplier")
    gradient = F.col("gradient")
    target = F.col("target")
    infinity = F.lit(math.inf)
    initial = (
        F.when(target <= 0, -infinity)
        .when(target >= F.col("source_size") * max_copies, infinity)
        .otherwise(0.0)
    )
    duals_df = targets_df.withColumns(
        {"multiplier": initial, "low": -infinity, "high": infinity}
    )

    converged = F.abs(gradient) <= _TOLERANCE * target + 0.01
    low = F.when(gradient < 0, multiplier).otherwise(F.col("low"))
    high = F.when(gradient > 0, multiplier).otherwise(F.col("high"))
    newton = multiplier - F.try_divide(gradient, "curvature")
    updated = (
        F.when(converged, multiplier)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )

    expected_words = F.col("words") * _sampling_rate(feature, max_copies)
    derivatives = [
        (_exact_sum(expected_words) - target).alias("gradient"),
        _exact_sum(
            F.when(_exponential_tilt(feature) <= max_copies, expected_words * feature)
        ).alias("curvature"),
    ]
    for _ in range(_MAX_NEWTON_STEPS):
        joined_df = skew_aware_join(
            histogram_df, duals_df, "source", "inner", null_safe=True
        )
        gradients_df = checkpointed(
            joined_df.groupBy(*duals_df.columns).agg(*derivatives)
        )
        if gradients_df.filter(~converged).isEmpty():
            return gradients_df.select("source", "source_size", "target", "multiplier")
        duals_df = gradients_df.withColumns(
            {"multiplier": updated, "low": low, "high": high}
        ).select(*duals_df.columns)
    raise ArithmeticError(
        f"entropy balancing did not converge in {_MAX_NEWTON_STEPS} steps"
    )


def _exact_sum(values: Column) -> Column:
    """Sum as decimals so that, unlike a sum of doubles, the result does not depend on task completion order."""
    return F.sum(values.cast("decimal(38, 9)")).cast("double")


def _round_rates_to_copies(rates_df: DataFrame, bins: int, seed: int) -> DataFrame:
    """Round ``rate`` down, then give documents one extra copy in random order until the source's target is met.

    The sort key is a uniform draw minus the fractional part of the rate, so the probability of an extra
    copy is that fraction. The cumulative word count is a two-level prefix sum: across a source's bins, then
    within each bin. Setting ``bins`` to about the square root of the row count keeps both windows small.
    """
    base_copies = F.floor("rate")
    sort_key = deterministic_uniform(F.lit(seed), "key") - (F.col("rate") - base_copies)
    extra_words = F.when(F.col("rate") > base_copies, F.col("size")).otherwise(0)
    binned_df = rates_df.withColumns(
        {"place": sort_key, "bin": F.floor(sort_key * bins), "offer": extra_words}
    )
    base_words = F.sum(base_copies * F.col("size")).alias("certain")
    bin_totals_df = binned_df.groupBy("source", "bin").agg(
        F.sum("offer").alias("offer"), base_words
    )
    source_window = Window.partitionBy("source")
    bin_offset = (
        F.sum("certain").over(source_window)
        + F.sum("offer").over(source_window.orderBy("bin"))
        - F.col("offer")
    )
    joined_df = skew_aware_join(
        binned_df,
        bin_totals_df.select("source", "bin", bin_offset.alias("ahead")),
        ["source", "bin"],
        null_safe=True,
    )

    bin_window = (
        Window.partitionBy("source", "bin")
        .orderBy("place", "key")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("ahead") + F.sum("offer").over(bin_window) - F.col("offer") / 2
    return joined_df.withColumn(
        "copies",
        base_copies
        + ((F.col("offer") > 0) & (midpoint <= F.col("target"))).cast("long"),
    )
