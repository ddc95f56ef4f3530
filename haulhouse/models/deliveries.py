"""Predictions made at pickup: whether a shipment will be late, and how long it will take.

Both models are trained on shipments picked up before a cutoff date and evaluated on the later ones.
Features cover the service type, pickup time, weight, lane and carrier attributes, and target
encodings of lane and carrier. Labels from the test set never leak into the features.
"""

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.functions.geo import MEAN_SPEED_KPH
from haulhouse.functions.money import zero_if_null
from haulhouse.functions.times import utc_midnight, utc_date, utc_hour
from haulhouse.models.scoring import ModelResult
from haulhouse.operators.joins import skew_aware_join
from haulhouse.semantic.star import Star
from haulhouse.session import materialize_to_parquet

DEFAULT_CUTOFF_DATE = date(2026, 4, 1)

# Features: categorical columns with their levels, numeric columns, and target-encoded columns.
_CATEGORY_LEVELS = {
    "service": ("ftl", "ltl", "reefer", "container drayage"),
    "month": range(1, 13),
    "weekday": range(7),
    "shift": range(8),
}
_NUMERIC_FEATURES = ("weight_kg", "distance_km", "std_transit_hours", "safety_rating")
_TARGET_ENCODED_COLUMNS = ("carrier_id", "lane_id")

# Smoothing prior for target encoding, in shipments: keys with little history shrink toward the global mean.
PRIOR_SHIPMENTS = 30
NUM_FOLDS = 5
REG_PARAM = 0.003
MIN_TRANSIT_HOURS = 0.1


def late_delivery_model(
    spark: SparkSession, location: str, cut_off: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return the late-delivery probability and actual outcome for each shipment from ``cut_off`` onward."""
    return predict_lateness(open_dataset(spark, location).star, cut_off).reported(
        "late delivery model"
    )


def transit_time_model(
    spark: SparkSession, location: str, cut_off: date = DEFAULT_CUTOFF_DATE
) -> DataFrame:
    """Return the predicted and actual transit hours for each shipment from ``cut_off`` onward."""
    return predict_transit(open_dataset(spark, location).star, cut_off).reported(
        "transit time model"
    )


def predict_lateness(star: Star, cut_off: date) -> ModelResult:
    """Fit a logistic regression to the carrier-reported flag. Fall back to the base rate if either class is missing."""
    examples_df, label_mean, labels_vary = _build_examples(
        star, cut_off, F.col("was_late").cast("double")
    )
    probability = F.lit(0.5 if label_mean is None else label_mean)
    if labels_vary:
        model = LogisticRegression(regParam=REG_PARAM, tol=1e-3).fit(
            _build_training_set(examples_df)
        )
        probability = 1 / (1 + F.exp(-_build_score_expression(model)))
    predictions_df = examples_df.filter("upcoming").select(
        "shipment_id", probability.alias("late_probability"), "was_late"
    )

    labeled_df = predictions_df.dropna(subset="was_late").selectExpr(
        "late_probability", "double(was_late) AS label"
    )
    late_share, mean_probability = labeled_df.agg(
        F.avg("label"), F.avg("late_probability")
    ).first()
    has_both_classes = late_share is not None and 0 < late_share < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="late_probability").evaluate(
            labeled_df
        )
        if has_both_classes
        else None
    )
    return ModelResult(
        predictions_df,
        {"auc": auc, "late_share": late_share, "mean_probability": mean_probability},
    )


def predict_transit(star: Star, cut_off: date) -> ModelResult:
    """Fit a linear regression to the delay against plan. The baseline is the lane's standard time plus the mean delay.

    Delays are long-tailed and their causes are multiplicative. The asinh transform makes the effects
    additive and brings the fitted mean close to the median, which keeps absolute errors small.
    """
    standard_hours = F.col("std_transit_hours")
    actual_hours = F.col("transit_hours")
    planned_hours = _planned_hours(star, cut_off)
    examples_df, label_mean, labels_vary = _build_examples(
        star, cut_off, F.when(actual_hours > 0, F.asinh(actual_hours - planned_hours))
    )
    asinh_delay = F.lit(label_mean or 0.0)
    if labels_vary:
        model = LinearRegression(regParam=REG_PARAM, solver="normal").fit(
            _build_training_set(examples_df)
        )
        asinh_delay = _build_score_expression(model)
    raw_hours = planned_hours + F.sinh(asinh_delay)
    finite_hours = F.when(raw_hours < math.inf, raw_hours).otherwise(planned_hours)
    predicted_hours = F.greatest(finite_hours, F.lit(MIN_TRANSIT_HOURS)).alias(
        "predicted_hours"
    )
    predictions_df = examples_df.filter("upcoming").select(
        "shipment_id", predicted_hours, actual_hours, standard_hours
    )

    mean_delay = zero_if_null(
        examples_df.dropna(subset="label")
        .agg(F.avg(actual_hours - standard_hours))
        .scalar()
    )
    metrics_df = predictions_df.filter(
        (actual_hours > 0) & standard_hours.isNotNull()
    ).agg(
        F.avg(F.abs(F.col("predicted_hours") - actual_hours)).alias(
            "mean_absolute_error"
        ),
        F.avg(F.abs(standard_hours + mean_delay - actual_hours)).alias(
            "baseline_error"
        ),
    )
    return ModelResult(
        predictions_df.drop("std_transit_hours"), metrics_df.first().asDict()
    )


def _planned_hours(star: Star, cut_off: date) -> Column:
    """Return the lane's standard transit hours, falling back to its estimated driving time.

    Values far above any observed transit time are soft-clipped with tanh, so that a mistyped standard
    cannot dominate the fit. The transform preserves the ordering of lanes.
    """
    train_df = star.facts.filter(
        (F.col("pickup_ts") < utc_midnight(cut_off)) & (F.col("transit_hours") > 0)
    )
    scale = train_df.agg(10 * F.max("transit_hours")).first()[0]
    raw_hours = F.coalesce(
        "std_transit_hours", F.col("distance_km") / MEAN_SPEED_KPH, F.lit(0.0)
    )
    return scale * F.tanh(raw_hours / scale) if scale else raw_hours


def _build_examples(
    star: Star, cut_off: date, label: Column
) -> tuple[DataFrame, float | None, bool]:
    """Return the feature rows, the mean label and whether labels vary. Test rows (``upcoming``) have a null ``label``."""
    facts_df = star.facts_with("safety_rating", "std_transit_hours").withColumn(
        "was_late", ~F.col("on_time_flag")
    )
    is_test = F.col("pickup_ts") >= utc_midnight(cut_off)
    examples_df = materialize_to_parquet(
        facts_df.select(
            *(
                "shipment_id",
                "carrier_id",
                "lane_id",
                "was_late",
                "transit_hours",
                *_NUMERIC_FEATURES,
            ),
            F.lower(F.trim("service_type")).alias("service"),
            F.month(utc_date("pickup_ts")).alias("month"),
            F.weekday(utc_date("pickup_ts")).alias("weekday"),
            F.floor(utc_hour("pickup_ts") / 3).alias("shift"),
            is_test.alias("upcoming"),
            F.when(~is_test, label).alias("label"),
            F.when(is_test, NUM_FOLDS)
            .otherwise(F.pmod(F.hash("shipment_id"), F.lit(NUM_FOLDS)))
            .alias("fold"),
        ).filter("upcoming OR label IS NOT NULL")
    )
    label_mean, labels_vary = examples_df.agg(
        F.avg("label"), F.min("label") < F.max("label")
    ).first()
    encoded_df = examples_df
    for key in _TARGET_ENCODED_COLUMNS:
        encoded_df = skew_aware_join(
            encoded_df,
            _compute_target_encoding(examples_df, key, label_mean or 0.0),
            key,
        )
    fold_encodings = {
        f"{key}_record": F.get(f"{key}_record", F.col("fold"))
        for key in _TARGET_ENCODED_COLUMNS
    }
    return (
        materialize_to_parquet(
            encoded_df.withColumns(fold_encodings).drop(*_TARGET_ENCODED_COLUMNS)
        ),
        label_mean,
        bool(labels_vary),
    )


def _compute_target_encoding(
    examples_df: DataFrame, key: str, label_mean: float
) -> DataFrame:
    """Compute each key's smoothed deviation from the mean label, once per held-out fold and once over all folds.

    Training rows use the out-of-fold encoding to avoid target leakage.
    """

    def encode_out_of_fold(fold: int) -> Column:
        deviation = F.when(F.col("fold") != fold, F.col("label") - label_mean)
        return F.sum(deviation) / (F.count(deviation) + PRIOR_SHIPMENTS)

    return examples_df.groupBy(key).agg(
        F.array(*map(encode_out_of_fold, range(NUM_FOLDS + 1))).alias(f"{key}_record")
    )


def _build_feature_expressions() -> list[str]:
    """Build SQL for always-finite features. Numeric columns are log-scaled, and nulls become 0 with a missing indicator."""
    expressions = [
        f"{name} = {level!r}"
        for name, levels in _CATEGORY_LEVELS.items()
        for level in levels
    ]
    expressions += [
        f"sign({name}) * log1p(abs(double({name})))" for name in _NUMERIC_FEATURES
    ]
    expressions += [f"{name} IS NULL" for name in _NUMERIC_FEATURES]
    expressions += [f"{key}_record" for key in _TARGET_ENCODED_COLUMNS]
    return [f"coalesce(double({expr}), 0)" for expr in expressions]


def _build_training_set(examples_df: DataFrame) -> DataFrame:
    features = array_to_vector(
        F.expr(f"array({', '.join(_build_feature_expressions())})")
    )
    return examples_df.filter("label IS NOT NULL").select(
        features.alias("features"), "label"
    )


def _build_score_expression(
    model: LinearRegressionModel | LogisticRegressionModel,
) -> Column:
    """Convert a fitted model to a SQL expression, so that scoring stays in codegen and builds no vectors."""
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{model.intercept}D",
        *[
            f"{weight}D * {expr}"
            for weight, expr in zip(weights, _build_feature_expressions())
            if weight
        ],
    ]
    return F.expr(" + ".join(terms))
