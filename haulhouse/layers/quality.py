"""Dataset-level data quality checks that run between the silver and gold layers.

Individual invalid rows are quarantined without failing the load. These checks validate the load
as a whole, and any failure blocks it from being published to the reports.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse.layers import silver
from haulhouse.operators.joins import skew_aware_join


@dataclass(frozen=True)
class VolumeBand:
    """Inclusive bounds on the expected row count of a load."""

    check_name: str
    least: int
    most: int | float


# Expected row counts for one pickup day and for the full history, and the maximum quarantine rate.
DAILY_VOLUME = VolumeBand("daily_volume_in_band", 500, 10_000)
TOTAL_VOLUME = VolumeBand("total_volume_in_band", 800_000, 1_200_000)
MAX_QUARANTINED_PERCENT = 1

# Maps each check name to the metric that must be zero for the check to pass.
_ZERO_TOLERANCE_CHECKS = {
    "no_null_keys": "null_keys",
    "shipment_id_unique": "repeated_ids",
    "no_nonpositive_measures": "nonpositive_rows",
    "delivery_after_pickup": "bad_time_rows",
    "carrier_fk_integrity": "orphan_rows",
}


def _row_violation_conditions() -> dict[str, Column]:
    """Return violation conditions for silver rows, keyed by metric. A comparison with null is not a violation."""
    violations = {
        "null_keys": F.isnull("shipment_id") | F.isnull("carrier_id"),
        "nonpositive_rows": F.least("weight_kg", "linehaul_cost_eur") <= 0,
        "bad_time_rows": F.col("delivery_ts") <= F.col("pickup_ts"),
    }
    return {
        metric: silver.is_valid_row() & violation
        for metric, violation in violations.items()
    }


def _build_checks(band: VolumeBand) -> list[tuple[str, str, Column]]:
    """Return a (check name, metric column, pass condition) tuple for each check."""
    row_count = F.col("rows_in_scope")
    quarantine_rate_ok = (
        F.col("quarantined") * 100
        <= F.greatest(row_count, F.lit(1)) * MAX_QUARANTINED_PERCENT
    )
    return [
        (band.check_name, "rows_in_scope", row_count.between(band.least, band.most)),
        *[
            (name, metric, F.col(metric) == 0)
            for name, metric in _ZERO_TOLERANCE_CHECKS.items()
        ],
        ("quarantine_rate_below_1pct", "quarantined", quarantine_rate_ok),
    ]


def run_quality_checks(
    shipments: DataFrame, carriers: DataFrame, band: VolumeBand
) -> DataFrame:
    """Return one row per check, with ``observed``, ``passed`` and the overall ``gate_passed``.

    ``shipments`` holds the silver rows in scope plus the load's invalid rows with their ``quarantine_reason``.
    It is scanned once for all checks: grouped by shipment id to find duplicates, and by carrier for
    the other metrics, so that each carrier is looked up only once.
    """
    is_valid = silver.is_valid_row()
    is_shipment_group = F.grouping("carrier_id") == 1
    conditions = {
        "rows_in_scope": is_valid,
        "quarantined": ~is_valid,
        **_row_violation_conditions(),
    }
    flagged = shipments.withColumns(conditions)
    group_counts = flagged.groupingSets(
        [["carrier_id"], ["shipment_id"]], "carrier_id", "shipment_id"
    ).agg(
        is_shipment_group.alias("by_id"),
        *[F.count_if(metric).alias(metric) for metric in conditions],
    )
    known_carriers = silver.get_carrier_ids(carriers).withColumn("known", F.lit(True))
    joined = skew_aware_join(
        group_counts.filter("NOT by_id OR rows_in_scope > 1"),
        known_carriers,
        "carrier_id",
    )
    metrics = joined.selectExpr(
        "count_if(by_id) AS repeated_ids",
        "sum(rows_in_scope) FILTER (WHERE NOT by_id AND known IS NULL) AS orphan_rows",
        *[
            f"sum({metric}) FILTER (WHERE NOT by_id) AS {metric}"
            for metric in conditions
        ],
    ).fillna(0)
    checks = _build_checks(band)
    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.col(metric).alias("observed"),
            passed.alias("passed"),
        )
        for name, metric, passed in checks
    ]
    all_passed = F.array_min(F.array(*[passed for _, _, passed in checks]))
    return metrics.select(F.inline(F.array(*results)), all_passed.alias("gate_passed"))


def build_daily_quality_history(
    batches: DataFrame, load_dates: DataFrame, band: VolumeBand = DAILY_VOLUME
) -> DataFrame:
    """Return the quality gate's metrics and result for each of ``load_dates``, given all validated daily ``batches``.

    Each batch is already deduplicated, and rows with unknown carriers are quarantined. Duplicate ids are
    therefore impossible, and the only orphans among valid rows are those with a null ``carrier_id``.
    """
    is_valid = silver.is_valid_row()
    conditions = {
        "rows_in_scope": is_valid,
        "quarantined": ~is_valid,
        **_row_violation_conditions(),
        "orphan_rows": is_valid & F.isnull("carrier_id"),
    }
    daily_metrics = batches.groupBy("load_date").agg(
        *[
            F.count_if(condition).alias(metric)
            for metric, condition in conditions.items()
        ]
    )
    failure_count = sum(
        (~passed).cast("int")
        for _, metric, passed in _build_checks(band)
        if metric in conditions
    )
    history = load_dates.join(daily_metrics, "load_date", "left").fillna(0)
    return history.withColumns(
        {"failed_checks": failure_count, "passed": failure_count == 0}
    )
