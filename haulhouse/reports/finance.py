"""Reports for rate negotiations and the monthly close."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.functions.money import (
    to_decimal_amount,
    exact_sum,
    zero_if_null,
    ratio,
    full_precision_sum,
)
from haulhouse.functions.times import utc_month, year_month
from haulhouse.layers import gold, marts, silver
from haulhouse.operators.joins import skew_aware_join


def lane_profitability(spark: SparkSession, location: str) -> DataFrame:
    """Rank lanes by margin percentage and flag the bottom decile for repricing."""
    star = open_dataset(spark, location).star
    return marts.rank_lanes(star.facts, star.lanes)


def scorecard_matrix(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly carrier scorecard with margin deciles and an on-time SLA breach flag."""
    return marts.add_decile_and_sla_flag(
        open_dataset(spark, location).scorecard
    ).select(
        "year_month",
        "carrier_id",
        "carrier_name",
        "shipments",
        "margin_pct",
        "otd_pct",
        "margin_decile",
        "below_sla",
    )


def shipment_drill_through(
    spark: SparkSession, location: str, decile: int = marts.DECILES
) -> DataFrame:
    """Return shipment details for the scorecard rows in a margin decile (lowest margin by default)."""
    data = open_dataset(spark, location)
    data.keep_facts()
    decile_rows = marts.add_decile_and_sla_flag(data.scorecard).filter(
        F.col("margin_decile") == decile
    )
    carrier_months = decile_rows.select(
        F.to_date("year_month", "yyyy-MM").alias("month"),
        "year_month",
        "carrier_id",
        "carrier_name",
    )
    facts = data.star.facts.withColumn("month", utc_month("pickup_ts"))
    matched_facts = skew_aware_join(
        facts, carrier_months, ["month", "carrier_id"], "inner"
    )
    return skew_aware_join(
        matched_facts,
        data.lanes.select("lane_id", "origin_city", "dest_city"),
        "lane_id",
    ).select(
        "shipment_id",
        "year_month",
        "carrier_id",
        "carrier_name",
        "origin_city",
        "dest_city",
        "service_type",
        "pickup_ts",
        "transit_hours",
        "total_cost_eur",
        "customer_revenue_eur",
        "margin_eur",
        "on_time_flag",
    )


def scorecard_restatement(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly carrier totals that late-arriving rows or corrections changed after the month closed.

    All monthly closes are reconstructed in one pass. A shipment's latest version in each landing month is
    valid until its next landing month, and counts toward a close if it was valid at the end of its pickup
    month. Deduplicating first limits the window to one row per shipment and month, regardless of resends.
    """
    data = open_dataset(spark, location)
    versions = silver.convert_shipments(data.table("raw_shipments"))
    monthly_versions = silver.deduplicate_shipments(
        versions.withColumn("stands_from", F.trunc("landing_date", "month")),
        "stands_from",
    )
    valid_until = F.lead("stands_from").over(
        Window.partitionBy("shipment_id").orderBy("stands_from")
    )
    version_history = monthly_versions.withColumns(
        {"stands_until": valid_until, "month": utc_month("pickup_ts")}
    )
    valid_shipments = silver.filter_valid_rows(
        silver.validate_shipments(
            version_history, silver.get_carrier_ids(data.carriers)
        )
    )
    facts = gold.build_shipment_costs(
        valid_shipments.dropna(subset=["month", "carrier_id"]), data.lanes
    )

    is_current = F.isnull("stands_until")
    is_valid_at_close = (F.col("stands_from") <= F.col("month")) & (
        is_current | (F.col("month") < F.col("stands_until"))
    )

    def build_metrics(condition: Column) -> dict[str, Column]:
        def sum_amount(col_name: str) -> Column:
            return zero_if_null(
                marts.to_scorecard_amount(
                    full_precision_sum(F.when(condition, F.col(col_name)))
                )
            )

        return {
            "shipments": F.count_if(condition),
            "revenue_eur": sum_amount("customer_revenue_eur"),
            "margin_eur": sum_amount("margin_eur"),
        }

    snapshots = {
        "closed": build_metrics(is_valid_at_close),
        "current": build_metrics(is_current),
    }
    totals = facts.groupBy("month", "carrier_id").agg(
        *[
            snapshots[snapshot][metric].alias(f"{snapshot}_{metric}")
            for metric in snapshots["closed"]
            for snapshot in snapshots
        ]
    )
    closed_metrics, current_metrics = (
        F.struct(
            *[
                F.col(f"{snapshot}_{metric}").alias(metric)
                for metric in snapshots[snapshot]
            ]
        )
        for snapshot in snapshots
    )
    return totals.filter(closed_metrics != current_metrics).select(
        year_month("month").alias("year_month"), *totals.columns[1:]
    )


def fuel_surcharge_recovery(spark: SparkSession, location: str) -> DataFrame:
    """Compare each carrier's monthly fuel spend with the fuel surcharge paid to it.

    Purchases and shipments are unioned before aggregation to avoid join fan-out.
    """
    data = open_dataset(spark, location)
    spend = F.col("litres") * F.col("price_per_litre_eur")
    surcharge = F.col("total_cost_eur") - F.col("linehaul_cost_eur")
    purchases = data.fuel.select(
        "carrier_id",
        F.trunc("purchase_date", "month").alias("month"),
        "litres",
        spend.alias("spend"),
    )
    surcharge_payments = data.star.facts.select(
        "carrier_id",
        utc_month("pickup_ts").alias("month"),
        "distance_km",
        surcharge.alias("surcharge"),
    )
    entries = purchases.unionByName(
        surcharge_payments, allowMissingColumns=True
    ).dropna(subset=["carrier_id", "month"])
    agg_funcs = {
        "litres": F.sum,
        "spend": exact_sum,
        "distance_km": F.sum,
        "surcharge": exact_sum,
    }
    totals = entries.groupBy("carrier_id", "month").agg(
        *[
            zero_if_null(agg_func(name)).alias(name)
            for name, agg_func in agg_funcs.items()
        ]
    )
    return totals.select(
        "carrier_id",
        year_month("month").alias("year_month"),
        "litres",
        F.col("spend").cast("double").alias("fuel_spend_eur"),
        F.col("distance_km").alias("total_km"),
        F.col("surcharge").cast("double").alias("surcharge_eur"),
        ratio("surcharge", "spend").alias("recovery_ratio"),
    )


def carrier_rate_audit(spark: SparkSession, location: str) -> DataFrame:
    """Compare billed linehaul with distance times the contracted rate, per carrier and month.

    Underbilling does not offset overbilling.
    """
    facts = open_dataset(spark, location).star.facts_with("contracted_rate_per_km_eur")
    auditable_facts = facts.dropna(
        subset=[
            "pickup_ts",
            "distance_km",
            "linehaul_cost_eur",
            "contracted_rate_per_km_eur",
        ]
    )
    billed = F.col("linehaul_cost_eur")
    distance = F.col("distance_km")
    rate = F.col("contracted_rate_per_km_eur")
    excess = billed - distance * rate
    # Compare near-equal amounts as decimals, since floating-point error can hide or falsely flag a tiny overcharge.
    is_overbilled = F.when(
        F.abs(excess) < 0.001,
        to_decimal_amount(billed) > distance * to_decimal_amount(rate),
    ).otherwise(excess > 0)
    totals = auditable_facts.groupBy(
        "carrier_id", utc_month("pickup_ts").alias("year_month")
    ).agg(
        F.count("*").alias("shipments"),
        exact_sum(billed).cast("double").alias("billed_eur"),
        exact_sum(distance * rate).cast("double").alias("contracted_eur"),
        F.count_if(is_overbilled).alias("overbilled_shipments"),
        exact_sum(F.when(is_overbilled, excess).otherwise(0))
        .cast("double")
        .alias("overbilled_eur"),
    )
    return totals.withColumn("year_month", year_month("year_month"))
