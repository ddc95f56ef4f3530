"""Fleet dashboard, cold-chain and safety reports built from stored pings and alerts.

Dashboard lookback windows are relative to ``now``, which defaults to the latest arrival time. They have
no upper bound, so trucks whose clocks run ahead are still included.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.dataset import Dataset, open_dataset
from haulhouse.functions.money import ratio
from haulhouse.functions.times import HOUR, floor_timestamp
from haulhouse.layers import telematics
from haulhouse.operators.ranking import with_rank_by_count
from haulhouse.operators.runs import find_runs_above_threshold
from haulhouse.semantic.query import evaluate

# 2^14 registers give distinct counts a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def active_excursions(
    spark: SparkSession, location: str, now: datetime | None = None
) -> DataFrame:
    """Summarize temperature excursions per carrier over the last 15 minutes, ranked by alert count."""
    data = open_dataset(spark, location)
    recent_alerts = data.alerts_after(_lookback_start(data, timedelta(minutes=15), now))
    excursions = recent_alerts.filter(F.col("alert_type") == telematics.EXCURSION)
    per_carrier = excursions.groupBy("carrier_id").agg(
        F.count("*").alias("excursions"),
        F.max(telematics.extract_alert_temperature()).alias("max_temp"),
    )
    return with_rank_by_count(per_carrier, "excursions", "sort_rank")


def alert_rate_last_hour(
    spark: SparkSession, location: str, now: datetime | None = None
) -> DataFrame:
    """Count alerts per carrier over the trailing hour, in five-minute bins."""
    data = open_dataset(spark, location)
    return telematics.count_alerts(
        data.alerts_after(_lookback_start(data, timedelta(hours=1), now))
    )


def fleet_health(
    spark: SparkSession, location: str, now: datetime | None = None
) -> DataFrame:
    """Return average speed and harsh brake count per truck over the trailing hour, ranked by harsh brakes."""
    data = open_dataset(spark, location)
    pings = data.pings_after(_lookback_start(data, timedelta(hours=1), now))
    per_truck = pings.groupBy("truck_id").agg(
        F.avg("speed_kph").alias("avg_speed"),
        F.count_if(F.col("event_type") == telematics.HARSH_BRAKE).alias("harsh_brakes"),
    )
    return with_rank_by_count(per_truck, "harsh_brakes", "sort_rank")


def active_trucks_approx(spark: SparkSession, location: str) -> DataFrame:
    """Count pings and approximate distinct trucks per carrier and hour, per carrier, per hour and fleet-wide.

    Rollups merge the HyperLogLog sketches from the finest grain, so pings are scanned only once.
    """
    pings = (
        open_dataset(spark, location)
        .table("raw_pings")
        .dropna(subset=["truck_id", "carrier_id", "ts"])
    )
    hourly = pings.groupBy(
        "carrier_id", floor_timestamp("ts", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("pings"),
        F.hll_sketch_agg(F.xxhash64("truck_id"), HLL_LG_CONFIG_K).alias("sketch"),
    )
    scope = F.lit(["carrier_hour", "carrier", "hour", "fleet"])[F.grouping_id()]
    totals = hourly.cube("carrier_id", "hour_start").agg(
        scope.alias("scope"),
        F.sum("pings").alias("pings"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("trucks"),
    )
    return totals.select("scope", "carrier_id", "hour_start", "pings", "trucks")


def reefer_excursion_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Group each truck's consecutive above-threshold temperature readings into one row per episode.

    Only a reading at or below the threshold ends an episode.
    """
    pings = open_dataset(spark, location).table("raw_pings")
    temperature_pings = pings.filter(
        "truck_id IS NOT NULL AND ts IS NOT NULL AND temp_c IS NOT NULL"
    )
    readings = temperature_pings.groupBy("truck_id", "ts").agg(
        F.max("temp_c").alias("temp_c")
    )
    return find_runs_above_threshold(
        readings, "truck_id", "temp_c", telematics.WARM_ABOVE_C
    ).select(
        "truck_id",
        "start_ts",
        "end_ts",
        "recovered_ts",
        "readings",
        F.col("peak").alias("max_temp"),
        telematics.severity("peak").alias("severity"),
    )


def cold_chain_exposure(spark: SparkSession, location: str) -> DataFrame:
    """Return shipments affected by a temperature excursion, with their lane and revenue at risk."""
    data = open_dataset(spark, location)
    is_excursion = telematics.is_temperature_excursion()
    temperature_pings = data.table("raw_pings").filter(
        "shipment_id IS NOT NULL AND temp_c IS NOT NULL"
    )
    per_shipment = temperature_pings.groupBy("shipment_id").agg(
        F.count("*").alias("readings"),
        F.count_if(is_excursion).alias("excursions"),
        F.count_if(F.col("temp_c") > telematics.CRITICAL_ABOVE_C).alias(
            "critical_excursions"
        ),
        F.max("temp_c").alias("max_temp"),
        F.min(F.when(is_excursion, F.col("ts"))).alias("first_excursion_ts"),
    )
    shipments = data.shipments_among(
        temperature_pings.filter(is_excursion).select("shipment_id").distinct()
    )
    detail_cols = ["carrier_id", "lane_id", "customer_revenue_eur"]
    shipment_details = shipments.select(
        "shipment_id", F.lit(True).alias("in_silver"), *detail_cols
    )
    exposed_shipments = (
        per_shipment.filter("excursions > 0")
        .join(shipment_details, "shipment_id", "left")
        .fillna({"in_silver": False})
    )
    return exposed_shipments.select(
        *shipment_details.columns, *per_shipment.columns[1:]
    )


def carrier_safety_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each carrier's safety rating, driving event counts and on-time delivery rate."""
    data = open_dataset(spark, location)
    event_type = F.col("event_type")
    count_exprs = {
        "pings": F.count("*"),
        "harsh_brakes": F.count_if(event_type == telematics.HARSH_BRAKE),
        "route_deviations": F.count_if(event_type == telematics.ROUTE_DEVIATION),
    }
    per_truck = (
        data.table("raw_pings")
        .groupBy("carrier_id", "truck_id")
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    driving_stats = per_truck.groupBy("carrier_id").agg(
        F.count("truck_id").alias("trucks"),
        *[F.sum(name).alias(name) for name in count_exprs]
    )
    on_time_stats = evaluate(data.star, ["shipments", "otd_pct"], by=["carrier_id"])
    return (
        data.carriers.select("carrier_id", "safety_rating")
        .join(driving_stats, "carrier_id", "left")
        .withColumn("harsh_per_1000", ratio(F.col("harsh_brakes") * 1000, "pings"))
        .join(on_time_stats, "carrier_id", "left")
        .fillna(0, ["trucks", *count_exprs, "shipments"])
    )


def _lookback_start(data: Dataset, lookback: timedelta, now: datetime | None) -> Column:
    """Return the timestamp ``lookback`` before ``now``, which defaults to the latest arrival time.

    Filters on this bound are pushed down to the scan, which skips older date partitions and row groups.
    """
    return (
        F.lit(now - lookback)
        if now
        else data.arrivals().agg(F.max("received_at") - lookback).scalar()
    )
