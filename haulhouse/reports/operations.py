"""Platform monitoring reports: pending data, run history and quality gate results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.functions.money import zero_if_null
from haulhouse.functions.times import HOUR, floor_timestamp, utc_date
from haulhouse.layers import quality, silver
from haulhouse.plans import control
from haulhouse.plans.runs import DQ_FAILED, FAILED, SUCCEEDED
from haulhouse.sources.lakehouse import Lakehouse

# Dispatchers expect to be notified of an excursion within a minute.
PROMPT_SECONDS = 60

_QUARANTINE_REASONS = ("invalid_weight", "unknown_carrier")


def active_sources(
    spark: SparkSession,
    location: str,
    table_filters: Sequence[str] = (control.ALL_SOURCES, "shipments"),
) -> DataFrame:
    """Return the sources that a run would load for each table filter, with their load order."""
    sources = open_dataset(spark, location).table("ingestion_control").distinct()
    sources_by_filter = sources.withColumn(
        "table_filter", F.explode(F.lit(list(table_filters)))
    )
    load_order = (
        F.dense_rank()
        .over(Window.partitionBy("table_filter").orderBy("priority"))
        .alias("load_order")
    )
    output_cols = sources.drop("is_active", "priority").columns
    return sources_by_filter.filter(control.is_selected(F.col("table_filter"))).select(
        "table_filter", load_order, *output_cols
    )


def shipments_since_watermark(spark: SparkSession, location: str) -> DataFrame:
    """Return bronze shipments picked up after the stored watermark, converted to silver types."""
    data = open_dataset(spark, location)
    versions = silver.convert_shipments(data.table("raw_shipments"))
    return control.filter_after_watermark(
        versions, "pickup_ts", data.table("ingestion_control"), "shipments"
    )


def run_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the run log as one row per run.

    A run succeeds only if every step succeeded. An interrupted run with no failed steps is ``Unknown``.
    """
    step_count = F.count("*")
    failure_count = F.count_if(F.col("status").isin(FAILED, DQ_FAILED))
    all_succeeded = F.count_if(F.col("status") == SUCCEEDED) == step_count
    run_log = open_dataset(spark, location).table("run_log").distinct()
    return run_log.groupBy("run_id").agg(
        F.min("load_date").alias("load_date"),
        F.min("started_utc").alias("started_utc"),
        F.max("ended_utc").alias("ended_utc"),
        step_count.alias("logged_steps"),
        failure_count.alias("failed_steps"),
        zero_if_null(F.sum("rows_loaded")).alias("rows_loaded"),
        F.when(failure_count > 0, FAILED)
        .when(all_succeeded, SUCCEEDED)
        .otherwise("Unknown")
        .alias("outcome"),
    )


def quality_history(spark: SparkSession, location: str) -> DataFrame:
    """Replay the daily quality gate for every date from the first landing date to the last, in one pass."""
    data = open_dataset(spark, location)
    bronze = data.table("raw_shipments")
    load_dates = bronze.select(
        F.explode(F.sequence(F.min("landing_date"), F.max("landing_date"))).alias(
            "load_date"
        )
    )
    return quality.build_daily_quality_history(
        silver.build_all_daily_batches(bronze, data.table("raw_carriers")), load_dates
    )


def quarantine_trend(spark: SparkSession, location: str) -> DataFrame:
    """Count quarantined shipments per load date and reason, with their share of the batch, to track source quality."""
    data = open_dataset(spark, location)
    batches = silver.build_all_daily_batches(
        data.table("raw_shipments"), data.table("raw_carriers")
    )
    counts = batches.groupBy("load_date", silver.QUARANTINE_REASON_COL).agg(
        F.count("*").alias("quarantined")
    )
    with_batch_size = counts.withColumn(
        "batch_rows", F.sum("quarantined").over(Window.partitionBy("load_date"))
    )
    return silver.filter_quarantined_rows(with_batch_size).withColumn(
        "quarantine_share", F.col("quarantined") / F.col("batch_rows")
    )


def load_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the latest recorded quality gate result and quarantined row counts for each lakehouse load.

    :func:`quality_history` and :func:`quarantine_trend` replay the rules on bronze; this reads only what the
    jobs stored. A load that skipped the quality gate, such as a catch-up, has 0 ``attempts`` and a null result.
    """
    lake = Lakehouse(spark, location)
    checks_by_attempt = lake.quality_results.read().groupBy(
        "load_id", "load_date", "checked_utc", "gate_passed"
    )
    attempts_by_load = checks_by_attempt.agg(_collect_failed_checks()).groupBy(
        "load_id", "load_date"
    )
    latest_result = F.max_by(F.struct("gate_passed", "failed_checks"), "checked_utc")
    gate_results = attempts_by_load.agg(
        F.count("*").alias("attempts"), latest_result.alias("last")
    )
    quarantine_counts = _count_quarantined_by(lake, "load_id", "load_date")
    loads = gate_results.join(
        quarantine_counts, ["load_id", "load_date"], "full"
    ).fillna(0, ["attempts", *_QUARANTINE_REASONS])
    return loads.select(
        "load_id", "load_date", "attempts", "last.*", *_QUARANTINE_REASONS
    )


def operations_report(spark: SparkSession, location: str) -> DataFrame:
    """Return total and failed run counts per load date, with the results of the latest run.

    Reads only the lakehouse's run log, quarantine and quality results. A run is included if it ingested shipments
    or ran the quality gate. A run that skipped the gate has 0 rows in scope, no failed checks and a null ``gate_passed``.
    """
    lake = Lakehouse(spark, location)
    is_shipment_ingest = (F.col("job_name") == "ingest") & (
        F.col("table_name") == "shipments"
    )
    runs = (
        lake.run_log.read()
        .groupBy("load_date", "run_id")
        .agg(
            F.min("started_utc").alias("started"),
            F.bool_or(F.col("status").isin(FAILED, DQ_FAILED)).alias("failed"),
            F.sum(F.when(is_shipment_ingest, F.col("rows_loaded"))).alias(
                "rows_loaded"
            ),
            F.bool_or(is_shipment_ingest | (F.col("job_name") == "quality_gate")).alias(
                "counts"
            ),
        )
    )
    per_load_date = (
        runs.filter("counts")
        .groupBy("load_date")
        .agg(
            F.count("*").alias("runs"),
            F.count_if("failed").alias("failed_runs"),
            F.max(F.struct("started", "run_id", "rows_loaded")).alias("latest"),
        )
    )
    gate_results = (
        lake.quality_results.read()
        .groupBy("run_id")
        .agg(
            F.max("rows_in_scope").alias("rows_in_scope"),
            F.bool_and("passed").alias("gate_passed"),
            _collect_failed_checks(),
        )
    )
    latest_runs = per_load_date.select(
        "load_date", "runs", "failed_runs", "latest.run_id", "latest.rows_loaded"
    )
    report = latest_runs.join(
        _count_quarantined_by(lake, "run_id"), "run_id", "left"
    ).join(gate_results, "run_id", "left")
    return report.drop("run_id").fillna(0).fillna("")


def _collect_failed_checks() -> Column:
    check_names = F.collect_set(F.when(~F.col("passed"), F.col("check_name")))
    return F.array_join(F.sort_array(check_names), ",").alias("failed_checks")


def _count_quarantined_by(lake: Lakehouse, *keys: str) -> DataFrame:
    count_exprs = [
        F.count_if(F.col(silver.QUARANTINE_REASON_COL) == reason).alias(reason)
        for reason in _QUARANTINE_REASONS
    ]
    return lake.quarantine.read().groupBy(*keys).agg(*count_exprs)


def late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Return load dates that need a backfill, counting shipments the daily load missed separately from resent ones."""
    versions = silver.convert_shipments(
        open_dataset(spark, location).table("raw_shipments")
    )
    with_load_date = versions.withColumn("load_date", utc_date("pickup_ts"))
    delay_days = F.datediff("landing_date", "load_date")
    per_shipment = with_load_date.groupBy("load_date", "shipment_id").agg(
        F.count_if(delay_days > 0).alias("late_rows"),
        F.max(delay_days).alias("delay"),
        (F.min(delay_days) <= 0).alias("resent"),
    )
    has_shipment_id = F.isnotnull("shipment_id")
    return (
        per_shipment.filter("late_rows > 0")
        .groupBy("load_date")
        .agg(
            F.sum("late_rows").alias("late_rows"),
            F.count_if(has_shipment_id & ~F.col("resent")).alias("missed_shipments"),
            F.count_if(has_shipment_id & F.col("resent")).alias("resent_shipments"),
            F.max("delay").alias("max_delay_days"),
        )
    )


def rejected_messages(spark: SparkSession, location: str) -> DataFrame:
    """Return rejected telematics messages with the rejection reason, to help trace faulty devices."""
    return open_dataset(spark, location).rejects


def feed_latency(spark: SparkSession, location: str) -> DataFrame:
    """Summarize ping latency per carrier and arrival hour. Ping latency is a lower bound on alert latency."""
    delay_seconds = F.unix_seconds("received_at") - F.unix_seconds("ts")
    pings = open_dataset(spark, location).table("raw_pings")
    return pings.groupBy(
        "carrier_id", floor_timestamp("received_at", HOUR).alias("hour_start")
    ).agg(
        F.count("*").alias("pings"),
        F.count_if(delay_seconds.between(0, PROMPT_SECONDS)).alias("prompt"),
        F.count_if(delay_seconds > PROMPT_SECONDS).alias("delayed"),
        F.count_if(delay_seconds < 0).alias("clock_ahead"),
        F.count_if(delay_seconds.isNull()).alias("undated"),
        F.max(delay_seconds).alias("max_delay_seconds"),
    )
