"""Run individual telematics streams over an extract with an available-now trigger.

Each function writes its table and checkpoint to the lakehouse at ``lake_root`` (a temporary one
by default) and returns the table. Calling it again with the same root resumes from the checkpoint
and processes only the files added to the extract since.
"""

from pyspark.sql import DataFrame, SparkSession

from haulhouse.layers.telematics import alerts_from
from haulhouse.sources.extracts import read_extract_stream
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.streaming import fleet
from haulhouse.streaming.runner import run_available_now


def stream_ping_ingest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Parse the JSON feed into typed pings. Invalid messages never fail the stream."""
    lake = Lakehouse.at(spark, lake_root)
    run_available_now(
        fleet.ping_writer(lake, read_extract_stream(spark, data_dir, "ping_messages"))
    )
    return lake.pings.read()


def stream_alerts(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Derive temperature, braking and route alerts from pings."""
    lake = Lakehouse.at(spark, lake_root)
    run_available_now(
        fleet.alert_writer(lake, read_extract_stream(spark, data_dir, "raw_pings"))
    )
    return lake.alerts.read()


def stream_latest_position(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain each truck's latest position and readings for the live map."""
    lake = Lakehouse.at(spark, lake_root)
    run_available_now(
        fleet.position_writer(lake, read_extract_stream(spark, data_dir, "raw_pings"))
    )
    return lake.positions.read()


def stream_critical_notifications(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write alerts, then stream from the alert table to create a notification per critical alert."""
    lake = Lakehouse.at(spark, lake_root)
    run_available_now(
        fleet.alert_writer(lake, read_extract_stream(spark, data_dir, "raw_pings"))
    )
    run_available_now(fleet.notification_writer(lake, lake.alerts.follow()))
    return lake.notifications.read()


def stream_alert_rate(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Maintain alert counts per carrier in five-minute bins, including arbitrarily late alerts."""
    lake = Lakehouse.at(spark, lake_root)
    run_available_now(
        fleet.alert_rate_writer(
            lake, alerts_from(read_extract_stream(spark, data_dir, "raw_pings"))
        )
    )
    return lake.alert_rate.read().drop("batch_id")


def stream_escalations(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Escalate when a carrier has more than five alerts within ten minutes."""
    lake = Lakehouse.at(spark, lake_root)
    run_available_now(
        fleet.escalation_writer(
            lake, alerts_from(read_extract_stream(spark, data_dir, "raw_pings"))
        )
    )
    return lake.escalations.read()
