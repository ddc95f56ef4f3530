"""Telematics streaming pipeline::

    messages -> pings -> alerts -> notifications, alert rate, escalations
                      -> latest positions, latest arrival
             -> rejected messages

Each arrow is an independent streaming query that reads a persisted table, so an alerting failure
never blocks ping ingestion, and a restarted query resumes from its checkpoint.

Pings can arrive hours late and none may be dropped, so a watermark could never evict Spark's state.
Running aggregates are therefore stored in their output tables: each micro-batch reads and overwrites
only the affected partitions, and memory usage does not grow with history.
"""

from collections.abc import Callable, Collection, Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulhouse import schemas
from haulhouse.functions.money import zero_if_null
from haulhouse.functions.times import utc_date
from haulhouse.layers import telematics
from haulhouse.operators.joins import skew_aware_join
from haulhouse.session import cached, run_concurrently, materialize_to_parquet
from haulhouse.sources.lakehouse import Lakehouse, epoch_hour
from haulhouse.sources.tables import Table
from haulhouse.streaming.runner import run_available_now, start_streams, with_checkpoint

StreamJob = Callable[[Lakehouse, DataFrame], DataStreamWriter]


def ping_writer(lake: Lakehouse, messages: DataFrame) -> DataStreamWriter:
    """Build a writer that parses messages into the ping table, skipping invalid messages."""
    return build_parsed_ping_writer(lake, telematics.parse_messages(messages))


def build_parsed_ping_writer(lake: Lakehouse, pings: DataFrame) -> DataStreamWriter:
    """Build a writer that appends parsed pings to the ping table. Archived pings may lack a ``message_id``."""
    return with_checkpoint(lake.pings.writer(pings.to(schemas.PING)), lake, "pings")


def reject_writer(lake: Lakehouse, messages: DataFrame) -> DataStreamWriter:
    """Build a dead-letter writer for messages that yield no ping, so nothing is dropped silently."""
    return with_checkpoint(
        lake.rejects.writer(telematics.rejected_messages(messages)),
        lake,
        "rejected_messages",
    )


def alert_writer(lake: Lakehouse, pings: DataFrame) -> DataStreamWriter:
    """Build a writer that derives alerts from pings and appends them to the alert table."""
    return with_checkpoint(
        lake.alerts.writer(telematics.alerts_from(pings)), lake, "alerts"
    )


def position_writer(lake: Lakehouse, pings: DataFrame) -> DataStreamWriter:
    """Build a writer that upserts the latest position of each truck."""
    return with_checkpoint(
        pings.writeStream.foreachBatch(partial(update_positions, lake)),
        lake,
        "positions",
    )


def arrival_writer(lake: Lakehouse, pings: DataFrame) -> DataStreamWriter:
    """Build a writer that tracks the latest arrival time, so dashboard lookback windows avoid a full ping scan."""
    return with_checkpoint(
        pings.writeStream.foreachBatch(partial(update_latest_arrival, lake)),
        lake,
        "latest_arrival",
    )


def notification_writer(lake: Lakehouse, alerts: DataFrame) -> DataStreamWriter:
    """Build a writer that appends a notification per critical alert. Downstream consumers handle delivery."""
    return with_checkpoint(
        lake.notifications.writer(telematics.build_notifications(alerts)),
        lake,
        "notifications",
    )


def alert_rate_writer(lake: Lakehouse, alerts: DataFrame) -> DataStreamWriter:
    """Build a writer that maintains alert counts per carrier and five-minute bin."""
    return with_checkpoint(
        alerts.writeStream.foreachBatch(partial(update_alert_rate, lake)),
        lake,
        "alert_rate",
    )


def escalation_writer(lake: Lakehouse, alerts: DataFrame) -> DataStreamWriter:
    """Build a writer that maintains one row per carrier and sliding window above the alert threshold."""
    return with_checkpoint(
        alerts.writeStream.foreachBatch(partial(update_escalations, lake)),
        lake,
        "escalations",
    )


def start_telematics(
    lake: Lakehouse, messages: DataFrame, every: str = "5 seconds"
) -> list[StreamingQuery]:
    """Start all telematics streams and return the running queries."""
    return [
        query
        for writers in _build_writer_stages(lake, messages)
        for query in start_streams(*writers, every=every)
    ]


def run_telematics_available_now(
    lake: Lakehouse, messages: DataFrame, exclude: Collection[StreamJob] = ()
) -> None:
    """Process all available messages, then stop. The next call resumes from the checkpoints.

    Jobs listed in ``exclude`` are skipped and catch up on their next run.
    """
    for writers in _build_writer_stages(lake, messages, exclude):
        run_available_now(*writers)


def _build_writer_stages(
    lake: Lakehouse, messages: DataFrame, exclude: Collection[StreamJob] = ()
) -> Iterator[list[DataStreamWriter]]:
    """Yield the writers by stage. Each downstream stage reads a table written by the previous stage."""

    def build_writers(source: DataFrame, *jobs: StreamJob) -> list[DataStreamWriter]:
        return [job(lake, source) for job in jobs if job not in exclude]

    yield build_writers(messages, ping_writer, reject_writer)
    yield build_writers(
        lake.pings.follow(), alert_writer, position_writer, arrival_writer
    )
    yield build_writers(
        lake.alerts.follow(), notification_writer, alert_rate_writer, escalation_writer
    )


def truck_summary(lake: Lakehouse) -> DataFrame:
    """Return each truck's ping, alert and notification counts with its latest position."""
    feeds = {
        "pings": lake.pings,
        "alerts": lake.alerts,
        "notifications": lake.notifications,
    }
    tagged_feeds = [
        feed.read().select("truck_id", F.lit(name).alias("feed"))
        for name, feed in feeds.items()
    ]
    count_exprs = [F.count_if(F.col("feed") == name).alias(name) for name in feeds]
    truck_counts = (
        reduce(DataFrame.unionByName, tagged_feeds)
        .groupBy("truck_id")
        .agg(*count_exprs)
    )
    return skew_aware_join(
        truck_counts,
        lake.positions.read().select("truck_id", "ts", "lat", "lon"),
        "truck_id",
        null_safe=True,
    )


def compact_feeds(lake: Lakehouse) -> dict[str, list[str]]:
    """Compact each feed's closed days and return the compacted days by feed. Safe while streams are running."""
    feeds = lake.feeds()
    return dict(
        zip(
            feeds,
            run_concurrently(lake.spark, *[feed.compact for feed in feeds.values()]),
        )
    )


def carrier_summary(lake: Lakehouse) -> DataFrame:
    """Return each carrier's ping counts for closed days and the latest arrival day, plus its alert count."""
    daily_counts = materialize_to_parquet(
        lake.pings.read()
        .groupBy("carrier_id", utc_date("received_at").alias("day"))
        .count()
    )
    flagged_counts = daily_counts.withColumn(
        "open", F.col("day") == daily_counts.agg(F.max("day")).scalar()
    )
    ping_counts = flagged_counts.groupBy("carrier_id").agg(
        F.sum(F.when(F.col("open"), 0).otherwise(F.col("count"))).alias("closed_pings"),
        F.sum(F.when(F.col("open"), F.col("count")).otherwise(0)).alias("open_pings"),
    )
    alert_counts = (
        lake.alerts.read().groupBy("carrier_id").agg(F.count("*").alias("alerts"))
    )
    return skew_aware_join(
        ping_counts, alert_counts, "carrier_id", null_safe=True
    ).fillna(0, ["alerts"])


def update_positions(lake: Lakehouse, pings: DataFrame, batch_id: int) -> None:
    """Upsert a micro-batch into the positions table. Keeping the latest row is idempotent, so retries are safe."""
    lake.positions.update(pings)


def update_latest_arrival(lake: Lakehouse, pings: DataFrame, batch_id: int) -> None:
    """Update the stored maximum ``received_at`` from a micro-batch."""
    arrival_times = lake.latest_arrival.read().unionByName(pings.select("received_at"))
    lake.latest_arrival.replace(
        arrival_times.agg(F.max("received_at").alias("received_at"))
    )


def update_alert_rate(lake: Lakehouse, alerts: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the alert rate table, updating earlier bins for late-arriving alerts."""
    _merge_batch_counts(lake.alert_rate, telematics.count_alerts(alerts), batch_id)


def update_escalations(lake: Lakehouse, alerts: DataFrame, batch_id: int) -> None:
    """Merge a micro-batch into the per-minute counts and recompute the affected windows.

    Affected windows start in an updated hour or the preceding one, and may extend into the next hour.
    """
    batch_hours = _merge_batch_counts(
        lake.alert_minutes, telematics.count_alerts(alerts, minutes=1), batch_id
    )
    if batch_hours:
        affected_hours = {hour - offset for hour in batch_hours for offset in (0, 1)}
        minute_counts = lake.alert_minutes.read(
            [str(hour + offset) for hour in affected_hours for offset in (0, 1)]
        )
        escalations = telematics.detect_escalations(minute_counts).filter(
            epoch_hour("window_start").isin(affected_hours)
        )
        lake.escalations.replace(escalations, partitions=list(map(str, affected_hours)))


def _merge_batch_counts(
    table: Table, batch_counts: DataFrame, batch_id: int
) -> list[int]:
    """Add a micro-batch's counts to the stored totals exactly once and return the epoch hours it covers.

    Every rewritten row stores the batch ID, so a retry does not double-count.
    """
    with cached(batch_counts) as counts:
        batch_hours = counts.agg(F.collect_set(epoch_hour("bin_start"))).first()[0]
        if batch_hours:
            partitions = list(map(str, batch_hours))
            new_counts = counts.withColumnRenamed("alerts", "added")
            combined = table.read(partitions).unionByName(
                new_counts, allowMissingColumns=True
            )
            increment = F.when(F.max("batch_id") == batch_id, 0).otherwise(
                zero_if_null(F.sum("added"))
            )
            totals = combined.groupBy("carrier_id", "bin_start").agg(
                (zero_if_null(F.sum("alerts")) + increment).alias("alerts")
            )
            table.replace(totals.withColumn("batch_id", F.lit(batch_id)), partitions)
    return batch_hours
