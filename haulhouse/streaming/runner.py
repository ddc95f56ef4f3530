"""Helpers for running streaming queries with available-now or processing-time triggers."""

from collections.abc import Iterable
from contextlib import ExitStack

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulhouse.sources.lakehouse import Lakehouse


def with_checkpoint(
    writer: DataStreamWriter, lake: Lakehouse, name: str
) -> DataStreamWriter:
    """Set a dedicated checkpoint location so the query can stop, fail and resume independently."""
    return writer.option("checkpointLocation", lake.stream_checkpoint(name))


def run_available_now(*writers: DataStreamWriter) -> None:
    """Run streaming queries concurrently until all available input is processed."""
    await_all([writer.trigger(availableNow=True).start() for writer in writers])


def start_streams(
    *writers: DataStreamWriter, every: str = "5 seconds"
) -> list[StreamingQuery]:
    """Start streaming queries with a processing-time trigger. They run until stopped."""
    return [writer.trigger(processingTime=every).start() for writer in writers]


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate. A query failure is raised only after the others have finished."""
    with ExitStack() as stack:
        for query in queries:
            stack.callback(query.awaitTermination)
