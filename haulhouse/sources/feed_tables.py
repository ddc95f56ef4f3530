"""Append-only tables written by one stream and consumed by others.

A feed has two parts. Spark's file sink commits each batch exactly once to the *journal*, as small files
partitioned by day and batch. Compaction copies closed days into the *archive*, a table of well-sized files that
tracks the last archived batch of each day. Batch reads union the archive with the journal's later batches.

Streaming consumers read only the journal, which compaction never modifies. They therefore see each row once,
and compaction can run as a separate job alongside the streams.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from haulhouse import schemas
from haulhouse.functions.times import utc_date
from haulhouse.session import create_small_dataframe
from haulhouse.sources.contents import Segment
from haulhouse.sources.feeds import read_file_stream
from haulhouse.sources.files import Folder
from haulhouse.sources.tables import UNDATED_PARTITION, Table

# Partition name suffix for rows whose event date is later than their partition date, e.g. due to clock skew.
_AHEAD = "-ahead"


@dataclass(frozen=True)
class FeedTable:
    """An append-only table partitioned by the UTC date of ``day_column`` and queried by ``time_column``.

    A batch's ID is its start timestamp, which Spark preserves on retry. The writing application's clock
    must therefore not be set back past the start of its previous batch.
    """

    folder: Folder
    schema: StructType
    day_column: str = "ts"
    time_column: str = "ts"

    @cached_property
    def archive(self) -> Table:
        """The table of compacted days. Concurrent compactions are not supported."""
        archive_schema = schemas.columns(self.schema, batch=schemas.LONG)
        return Table(
            self.folder,
            archive_schema,
            self._partition,
            (self.time_column,),
            key="batch",
        )

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return an unstarted writer that appends a stream to the feed."""
        batch_id = F.unix_millis(F.current_timestamp())
        journal_df = df.select(
            *self.schema.names, self._partition().alias("day"), batch_id.alias("batch")
        )
        return (
            journal_df.writeStream.format("parquet")
            .partitionBy("day", "batch")
            .option("path", self._journal.path)
        )

    def read(self, after: Column | None = None) -> DataFrame:
        """Read the committed rows. If ``after`` is set, return only later rows and prune earlier partitions."""
        archived_segments = self.archive.contents.read()
        df = self._journal_beyond(archived_segments)
        if after is not None:
            start_date = utc_date(after).cast("string")
            df = df.filter((F.col("day") >= start_date) | F.col("day").endswith(_AHEAD))
            if archived_segments:
                start_partition = (
                    self.folder.spark.range(1).select(start_date).first()[0]
                    or UNDATED_PARTITION
                )
                archived_segments = [
                    segment
                    for segment in archived_segments
                    if segment.partition >= start_partition
                    or segment.partition.endswith(_AHEAD)
                ]
        if archived_segments:
            df = df.drop("day").unionByName(
                self.archive.read_segments(archived_segments)
            )
        df = df.select(*self.schema.names)
        return df if after is None else df.filter(F.col(self.time_column) > after)

    def follow(self) -> DataFrame:
        """Stream the committed rows from the start of the journal."""
        self._journal.create()
        return read_file_stream(
            self.folder.spark, self._journal.path, self._journal_schema
        ).drop("day", "batch")

    def compact(self) -> list[str]:
        """Compact the unarchived rows of closed days into well-sized files, and return those days.

        A day is closed once a row for a later day is stored. Its existing archive files are read and
        rewritten only if they are small. The result is committed atomically.
        """
        archived_segments = self.archive.contents.read()
        day_by_partition = {
            partition: partition.removesuffix(_AHEAD)
            for partition in self._partitions_beyond(archived_segments)
        }
        open_day = max(
            set(day_by_partition.values()) - {UNDATED_PARTITION}, default=None
        )
        closed_partitions = [
            partition for partition, day in day_by_partition.items() if day != open_day
        ]
        if closed_partitions:
            unarchived_df = (
                self._journal_beyond(archived_segments)
                .filter(F.col("day").isin(closed_partitions))
                .drop("day")
            )
            partitions_to_rewrite = [
                partition
                for partition in closed_partitions
                if self._in_small_files(partition, archived_segments)
            ]
            self.archive.replace(
                self.archive.read(partitions_to_rewrite).unionByName(unarchived_df),
                partitions_to_rewrite,
            )
        return sorted({day_by_partition[partition] for partition in closed_partitions})

    def absorbed(self) -> list[str]:
        """List the archived journal directories. Only streaming consumers that have yet to process them need them."""
        last_batches = _get_last_archived_batches(self.archive.contents.read())
        last_batch_by_dir = {
            self._journal / f"day={partition}": last_batch
            for partition, last_batch in last_batches.items()
        }
        return sorted(
            (day_dir / name).path
            for day_dir, last_batch in last_batch_by_dir.items()
            for name in day_dir.names()
            if name.startswith("batch=")
            and int(name.removeprefix("batch=")) <= last_batch
        )

    @property
    def _journal(self) -> Folder:
        return self.folder / "journal"

    @property
    def _journal_schema(self) -> StructType:
        return schemas.columns(self.schema, day=schemas.TEXT, batch=schemas.LONG)

    def _partition(self) -> Column:
        day = utc_date(self.day_column)
        suffix = F.when(utc_date(self.time_column) > day, _AHEAD).otherwise("")
        return F.coalesce(
            F.concat(day.cast("string"), suffix), F.lit(UNDATED_PARTITION)
        )

    def _in_small_files(
        self, partition: str, archived_segments: Sequence[Segment]
    ) -> bool:
        """Check whether a partition's files are small on average, so late data cannot accumulate in small files."""
        segment_dirs = [
            self.folder / segment.name
            for segment in archived_segments
            if segment.partition == partition
        ]
        file_count = sum(
            segment_dir.count_matches("*.parquet") for segment_dir in segment_dirs
        )
        return sum(
            segment_dir.size() for segment_dir in segment_dirs
        ) < file_count * _get_small_partition_bytes(self.folder.spark)

    def _journal_beyond(self, archived_segments: Sequence[Segment]) -> DataFrame:
        """Read the committed journal batches not in ``archived_segments``. Files of archived batches are pruned."""
        if not self._journal.exists():
            return create_small_dataframe(self.folder.spark, [], self._journal_schema)
        return _filter_unarchived(
            self.folder.spark.read.schema(self._journal_schema).parquet(
                self._journal.path
            ),
            archived_segments,
        )

    def _partitions_beyond(self, archived_segments: Sequence[Segment]) -> list[str]:
        """List the partitions of :meth:`_journal_beyond` from the committed file paths, without opening the files."""
        if not self._journal.exists():
            return []
        files_df = self.folder.spark.read.format("binaryFile").load(self._journal.path)
        if "day" not in files_df.columns:
            return []
        unarchived_df = _filter_unarchived(
            files_df.withColumn("day", F.col("day").cast("string")), archived_segments
        )
        return unarchived_df.agg(F.collect_set("day")).first()[0]


def _get_small_partition_bytes(spark: SparkSession) -> float:
    """Return the size in bytes below which AQE merges a partition when rebalancing a write."""
    parse_bytes = getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes
    target_bytes = parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return target_bytes * float(
        spark.conf.get("spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor")
    )


def _get_last_archived_batches(archived_segments: Sequence[Segment]) -> dict[str, int]:
    """Return the highest archived batch ID of each partition, across all of its segments."""
    return dict(
        sorted(
            (segment.partition, int(segment.highest)) for segment in archived_segments
        )
    )


def _filter_unarchived(
    journal_df: DataFrame, archived_segments: Sequence[Segment]
) -> DataFrame:
    """Keep the journal rows or files whose ``batch`` is later than the last archived batch of their ``day``."""
    if not archived_segments:
        return journal_df
    last_batches_sql = ", ".join(
        f"'{partition}', {last_batch}L"
        for partition, last_batch in _get_last_archived_batches(
            archived_segments
        ).items()
    )
    return journal_df.filter(
        f"batch > coalesce(try_element_at(map({last_batches_sql}), day), -1)"
    )
