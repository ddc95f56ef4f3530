"""Partitioned Parquet tables: read, append, overwrite and merge.

Each write runs one Spark job into a new directory, which :class:`TableSnapshot` then commits. Writes are therefore
atomic, concurrent readers are unaffected, and a job can read the rows it is overwriting.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from haulhouse import schemas
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.versions import get_latest_records, upsert
from haulhouse.session import create_small_dataframe
from haulhouse.sources.contents import PARTITION_COLUMN, TableSnapshot, Segment
from haulhouse.sources.feeds import read_file_stream
from haulhouse.sources.files import Folder

T = TypeVar("T")

# Partition for rows with a missing or unparseable date.
UNDATED_PARTITION = "undated"

_HELD_BACK = "held-back"

# Footers are read sequentially, so writes with more files than this compute statistics with a Spark job instead.
MAX_FOOTERS = 1_000

# Key types whose ordering and string format are the same in Parquet statistics and in Spark.
_FOOTER_STATS_TYPES = (schemas.TEXT, schemas.LONG)


@dataclass(frozen=True)
class MergeResult:
    """Counts of the rows inserted and updated by a merge."""

    inserted: int
    updated: int


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files that supports one writer at a time.

    ``partitioning`` computes each row's partition directory name, which is not a table column.
    ``sort_by`` sorts each file to enable data skipping on Parquet statistics. Without a ``schema``,
    the table uses the columns of the written data. A table with a ``key`` records the row count and
    key range of each segment, so that key-based updates read only the relevant directories.
    """

    folder: Folder
    schema: StructType | None
    partitioning: Callable[[], Column] | None = None
    sort_by: tuple[str, ...] = ()
    key: str | None = None

    @property
    def spark(self) -> SparkSession:
        """The session that reads and writes the table."""
        return self.folder.spark

    @cached_property
    def contents(self) -> TableSnapshot:
        """The snapshot that lists the table's data directories."""
        return TableSnapshot(self.folder)

    def exists(self) -> bool:
        """Return whether the table has ever been written, even with no rows."""
        return self.contents.exists()

    def partitions(self) -> set[str]:
        """Return the names of the existing partitions."""
        return {segment.partition for segment in self.contents.read()}

    def row_count(self) -> int:
        """Return the row count without opening data files. Requires a table with a key."""
        return sum(segment.rows for segment in self.contents.read())

    def fingerprints(self) -> dict[str, str]:
        """Map each partition to a version that changes whenever it is written. No data files are listed or opened."""
        return {segment.partition: segment.version for segment in self.contents.read()}

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        return self._scan(self._segments(partitions))

    def read_segments(self, segments: Collection[Segment]) -> DataFrame:
        """Read segments previously obtained from :attr:`contents`, regardless of later commits."""
        return self._scan(segments)

    def path_pattern(self) -> str | None:
        """Return a glob matching exactly the current data directories, or None if there are none."""
        segment_names = ",".join(segment.name for segment in self._segments())
        return f"{self.folder.literal}/{{{segment_names}}}" if segment_names else None

    def follow(self) -> DataFrame:
        """Stream the rows of every file added to the table. Rewritten partitions are re-emitted in full."""
        return read_file_stream(
            self.spark, f"{self.folder.literal}/v-*/{PARTITION_COLUMN}=*", self.schema
        )

    def partitions_holding(self, keys_df: DataFrame, key: str) -> set[str]:
        """Return the partitions containing any ``key`` value in ``keys_df``. Only the key column is read."""
        matched_df = skew_aware_join(
            self._scan_placed(self._segments()).select(key, PARTITION_COLUMN),
            keys_df,
            key,
            "left_semi",
        )
        return set(matched_df.agg(F.collect_set(PARTITION_COLUMN)).first()[0])

    def append(self, df: DataFrame) -> int:
        """Append ``df`` and return the number of rows written."""
        return self._exchange([], self._placed(df))

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> int:
        """Overwrite the table, or the given partitions, with ``df`` and return the number of rows written.

        With ``partitions``, all other partitions keep their rows, and rows of ``df`` that belong to them are appended.
        """
        return self._exchange(self._segments(partitions), self._placed(df))

    def replace_except(
        self, df: DataFrame, is_excluded: Column, on_excluded: Callable[[DataFrame], T]
    ) -> tuple[int, T]:
        """Like :meth:`replace`, but route rows matching ``is_excluded`` to ``on_excluded``, with all their columns.

        ``df`` is computed and written only once. Returns the table's new row count and the callback's result.
        """
        new_segments, _ = self._write(
            df.withColumn(
                PARTITION_COLUMN,
                F.when(is_excluded, _HELD_BACK).otherwise(self._partition()),
            )
        )
        excluded_segments = [
            segment for segment in new_segments if segment.partition == _HELD_BACK
        ]
        callback_result = on_excluded(self._scan(excluded_segments, df.schema))
        self.contents.publish(
            [segment for segment in new_segments if segment not in excluded_segments]
        )
        for segment in excluded_segments:
            (self.folder / segment.name).remove()
        return self.row_count(), callback_result

    def replace_key(self, df: DataFrame, value: object) -> int:
        """Replace the existing rows whose key equals ``value`` with ``df`` and return the row count of ``df``."""
        key_str = str(value)
        candidates = [
            seg
            for seg in self._segments()
            if seg.lowest is not None and seg.lowest <= key_str <= seg.highest
        ]
        if not candidates:
            return self.append(df)
        retained_df = self._scan_placed(candidates).filter(
            ~F.col(self.key).eqNullSafe(value)
        )
        retained_count = retained_df.count()
        return (
            self._exchange(
                candidates,
                retained_df.unionByName(self._placed(df), allowMissingColumns=True),
            )
            - retained_count
        )

    def merge(self, updates_df: DataFrame) -> MergeResult:
        """Upsert ``updates_df``, which must have one row per key.

        Null keys never match. Only partitions that contain an updated key or receive a row are
        rewritten. ``updates_df`` is read three times, so it should be staged or cached.
        """
        source_df = self._placed(updates_df)
        affected_segments, source_count, matched_count = self._reach(
            source_df, null_safe=False, count_all=True
        )
        self._exchange(
            affected_segments,
            upsert(self._scan_placed(affected_segments), source_df, self.key),
        )
        return MergeResult(source_count - matched_count, matched_count)

    def merge_newest(self, updates_df: DataFrame, order_by: str) -> None:
        """Like :meth:`merge`, but allow duplicate keys and keep the latest existing or incoming row by ``order_by``.

        Key matching is null-safe, so the merge is idempotent.
        """
        source_df = self._placed(updates_df)
        affected = (
            self._reach(source_df, null_safe=True, count_all=False)[0]
            if self._segments()
            else []
        )
        self._exchange(
            affected,
            get_latest_records(
                self._scan_placed(affected).unionByName(source_df), [self.key], order_by
            ),
        )

    def _reach(
        self, source_df: DataFrame, null_safe: bool, count_all: bool
    ) -> tuple[list[Segment], int, int]:
        """Return the segments a merge must rewrite, the source row count and the count of matched existing rows.

        A key may have moved to another partition, so the key column is scanned in the segments whose
        key range covers a source key. Partitions that receive a row are rewritten regardless of
        matches, so their matches are only scanned and counted when ``count_all`` is set.
        """
        key, segments = self.key, self._segments()
        bounded_segments = [
            segment for segment in segments if segment.lowest is not None
        ]
        source_count, null_key_count, target_partitions, candidate_indices = (
            source_df.agg(
                F.count("*"),
                F.count_if(F.isnull(key)),
                F.collect_set(PARTITION_COLUMN),
                F.collect_set(_find_candidate_segments(key, bounded_segments)),
            ).first()
        )
        candidates = {
            bounded_segments[index]
            for indices in candidate_indices
            for index in indices
        }
        candidates |= {
            segment
            for segment in segments
            if null_safe and null_key_count and segment.null_keys
        }
        if not count_all:
            candidates = {
                segment
                for segment in candidates
                if segment.partition not in target_partitions
            }
        matched_count, matched_partitions = 0, []
        if candidates:
            candidate_keys_df = self._scan_placed(candidates).select(
                key, PARTITION_COLUMN
            )
            matched_df = skew_aware_join(
                candidate_keys_df,
                source_df.select(key).distinct(),
                key,
                "left_semi",
                null_safe,
            )
            matched_count, matched_partitions = matched_df.agg(
                F.count("*"), F.collect_set(PARTITION_COLUMN)
            ).first()
        affected_partitions = {*target_partitions, *matched_partitions}
        return (
            [
                segment
                for segment in segments
                if segment.partition in affected_partitions
            ],
            source_count,
            matched_count,
        )

    def _segments(self, partitions: Collection[str] | None = None) -> list[Segment]:
        for name in partitions or ():
            if "/" in name:
                raise ValueError(f"not a partition name: {name!r}")
        return [
            segment
            for segment in self.contents.read()
            if partitions is None or segment.partition in partitions
        ]

    def _partition(self) -> Column:
        return self.partitioning() if self.partitioning else F.lit("all")

    def _placed(self, df: DataFrame) -> DataFrame:
        """Conform ``df`` to the table schema, if any, and add the partition column."""
        return (df.to(self.schema) if self.schema else df).withColumn(
            PARTITION_COLUMN, self._partition()
        )

    def _scan(
        self, segments: Collection[Segment], schema: StructType | None = None
    ) -> DataFrame:
        schema = schema or self.schema
        if not segments:
            return create_small_dataframe(self.spark, [], schema or schemas.PROVENANCE)
        reader = (
            self.spark.read.schema(schema)
            if schema
            else self.spark.read.option("mergeSchema", True)
        )
        return reader.parquet(
            *[(self.folder / segment.name).literal for segment in segments]
        )

    def _scan_placed(self, segments: Collection[Segment]) -> DataFrame:
        """Read segments with the partition column taken from the file path, since the partitioning may have changed."""
        partition = F.substring_index(
            F.substring_index("_metadata.file_path", f"/{PARTITION_COLUMN}=", -1),
            "/",
            1,
        )
        return self._scan(segments).withColumn(
            PARTITION_COLUMN, partition if segments else F.lit("")
        )

    def _exchange(self, old: Sequence[Segment], partitioned_df: DataFrame) -> int:
        """Write ``partitioned_df``, commit it in place of the ``old`` segments and return its row count."""
        (new_segments, row_count), replaced_segments = self._write(partitioned_df), set(
            old
        )
        self.contents.publish(
            [
                segment
                for segment in self._segments()
                if segment not in replaced_segments
            ]
            + new_segments
        )
        return row_count

    def _write(self, partitioned_df: DataFrame) -> tuple[list[Segment], int]:
        version = self.contents.new_version()
        observation = Observation()
        (
            self._spread(partitioned_df)
            .observe(
                observation,
                F.expr("count(*) AS rows"),
                F.expr(f"collect_set({PARTITION_COLUMN}) AS partitions"),
            )
            .sortWithinPartitions(PARTITION_COLUMN, *self.sort_by)
            .write.parquet((self.folder / version).path, partitionBy=PARTITION_COLUMN)
        )
        new_segments = [
            Segment(partition, version)
            for partition in sorted(observation.get["partitions"])
        ]
        if self.key and new_segments:
            new_segments = self._measured(
                new_segments, partitioned_df.schema[self.key].dataType
            )
        return new_segments, observation.get["rows"]

    def _measured(
        self, segments: Sequence[Segment], key_type: DataType
    ) -> list[Segment]:
        """Return one write's segments with row counts and key ranges, from Parquet footers if possible, else a scan."""
        version = segments[0].version
        if (
            key_type in _FOOTER_STATS_TYPES
            and (self.folder / version).count_matches("*/*.parquet") <= MAX_FOOTERS
        ):
            footer_stats = {
                segment.partition: (self.folder / segment.name).footer_figures(self.key)
                for segment in segments
            }
            if all(footer_stats.values()):
                return [
                    Segment(partition, version, *stats)
                    for partition, stats in footer_stats.items()
                ]
        bounds = [agg_fn(self.key).cast("string") for agg_fn in (F.min, F.max)]
        stats_df = (
            self._scan_placed(segments)
            .groupBy(PARTITION_COLUMN)
            .agg(F.count("*"), *bounds, F.count_if(F.isnull(self.key)))
        )
        return [
            Segment(partition, version, *stats)
            for partition, *stats in sorted(stats_df.collect())
        ]

    def _spread(self, df: DataFrame) -> DataFrame:
        """Rebalance for well-sized output files, coalescing small partitions and splitting skewed ones."""
        return (
            df.hint("rebalance", PARTITION_COLUMN)
            if self.partitioning
            else df.hint("rebalance")
        )


class MetadataTable(Table):
    """A pipeline metadata table. Writes have one row per source, check or partition and are coalesced to one file."""

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.coalesce(1)


@dataclass(frozen=True)
class MergeOnReadTable:
    """A merge-on-read table of the latest row per ``key``, where an update writes only the keys it contains.

    Updates are appended and deduplicated on read. Every ``compact_every`` updates, they are compacted into one segment.
    """

    table: Table
    key: str
    recency: str
    compact_every: int = 24

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return get_latest_records(self.table.read(), [self.key], self.recency)

    def update(self, updates_df: DataFrame) -> None:
        """Idempotently upsert ``updates_df``, which may contain multiple versions of each key."""
        updates_df = updates_df.select(*self.table.schema.names)
        if len(self.table.contents.read()) < self.compact_every:
            self.table.append(get_latest_records(updates_df, [self.key], self.recency))
        else:
            self.table.replace(
                get_latest_records(
                    self.table.read().unionByName(updates_df), [self.key], self.recency
                )
            )


def _find_candidate_segments(key: str, segments: Sequence[Segment]) -> Column:
    """Return an array column with the indices of the segments whose key range contains the row's ``key``."""
    ranges_sql = ", ".join(
        f"struct({index} AS number, X'{segment.lowest.encode().hex()}' AS low, X'{segment.highest.encode().hex()}' AS high)"
        for index, segment in enumerate(segments)
    )
    indices_sql = f"filter(array({ranges_sql}), range -> range.low <= binary({key}) AND binary({key}) <= range.high).number"
    return F.expr(indices_sql if segments else "CAST(array() AS array<int>)")
