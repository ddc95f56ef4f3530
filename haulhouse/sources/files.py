"""Directory operations on any file system Spark can read: local, HDFS or an object store."""

import re
from collections.abc import Iterator
from contextlib import closing
from dataclasses import dataclass, field
from functools import cached_property
from itertools import count

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """Hadoop FileSystem wrapper for the operations that Spark's readers and writers do not provide."""

    spark: SparkSession
    path: str
    _parent: "Folder | None" = field(default=None, compare=False, repr=False)

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}", self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        if self._parent:
            return self._parent._file_system
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def literal(self) -> str:
        """The path with glob characters escaped, so Spark readers do not treat it as a pattern."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as it appears in the file paths Spark reports."""
        return self._file_system.makeQualified(self._hadoop_path).toUri().toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._file_system.isDirectory(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the names of the direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching the glob ``pattern``, if any."""
        statuses = self._matching(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def matches(self, pattern: str) -> list[str]:
        """Return the relative paths matching the glob ``pattern``."""
        depth = pattern.count("/") + 1
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._matching(pattern)
        ]

    def count_matches(self, pattern: str) -> int:
        """Count the paths matching the glob ``pattern`` without transferring them from the JVM to Python."""
        return len(self._matching(pattern))

    def find(self, pattern: str, through: str = "*") -> Iterator[tuple[str, bool]]:
        """Yield ``(relative_path, is_directory)`` for each match, recursing into directories matching ``through``.

        Traversal runs in the JVM; only the matches are transferred to Python.
        """
        for depth in count():
            prefix = f"{through}/" * depth
            if not self._matching(f"{prefix}*"):
                return
            for status in self._matching(prefix + pattern):
                yield "/".join(
                    status.getPath().toUri().getPath().split("/")[-depth - 1 :]
                ), status.isDirectory()

    def _matching(self, pattern: str):
        return (
            self._file_system.globStatus(
                Folder(self.spark, f"{self.literal}/{pattern}")._hadoop_path
            )
            or []
        )

    def footer_figures(
        self, column: str
    ) -> tuple[int, str | None, str | None, int] | None:
        """Return ``(row_count, min, max, null_count)`` for ``column`` across the directory's Parquet files.

        Only footers are read, and min and max are returned as strings. Returns None if any footer
        lacks these statistics, which happens for very long values.
        """
        row_count, merged_stats = 0, None
        for row_group in self._row_groups():
            stats = next(
                chunk
                for chunk in row_group.getColumns()
                if chunk.getPath().toDotString() == column
            ).getStatistics()
            if (
                not stats.hasNonNullValue()
                and stats.getNumNulls() != row_group.getRowCount()
            ):
                return None
            row_count += row_group.getRowCount()
            if merged_stats is None:
                merged_stats = stats
            else:
                merged_stats.mergeStatistics(stats)
        if merged_stats is None:
            return None
        bounds = (
            (merged_stats.minAsString(), merged_stats.maxAsString())
            if merged_stats.hasNonNullValue()
            else (None, None)
        )
        return row_count, *bounds, merged_stats.getNumNulls()

    def _row_groups(self) -> Iterator:
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        open_file = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open
        input_file = getattr(
            jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        ).fromStatus
        options = (
            getattr(jvm, "org.apache.parquet.HadoopReadOptions").builder(conf).build()
        )
        for status in self._matching("*.parquet"):
            with closing(open_file(input_file(status, conf), options)) as reader:
                row_groups = reader.getRowGroups().toArray()
            yield from row_groups

    def read_text(self) -> str:
        """Read a small file as text."""
        with closing(self._file_system.open(self._hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write a small text file, which must not already exist."""
        with closing(self._file_system.create(self._hadoop_path, False)) as stream:
            stream.write(bytearray(text.encode()))

    def copy_to(self, target: "Folder") -> None:
        """Copy a file to ``target``, which may be on another file system."""
        copy_args = (
            self._file_system,
            self._hadoop_path,
            target._file_system,
            target._hadoop_path,
        )
        getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            *copy_args, False, self._file_system.getConf()
        )

    def remove(self) -> None:
        """Recursively delete the file or directory. Use only on paths the caller wrote in the current run."""
        self._file_system.delete(self._hadoop_path, True)

    def create(self) -> None:
        """Create the directory and its parents if they are missing."""
        self._file_system.mkdirs(self._hadoop_path)

    def temporary_child(self, name: str) -> "Folder":
        """Create a temporary subdirectory. Only that subdirectory is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        child._file_system.deleteOnExit(child._hadoop_path)
        return child

    def move_to(self, target: "Folder") -> None:
        """Rename the directory to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")
