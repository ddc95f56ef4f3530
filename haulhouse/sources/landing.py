"""Landing zone for source files, laid out as ``<source folder>/yyyy/MM/dd``."""

import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass
from datetime import date
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulhouse.session import create_temp_dir
from haulhouse.sources.files import Folder

SUPPORTED_FORMATS = ("csv", "json", "parquet")

# The agreed CSV dialect. Leading and trailing whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "quote": '"',
    "escape": "\\",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Top-level landing zone directories reserved for exports.
_STAGING, _SUPERSEDED = "_staging", "_superseded"


class NothingLanded(FileNotFoundError):
    """Raised when a landing directory is missing or contains no files in the source's format."""


@dataclass(frozen=True)
class LandingBatch:
    """Records read from a landing directory, with ``landing_date`` and ``file_path``, plus the input file count."""

    records: DataFrame
    files: int


def get_dated_folder(folder: str, landing_date: date | str) -> str:
    """Return a source's ``<folder>/yyyy/MM/dd`` path for ``landing_date``."""
    return "/".join([folder, *str(landing_date).rsplit("-", 2)])


class Landing:
    """Reads and writes the landing directories under ``root``. Names are case-sensitive.

    Spark's readers skip names that start with ``_`` or ``.``. Upstream systems may still use such names,
    so these files are read from a copy on shared storage and keep their original ``file_path``.

    By default each CSV record is one line, so large files are splittable and an unbalanced quote corrupts only
    its own record. Set ``multiline`` for sources with quoted line breaks; each file is then read by one task.
    """

    def __init__(self, spark: SparkSession, root: str, multiline: bool = False):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self.multiline = multiline

    def read(
        self,
        folder: str,
        file_format: str,
        schema: StructType | None,
        load_date: date | None = None,
    ) -> LandingBatch:
        """Recursively read all ``file_format`` files under ``folder``.

        Each record's ``landing_date`` comes from its date directory, falling back to ``load_date``.
        Without a ``schema``, columns are inferred from the files, and CSV and JSON values are read as strings.
        """
        if file_format not in SUPPORTED_FORMATS:
            raise ValueError(
                f"unknown source format {file_format!r}; expected one of {', '.join(SUPPORTED_FORMATS)}"
            )
        source_dir = self.root / folder
        no_files_error = NothingLanded(f"no .{file_format} files below {folder}")
        if not source_dir.exists():
            raise no_files_error
        paths, source_file = self._readable(folder, file_format)
        if schema is None and not _count_input_files(
            self._reader(file_format).text(paths)
        ):
            raise no_files_error
        records_df = self._records(
            paths, source_file.alias("_file"), file_format, schema
        )
        file_count = _count_input_files(records_df)
        if file_count == 0:
            raise no_files_error
        folder_date = F.regexp_extract("_file", r"(?:^|/)(\d{4}/\d\d/\d\d)/", 1)
        provenance = {
            "landing_date": F.coalesce(
                F.translate(folder_date, "/", "-").try_cast("date"), F.lit(load_date)
            ),
            "file_path": F.col("_file"),
        }
        return LandingBatch(
            records_df.withColumns(provenance).drop("_file"), file_count
        )

    def landed_dates(
        self, folder: str, file_format: str, start_date: date
    ) -> list[date]:
        """Return the sorted dates on or after ``start_date`` with ``file_format`` files. Earlier dates are not scanned."""
        dates = []
        for date_path in (self.root / folder).matches(
            "/".join("[0-9]" * digits for digits in (4, 2, 2))
        ):
            with suppress(ValueError):  # Skip numeric paths that are not valid dates
                dates.append(date(*map(int, date_path.split("/"))))

        def has_files(day: date) -> bool:
            matches = (self.root / get_dated_folder(folder, day)).find(
                f"*.{file_format}"
            )
            return any(not is_dir for _, is_dir in matches)

        return [day for day in sorted(dates) if day >= start_date and has_files(day)]

    def write_dated(self, df: DataFrame, folder: str, date_column: str) -> list[str]:
        """Write ``df`` as CSV to one directory per ``date_column`` value and return the dates as strings.

        ``date_column`` and rows where it is null are dropped. All dates are written in one job, with
        skewed dates split across tasks, and each directory is published only once complete. Existing
        files for a written date are archived under ``_superseded``, which loads ignore.
        """
        batch_id = uuid.uuid4().hex
        staging_dir = self.root.temporary_child(f"{_STAGING}-{batch_id}") / "days"
        rebalanced_df = df.filter(F.isnotnull(date_column)).hint(
            "rebalance", date_column
        )
        rebalanced_df.write.options(
            **CSV_OPTIONS, quoteAll=True, lineSep="\n"
        ).partitionBy(date_column).csv(staging_dir.path)

        def publish(day: str) -> str:
            dated_folder = get_dated_folder(folder, day)
            target_dir = self.root / dated_folder
            if target_dir.exists():
                target_dir.move_to(
                    self.root / f"{_SUPERSEDED}/{batch_id}/{dated_folder}"
                )
            (staging_dir / f"{date_column}={day}").move_to(target_dir)
            return day

        days = [
            name.split("=")[1]
            for name in staging_dir.names()
            if name.startswith(f"{date_column}=")
        ]
        with ThreadPoolExecutor() as pool:
            return sorted(pool.map(publish, days))

    def _reader(self, file_format: str) -> DataFrameReader:
        return self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter=f"*.{file_format}"
        )

    def _readable(self, folder: str, file_format: str) -> tuple[list[str], Column]:
        """Copy any hidden files, then return the input paths and a column of original paths relative to the root."""
        paths = [(self.root / folder).literal]
        source_file = _relative_file_path(self.root)
        hidden_files = list(self._hidden_files(folder, f".{file_format}"))
        if not hidden_files:
            return paths, source_file
        temp_dir = Folder(self.spark, create_temp_dir(self.spark, "hidden"))
        with ThreadPoolExecutor() as pool:
            list(
                pool.map(
                    lambda path: (self.root / path).copy_to(
                        temp_dir / f"x{path.replace('/', '/x')}"
                    ),
                    hidden_files,
                )
            )
        is_copy = F.col("_metadata.file_path").contains(
            temp_dir.path.rpartition("/")[2]
        )
        original_path = F.regexp_replace(_relative_file_path(temp_dir), "(^|/)x", "$1")
        return [*paths, temp_dir.literal], F.when(is_copy, original_path).otherwise(
            source_file
        )

    def _hidden_files(self, folder: str, suffix: str) -> Iterator[str]:
        """Yield the files under ``folder`` that Spark would skip because of a hidden file or directory name."""
        for relative_path, is_dir in (self.root / folder).find(
            "[_.]*", through="[^_.]*"
        ):
            path, name = (
                f"{folder.rstrip('/')}/{relative_path}".lstrip("/"),
                relative_path.rpartition("/")[2],
            )
            is_partition_like = name.startswith("_") and "=" in name
            if not is_dir:
                yield from (
                    [path] if name.endswith(suffix) and not is_partition_like else []
                )
            elif is_partition_like or name.startswith(
                ("_metadata", "_common_metadata")
            ):  # Spark does not skip these
                yield from self._hidden_files(path, suffix)
            elif not path.startswith((_STAGING, _SUPERSEDED)):
                yield from (
                    f"{path}/{file}"
                    for file, is_subdir in (self.root / path).find(f"*{suffix}")
                    if not is_subdir
                )

    def _records(
        self,
        paths: list[str],
        source_file: Column,
        file_format: str,
        schema: StructType | None,
    ) -> DataFrame:
        """Read the records under ``paths`` and add the ``source_file`` column."""
        reader = self._reader(file_format)
        if file_format == "json":
            schema = (
                schema
                or self._reader(file_format).json(paths, primitivesAsString=True).schema
            )
            # Parse line by line, because the JSON reader would expand a top-level array into zero or more rows.
            lines_df = reader.text(paths).filter(F.col("value").rlike(r"\S"))
            return lines_df.select(
                F.from_json("value", schema).alias("record"), source_file
            ).select("record.*", "_file")
        if file_format == "csv":
            reader = reader.options(
                **CSV_OPTIONS,
                **({"multiLine": True, "lineSep": "\n"} if self.multiline else {}),
            )
        return reader.load(paths, file_format, schema).select("*", source_file)


def _count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without transferring their paths from the JVM to Python."""
    return len(df._jdf.inputFiles())


def _relative_file_path(folder: Folder) -> Column:
    """Return each record's decoded file path relative to ``folder``. Spark percent-encodes paths but keeps ``+`` literal."""
    root = urlsplit(folder.uri).path.rstrip("/")
    encoded = F.regexp_replace(
        "_metadata.file_path", rf"\A[^:]+:(?://[^/]*)?\Q{root}/\E", ""
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded)
