"""Config-driven ingestion: load each source in the control table from landing to bronze, then to silver."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.parsing import coerce_timestamp
from haulhouse.functions.times import format_iso_seconds, within_days
from haulhouse.plans import control
from haulhouse.plans.conform import TRANSFORMS, ConformResult, Transform
from haulhouse.plans.control import ALL_SOURCES, INCREMENTAL, Source
from haulhouse.plans.runs import (
    FAILED,
    LoadContext,
    Step,
    run_step,
    log_steps,
    get_run_status,
    yesterday,
)
from haulhouse.session import run_concurrently, create_small_dataframe
from haulhouse.sources.lakehouse import Lakehouse, get_partitions_for_date
from haulhouse.sources.landing import Landing, NothingLanded, get_dated_folder
from haulhouse.sources.tables import Table

APPEND, OVERWRITE = "append", "overwrite"


@dataclass(frozen=True)
class CopyResult:
    """The number of files and rows copied from landing to bronze."""

    files: int
    rows: int


@dataclass(frozen=True)
class IngestResult:
    """The results of the bronze and silver stages (None if skipped), and the new watermark."""

    copied: CopyResult | None
    conformed: ConformResult | None
    watermark: str | None = None

    @property
    def rows(self) -> int | None:
        """The number of rows written to the last layer loaded."""
        last_result = self.conformed or self.copied
        return last_result.rows if last_result else None


def get_write_mode(source: Source, load: LoadContext) -> str:
    """Return the bronze write mode: append for incremental sources, overwrite for other sources and full reloads."""
    return APPEND if source.load_type == INCREMENTAL and not load.full else OVERWRITE


def copy_to_bronze(
    lake: Lakehouse, landing: Landing, source: Source, load: LoadContext
) -> CopyResult:
    """Copy a source's files to bronze as is. Bronze is unchanged if there are no files or one is unreadable.

    Copying a date again overwrites its earlier copy, so reruns are idempotent and corrected
    files replace the originals.
    """
    is_append = get_write_mode(source, load) == APPEND
    folder = (
        get_dated_folder(source.source_folder, load.load_date)
        if is_append
        else source.source_folder
    )
    batch = landing.read(
        folder,
        source.source_format,
        lake.landing_schema(source.table_name),
        load.load_date,
    )
    bronze_table = lake.bronze(source.table_name)
    row_count = (
        bronze_table.replace_key(batch.records, load.load_date)
        if is_append
        else bronze_table.replace(batch.records)
    )
    return CopyResult(batch.files, row_count)


def copy_days(
    lake: Lakehouse, landing: Landing, source: Source, load_dates: Sequence[date]
) -> DataFrame:
    """Append the dated folders of an incremental source to bronze, and return the bronze records for those dates.

    A date with no files yields one row with ``landed`` set to false. An empty file counts as landed and yields no rows.
    """
    missing_rows = []
    for load_date in load_dates:
        try:
            copy_to_bronze(lake, landing, source, LoadContext(load_date))
        except NothingLanded:
            missing_rows.append((load_date, False))
    bronze_df = (
        lake.bronze(source.table_name)
        .read()
        .withColumnRenamed("landing_date", "load_date")
        .drop("file_path")
    )
    landed_df = bronze_df.filter(F.col("load_date").isin(*load_dates)).withColumn(
        "landed", F.lit(True)
    )
    missing_df = create_small_dataframe(
        lake.spark,
        missing_rows,
        schemas.columns(load_date=schemas.DATE, landed=schemas.FLAG),
    )
    return missing_df.unionByName(landed_df, allowMissingColumns=True)


def ingest(
    lake: Lakehouse,
    landing: Landing | None,
    load: LoadContext,
    table_filter: str = ALL_SOURCES,
    transforms: Mapping[str, Transform] | None = TRANSFORMS,
) -> dict[Source, Step[IngestResult]]:
    """Load and log the selected sources in ascending priority order. A failed source does not block the others.

    If ``landing`` is None, the copy is skipped and existing bronze data is used. If ``transforms`` is
    None, the job stops at bronze. Tables of equal priority load concurrently. A watermark is stored
    only after its transform succeeds, so the next run resumes from the right point after a failure.
    """

    def ingest_sequentially(
        sources: Sequence[Source],
    ) -> list[tuple[Source, Step[IngestResult]]]:
        ingest_fn = partial(_ingest_source, lake, landing, load, transforms)
        return [
            (source, run_step("ingest", source.table_name, partial(ingest_fn, source)))
            for source in sources
        ]

    steps = {}
    for _, priority_group in groupby(
        control.get_selected_sources(lake, table_filter), lambda source: source.priority
    ):
        tasks = [
            partial(ingest_sequentially, list(configs))
            for _, configs in groupby(priority_group, lambda source: source.table_name)
        ]
        completed_steps = dict(
            chain.from_iterable(run_concurrently(lake.spark, *tasks))
        )
        for source, step in completed_steps.items():
            if step.result and step.result.watermark:
                control.store_watermark(lake, source.table_name, step.result.watermark)
        log_steps(lake, load, list(completed_steps.values()))
        steps |= completed_steps
    return steps


def build_copy_report(
    spark: SparkSession, load: LoadContext, steps: Mapping[Source, Step[IngestResult]]
) -> DataFrame:
    """Summarize what :func:`ingest` copied to bronze: one row per source, including the overall run status."""
    run_status = get_run_status(list(steps.values()))
    rows = []
    for source, step in steps.items():
        copy_result = step.result and step.result.copied
        counts = (copy_result.files, copy_result.rows) if copy_result else (0, None)
        rows.append(
            (
                source.table_name,
                get_write_mode(source, load),
                *counts,
                step.status,
                run_status,
            )
        )
    return create_small_dataframe(spark, rows, schemas.COPY_REPORT)


def catch_up(
    lake: Lakehouse,
    landing: Landing | None,
    end_date: date | None = None,
    table_name: str = "shipments",
    transforms: Mapping[str, Transform] = TRANSFORMS,
) -> dict[date, Step[IngestResult]]:
    """Backfill each date after the watermark through ``end_date`` (default: yesterday) by replaying its nightly load.

    Stops at the first failure. Calling it again resumes from there without skipping or duplicating a date.
    A full reload takes its watermark from the latest pickup, so a mistyped year can put it in
    the future. This raises an error, since it would otherwise look as if no dates were missing.
    """
    end_date = end_date or yesterday()
    watermark_date = control.get_watermark_date(lake, table_name)
    if watermark_date > max(end_date, yesterday() + timedelta(days=1)):
        raise ValueError(
            f"the watermark of {table_name} lies in the future ({watermark_date}); set it to the last day loaded"
        )
    steps_by_date = {}
    load_date = watermark_date + timedelta(days=1)
    while load_date <= end_date:
        steps = list(
            ingest(
                lake,
                landing,
                LoadContext(load_date, landed_by=load_date),
                table_name,
                transforms,
            ).values()
        )
        if not steps:
            raise ValueError(f"the control table has no active source {table_name}")
        steps_by_date[load_date] = max(steps, key=lambda step: step.failed)
        if get_run_status(steps) == FAILED:
            break
        load_date += timedelta(days=1)
    return steps_by_date


def build_catch_up_report(
    spark: SparkSession, steps_by_date: Mapping[date, Step[IngestResult]]
) -> DataFrame:
    """Summarize the changes to silver for each date loaded by :func:`catch_up`."""
    results = {
        load_date: step.result.conformed
        for load_date, step in steps_by_date.items()
        if step.result and step.result.conformed
    }
    rows = [
        (
            load_date,
            result.rows - result.updated,
            result.updated,
            result.quarantined,
            result.table_rows,
            result.watermark,
        )
        for load_date, result in results.items()
    ]
    return create_small_dataframe(spark, rows, schemas.CATCH_UP_REPORT)


def _ingest_source(
    lake: Lakehouse,
    landing: Landing | None,
    load: LoadContext,
    transforms: Mapping[str, Transform] | None,
    source: Source,
) -> IngestResult:
    copy_result = copy_to_bronze(lake, landing, source, load) if landing else None
    if transforms is None:
        return IngestResult(copy_result, None)
    if source.notebook_name not in transforms:
        raise ValueError(
            f"unknown transform {source.notebook_name!r}; expected one of {', '.join(transforms)}"
        )
    bronze_table = lake.bronze(source.table_name)
    bronze_df = bronze_table.read(
        get_partitions_for_date(load.load_date)
        if source.table_name == "shipments" and not load.full
        else None
    )
    if load.landed_by:
        bronze_df = bronze_df.filter(bronze_df["landing_date"] <= load.landed_by)
    conform_result = transforms[source.notebook_name](
        lake, source.table_name, bronze_df, load
    )
    watermark = conform_result and conform_result.watermark
    if not watermark and source.load_type == INCREMENTAL:
        watermark = _compute_bronze_watermark(
            bronze_table, source.watermark_column, load.load_date
        )
    return IngestResult(copy_result, conform_result, watermark)


def _compute_bronze_watermark(
    bronze_table: Table, column: str | None, load_date: date
) -> str:
    """Return the latest ``column`` timestamp on ``load_date`` in that date's batch, falling back to the date itself.

    Timestamps from other dates must not move the watermark, or a backfill would skip or repeat dates.
    """
    batch_df = bronze_table.read(get_partitions_for_date(load_date))
    if column not in batch_df.columns:
        return load_date.isoformat()
    batch_df = batch_df.withColumn(column, coerce_timestamp(batch_df.schema[column]))
    max_ts_df = batch_df.filter(within_days(column, load_date, load_date)).agg(
        format_iso_seconds(F.max(column))
    )
    return max_ts_df.first()[0] or load_date.isoformat()
