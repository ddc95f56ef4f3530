"""Row-level incremental loads into bronze, for sources whose dated folders keep growing during the day.

:func:`haulhouse.plans.ingest.catch_up` loads only completed days. An incremental load can run at any time: it
loads rows after the watermark, with microsecond precision. This suits a watermark column that increases with
arrival, such as a receipt timestamp; late-arriving rows with a timestamp at or before the watermark are skipped.
All source settings come from the stored configuration.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.parsing import coerce_timestamp, parse_moment
from haulhouse.functions.times import format_iso_fractional, utc_date
from haulhouse.plans import control
from haulhouse.plans.control import INCREMENTAL, Source
from haulhouse.plans.runs import LoadContext, Step, run_step, log_steps
from haulhouse.session import create_small_dataframe
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.sources.landing import Landing, get_dated_folder


@dataclass(frozen=True)
class IncrementalLoadResult:
    """The number of ``rows`` a load added to bronze, with the resulting table row count and watermark."""

    rows: int
    table_rows: int
    watermark: str | None


def load_incremental(
    lake: Lakehouse, landing: Landing, table_name: str
) -> dict[date, Step[IncrementalLoadResult]]:
    """Load each landed date in order, starting at the watermark date (inclusive), or all dates if there is no watermark.

    Every load is logged, and its watermark is committed after its rows are written. The run stops at the
    first failure, and the next run resumes from there without losing or duplicating rows.
    """
    source = _get_source_config(lake, table_name)
    watermark = source.watermark_value
    steps_by_date = {}
    start_date = (
        lake.spark.range(1)
        .select(utc_date(parse_moment(F.lit(watermark).cast("string"))))
        .first()[0]
    )
    for day in landing.landed_dates(
        source.source_folder, source.source_format, start_date or date.min
    ):
        step = steps_by_date[day] = run_step(
            "top_up",
            table_name,
            partial(_append_daily_increment, lake, landing, source, day, watermark),
        )
        log_steps(lake, LoadContext(day), [step])
        if step.failed:
            break
        watermark = step.result.watermark
    return steps_by_date


def build_incremental_load_report(
    spark: SparkSession, steps_by_date: Mapping[date, Step[IncrementalLoadResult]]
) -> DataFrame:
    """Report the rows added, resulting bronze row count and watermark for each date loaded by :func:`load_incremental`."""
    results_by_date = {
        day: step.result for day, step in steps_by_date.items() if step.result
    }
    rows = [
        (day, result.rows, result.table_rows, result.watermark)
        for day, result in results_by_date.items()
    ]
    return create_small_dataframe(
        spark, rows, schemas.INCREMENTAL_LOAD_REPORT
    ).withColumn("watermark", parse_moment(F.col("watermark")))


def _get_source_config(lake: Lakehouse, table_name: str) -> Source:
    sources = [
        source
        for source in control.get_selected_sources(lake, table_name)
        if source.table_name == table_name
    ]
    if len(sources) != 1:
        raise ValueError(
            f"the control table has {len(sources)} active rows for {table_name}; a top-up needs one"
        )
    (source,) = sources
    if (
        source.load_type != INCREMENTAL
        or not source.watermark_column
        or source.notebook_name != "copy_only"
    ):
        raise ValueError(
            f"{table_name} is not an incremental, copy-only source with a watermark column"
        )
    return source


def _append_daily_increment(
    lake: Lakehouse, landing: Landing, source: Source, day: date, watermark: str | None
) -> IncrementalLoadResult:
    """Append one folder's rows not covered by the watermark, and advance the watermark to their latest timestamp.

    Bronze may already contain such rows: those from an attempt that failed before committing its watermark, and
    those without a parseable timestamp. They are replaced by the folder's rows, so retries are idempotent.
    """
    table_name = source.table_name
    folder = get_dated_folder(source.source_folder, day)
    incoming_df = landing.read(
        folder, source.source_format, lake.landing_schema(table_name), day
    ).records
    record_ts = coerce_timestamp(incoming_df.schema[source.watermark_column])
    at_or_before_watermark = (
        record_ts <= parse_moment(F.lit(watermark).cast("string"))
    ).eqNullSafe(True)

    bronze_table = lake.bronze(table_name)
    partitions = [day.isoformat()]
    initial_row_count = bronze_table.row_count()
    existing_df = bronze_table.read(partitions)
    if (
        day.isoformat() in bronze_table.partitions()
        and not existing_df.filter(~at_or_before_watermark).isEmpty()
    ):
        bronze_table.replace(
            existing_df.filter(at_or_before_watermark).unionByName(
                incoming_df.filter(~at_or_before_watermark), True
            ),
            partitions,
        )
    else:
        bronze_table.append(incoming_df.filter(~at_or_before_watermark))

    new_watermark = None
    if day.isoformat() in bronze_table.partitions():
        new_watermark = (
            bronze_table.read(partitions)
            .filter(~at_or_before_watermark)
            .agg(format_iso_fractional(F.max(record_ts)))
            .first()[0]
        )
    if new_watermark:
        control.store_watermark(lake, table_name, new_watermark)
    return IncrementalLoadResult(
        bronze_table.row_count() - initial_row_count,
        bronze_table.row_count(),
        new_watermark or watermark,
    )
