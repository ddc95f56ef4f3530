"""Command-line interface: one subcommand per job, with an exit code that a scheduler can act on."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from haulhouse import schemas
from haulhouse.dataset import open_dataset
from haulhouse.layers.quality import DAILY_VOLUME, TOTAL_VOLUME, VolumeBand
from haulhouse.models import deliveries, segments, volume
from haulhouse.plans import control, increments, ingest, publish
from haulhouse.plans.backfill import backfill
from haulhouse.plans.conform import TRANSFORMS
from haulhouse.plans.nightly import run_nightly
from haulhouse.plans.runs import SUCCEEDED, get_run_status
from haulhouse.plans.warehouse import Warehouse
from haulhouse.reports import (
    access,
    audits,
    finance,
    fleet,
    network,
    operations,
    performance,
    trends,
)
from haulhouse.semantic import roles
from haulhouse.semantic.periods import TimeCalc
from haulhouse.semantic.query import ALL_MEASURES, evaluate
from haulhouse.session import build_session
from haulhouse.sources.feeds import read_file_stream
from haulhouse.sources.lakehouse import Grain, Lakehouse
from haulhouse.sources.landing import CSV_OPTIONS, SUPPORTED_FORMATS, Landing
from haulhouse.streaming.fleet import (
    compact_feeds,
    run_telematics_available_now,
    start_telematics,
)
from haulhouse.streaming.runner import await_all, run_available_now, start_streams
from haulhouse.streaming.shipments import build_shipment_writer

# Commands that can fail without raising return their run status; the others return None.
Command = Callable[[SparkSession, Namespace], str | None]

_LANE_PROFITABILITY_VIEW = "mart_lane_profitability"
_REPORT_MODULES = (
    access,
    audits,
    finance,
    fleet,
    network,
    operations,
    performance,
    trends,
)
_MODEL_MODULES = (deliveries, segments, volume)

# Report and model functions that take a ``location`` parameter, keyed by name.
REPORTS = {
    name: function
    for module in (*_REPORT_MODULES, *_MODEL_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and "location" in inspect.signature(function).parameters
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if any step failed, including the quality gate."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("haulhouse").setLevel(logging.INFO)
    status = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    return 0 if status in (None, SUCCEEDED) else 1


def _nightly(spark: SparkSession, options: Namespace) -> str:
    """Load one date from the landing area through the quality gate to gold and the scorecard."""
    volume_band = _resolve_volume_band(
        TOTAL_VOLUME if options.full_reload else DAILY_VOLUME, options
    )
    lake = _open_lakehouse(spark, options)
    landing = _open_landing(spark, options)
    report = run_nightly(
        lake,
        landing,
        options.load_date,
        options.table,
        options.full_reload,
        volume_band,
    )
    report.stages(spark).show(truncate=False)
    return report.status


def _catch_up(spark: SparkSession, options: Namespace) -> str:
    """Load every day after the stored watermark of an incremental source."""
    results = ingest.catch_up(
        _open_lakehouse(spark, options),
        _open_landing(spark, options),
        options.through,
        options.table,
    )
    ingest.build_catch_up_report(spark, results).show(len(results), truncate=False)
    return get_run_status(list(results.values()))


def _top_up(spark: SparkSession, options: Namespace) -> str:
    """Incrementally load rows newer than a source's watermark into bronze, including today's."""
    results = increments.load_incremental(
        _open_lakehouse(spark, options), _open_landing(spark, options), options.name
    )
    increments.build_incremental_load_report(spark, results).show(
        len(results), truncate=False
    )
    return get_run_status(list(results.values()))


def _backfill(spark: SparkSession, options: Namespace) -> str:
    """Reprocess a past date from bronze to pick up late-arriving rows and corrections."""
    report, shipments = backfill(
        _open_lakehouse(spark, options),
        options.load_date,
        _resolve_volume_band(DAILY_VOLUME, options),
    )
    report.stages(spark).show(truncate=False)
    shipments.groupBy("merge_action").count().show()
    return report.status


def _onboard(spark: SparkSession, options: Namespace) -> None:
    """Upsert a source into the control table."""
    lake = _open_lakehouse(spark, options)
    source = control.Source(
        options.name,
        options.folder,
        options.format,
        options.load_type,
        options.watermark_column,
    )
    control.seed_control_table(lake)
    control.register(
        lake,
        replace(source, priority=options.priority, notebook_name=options.transform),
        options.columns,
    )


def _watermark(spark: SparkSession, options: Namespace) -> None:
    """Manually set a source's watermark so that a catch-up replays the days after it."""
    control.store_watermark(
        _open_lakehouse(spark, options), options.name, options.day.isoformat()
    )


def _load_list(spark: SparkSession, options: Namespace) -> None:
    """Overwrite the cities or user_regions reference table from CSV."""
    table = getattr(_open_lakehouse(spark, options), options.name)
    table.replace(
        spark.read.options(**CSV_OPTIONS).csv(
            options.file, table.schema, mode="FAILFAST"
        )
    )


def _scorecard(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the given months of the carrier scorecard from gold, leaving other months unchanged."""
    lake = _open_lakehouse(spark, options)
    for month in options.months:
        print(f"{month}: {publish.build_scorecard(lake, month).rows} carriers")


def _publish(spark: SparkSession, options: Namespace) -> None:
    """Register the current gold tables and finance mart in the Spark catalog."""
    warehouse = Warehouse(
        _open_lakehouse(spark, options), options.gold_namespace, options.mart_namespace
    )
    warehouse.publish_gold()
    warehouse.publish_mart()


def _telematics(spark: SparkSession, options: Namespace) -> None:
    """Run the telematics streams on a directory of incoming message files."""
    lake = _open_lakehouse(spark, options)
    messages = read_file_stream(spark, options.inbox, schemas.MESSAGE, options.format)
    if options.once:
        run_telematics_available_now(lake, messages)
    else:
        await_all(start_telematics(lake, messages))


def _compact(spark: SparkSession, options: Namespace) -> None:
    """Compact the closed days of the telematics feeds. Safe to run while the streams are active."""
    for name, days in compact_feeds(_open_lakehouse(spark, options)).items():
        print(f"{name}: {', '.join(days) or 'nothing to compact'}")


def _live_shipments(spark: SparkSession, options: Namespace) -> None:
    """Stream bronze shipments, including late-arriving rows, into a silver table."""
    lake = _open_lakehouse(spark, options)
    writer = build_shipment_writer(lake, lake.bronze("shipments").follow())
    if options.once:
        run_available_now(writer)
    else:
        await_all(start_streams(writer, every="1 minute"))


def _report(spark: SparkSession, options: Namespace) -> None:
    """Run a report or a model."""
    _write_or_show(REPORTS[options.name](spark, options.data), options)


def _measures(spark: SparkSession, options: Namespace) -> None:
    """Evaluate semantic model measures, optionally restricted to a user or carrier role."""
    dataset = open_dataset(spark, options.data)
    role = roles.UNRESTRICTED
    if options.user is not None:
        role = roles.signed_in_user(dataset.table("user_regions"), options.user)
    elif options.carrier is not None:
        role = roles.carrier_portal(options.carrier)
    _write_or_show(
        evaluate(
            dataset.star,
            options.measures,
            options.by,
            time_calc=options.time_calc,
            role=role,
        ),
        options,
    )


def _sql(spark: SparkSession, options: Namespace) -> None:
    """Run a Spark SQL query over the stored tables and the lane profitability view."""
    if options.publish:
        _publish(spark, options)
    if (
        _LANE_PROFITABILITY_VIEW in options.query.lower()
    ):  # Ranking lanes triggers Spark jobs, so build the view on demand
        finance.lane_profitability(spark, options.lake).createOrReplaceTempView(
            _LANE_PROFITABILITY_VIEW
        )
    for name, df in _open_lakehouse(spark, options).views().items():
        df.createOrReplaceTempView(name)
    _write_or_show(spark.sql(options.query), options)


def _superseded(spark: SparkSession, options: Namespace) -> None:
    """List directories no longer referenced by any table, for a retention job to delete while no load is running."""
    lake = _open_lakehouse(spark, options)
    journal_paths = (
        [path for feed in lake.feeds().values() for path in feed.absorbed()]
        if options.journals
        else []
    )
    for path in lake.superseded() + journal_paths:
        print(path)


def _open_lakehouse(spark: SparkSession, options: Namespace) -> Lakehouse:
    return Lakehouse(
        spark, options.lake, Grain[options.grain.upper()], options.environment
    )


def _open_landing(spark: SparkSession, options: Namespace) -> Landing:
    return Landing(spark, options.landing, options.multiline)


def _resolve_volume_band(default: VolumeBand, options: Namespace) -> VolumeBand:
    return (
        VolumeBand(default.check_name, *options.volume_band)
        if options.volume_band
        else default
    )


def _write_or_show(df: DataFrame, options: Namespace) -> None:
    if options.out:
        df.write.parquet(options.out)
    else:
        df.show(options.show, truncate=False)


def _build_parser() -> ArgumentParser:
    lake, landing, quality, stream, data, catalog, output = (
        ArgumentParser(add_help=False) for _ in range(7)
    )
    lake.add_argument("--lake", required=True, help="root folder of the lakehouse")
    lake.add_argument(
        "--grain",
        choices=["day", "month"],
        default="day",
        help="pickup time per partition",
    )
    lake.add_argument(
        "--environment", default="dev", help="the name that failure notices carry"
    )
    landing.add_argument(
        "--landing", required=True, help="root folder of the landing area"
    )
    landing.add_argument(
        "--multiline", action="store_true", help="CSV values may hold line breaks"
    )
    quality.add_argument(
        "--volume-band",
        nargs=2,
        type=int,
        metavar=("LEAST", "MOST"),
        help="rows that the gate expects",
    )
    stream.add_argument(
        "--once",
        action="store_true",
        help="stop when all that has arrived is processed",
    )
    data.add_argument(
        "--data", required=True, help="a lakehouse, or a folder of bronze extracts"
    )
    catalog.add_argument(
        "--gold-namespace",
        default=Warehouse.gold,
        help="where the catalog names the gold tables",
    )
    catalog.add_argument(
        "--mart-namespace",
        default=Warehouse.mart,
        help="where it names the scorecard and lane view",
    )
    output.add_argument(
        "--out", help="write the whole result as Parquet to this new folder"
    )
    output.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print without --out",
    )

    parser = ArgumentParser(
        prog="haulhouse", description="A road freight lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        command.set_defaults(command=handler)
        return command

    command = add_command("nightly", _nightly, lake, landing, quality)
    command.add_argument(
        "--load-date", type=date.fromisoformat, help="default: yesterday"
    )
    command.add_argument(
        "--table", default=control.ALL_SOURCES, help="load only this source"
    )
    command.add_argument(
        "--full-reload", action="store_true", help="rebuild from all landing files"
    )

    command = add_command("catch-up", _catch_up, lake, landing)
    command.add_argument(
        "--through", type=date.fromisoformat, help="default: yesterday"
    )
    command.add_argument("--table", default="shipments", help="the source to load")

    command = add_command("top-up", _top_up, lake, landing)
    command.add_argument("name", help="the source to load")

    command = add_command("backfill", _backfill, lake, quality)
    command.add_argument("load_date", type=date.fromisoformat)

    command = add_command("onboard", _onboard, lake)
    command.add_argument("name")
    command.add_argument("folder", help="its folder in the landing area")
    command.add_argument(
        "--format", choices=SUPPORTED_FORMATS, default=control.Source.source_format
    )
    command.add_argument(
        "--load-type",
        choices=[control.FULL, control.INCREMENTAL],
        default=control.Source.load_type,
    )
    command.add_argument(
        "--columns", help='what its files hold, as in "id string, amount double"'
    )
    command.add_argument(
        "--watermark-column", help="the time column of an incremental source"
    )
    command.add_argument(
        "--priority",
        type=int,
        default=control.Source.priority,
        help="lower loads first",
    )
    command.add_argument(
        "--transform", choices=TRANSFORMS, default=control.Source.notebook_name
    )

    command = add_command("watermark", _watermark, lake)
    command.add_argument("name")
    command.add_argument("day", type=date.fromisoformat)

    command = add_command("load-list", _load_list, lake)
    command.add_argument("name", choices=["cities", "user_regions"])
    command.add_argument("file")

    command = add_command("scorecard", _scorecard, lake)
    command.add_argument("months", nargs="+", metavar="yyyy-MM")

    add_command("publish", _publish, lake, catalog)

    command = add_command("telematics", _telematics, lake, stream)
    command.add_argument(
        "--inbox", required=True, help="files with message_id, received_at and body"
    )
    command.add_argument("--format", choices=["parquet", "json"], default="parquet")

    add_command("compact", _compact, lake)

    add_command("live-shipments", _live_shipments, lake, stream)

    command = add_command("report", _report, data, output)
    command.add_argument(
        "name", choices=sorted(REPORTS), metavar="NAME", help="one of %(choices)s"
    )

    command = add_command("measures", _measures, data, output)
    command.add_argument(
        "measures",
        nargs="+",
        choices=ALL_MEASURES,
        metavar="MEASURE",
        help="any of %(choices)s",
    )
    command.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    command.add_argument(
        "--time-calc",
        choices=[calc.value for calc in TimeCalc],
        default=TimeCalc.CURRENT.value,
    )
    role_group = command.add_mutually_exclusive_group()
    role_group.add_argument("--user", help="see only this user's origin cities")
    role_group.add_argument(
        "--carrier", help="see only this carrier's shipments, and no margin"
    )

    command = add_command("superseded", _superseded, lake)
    command.add_argument(
        "--journals",
        action="store_true",
        help="also compacted batches, if all streams are past them",
    )

    command = add_command("sql", _sql, lake, catalog, output)
    command.add_argument(
        "--publish", action="store_true", help="first publish the qualified names"
    )
    command.add_argument("query")
    return parser
