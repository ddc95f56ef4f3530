"""Standalone batch jobs that run on a directory of bronze extracts, without a landing zone.

Use them to rebuild a single table or test a rule against historical data. Each job writes its tables
to the lakehouse at ``lake_root`` (a temporary one by default) and returns the data it wrote.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.dataset import EXTRACT_TO_SOURCE, Dataset
from haulhouse.functions.parsing import parse_timestamp
from haulhouse.functions.times import utc_date
from haulhouse.layers import marts, silver
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.versions import upsert
from haulhouse.plans import conform, control, gate, publish
from haulhouse.plans.runs import LoadContext, yesterday
from haulhouse.session import run_concurrently, create_small_dataframe, create_temp_dir
from haulhouse.sources.extracts import read_extract
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.sources.landing import Landing


def get_latest_landing_date(bronze_df: DataFrame) -> date:
    """Return the latest landing date in a bronze table, or yesterday if it is empty."""
    return bronze_df.agg(F.max("landing_date")).first()[0] or yesterday()


def conform_extract(lake: Lakehouse, data_dir: str, extract_name: str) -> DataFrame:
    """Overwrite and return the silver table for the carrier, lane or fuel extract."""
    source = EXTRACT_TO_SOURCE[extract_name]
    transform = (
        conform.conform_fuel
        if extract_name == "raw_fuel"
        else conform.conform_dimension
    )
    transform(
        lake,
        source,
        read_extract(lake.spark, data_dir, extract_name),
        LoadContext(full=True),
    )
    return lake.silver(source).read()


def silver_dim_carriers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Conform the carrier master data: deduplicate rows and cast numeric columns."""
    return conform_extract(Lakehouse.at(spark, lake_root), data_dir, "raw_carriers")


def silver_dim_lanes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Conform the lane master data: deduplicate rows and cast numeric columns."""
    return conform_extract(Lakehouse.at(spark, lake_root), data_dir, "raw_lanes")


def silver_fuel_purchases(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Conform fuel purchases: deduplicate rows and cast the date, litres and price columns."""
    return conform_extract(Lakehouse.at(spark, lake_root), data_dir, "raw_fuel")


def silver_shipments(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load all shipments and return the valid ones, deduplicated to the most recently landed version."""
    lake = Lakehouse.at(spark, lake_root)
    _load_all_shipments(lake, data_dir)
    return lake.shipments.read().drop("run_id")


def quarantine_shipments(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Load all shipments and return the quarantined rows with their rejection reasons."""
    lake = Lakehouse.at(spark, lake_root)
    load = _load_all_shipments(lake, data_dir)
    return lake.quarantine.read([load.load_id]).drop("run_id", "load_date", "load_id")


def watermark_advance(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    load_date: date = date(2026, 1, 15),
) -> DataFrame:
    """Load one pickup date, set the watermark to the latest pickup timestamp and return the control table."""
    lake = Lakehouse.at(spark, lake_root)
    dataset = Dataset(spark, data_dir)
    result = conform.load_shipments(
        lake,
        dataset.table("raw_shipments"),
        dataset.table("raw_carriers"),
        LoadContext(load_date),
    )
    lake.control.replace(
        control.with_watermark(
            dataset.table("ingestion_control"), "shipments", result.watermark
        )
    )
    return lake.control.read()


def quality_gate_full(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run the quality checks for a full load. With ``enforce``, raise on failure after recording the results."""
    dataset = Dataset(spark, data_dir)
    carriers_df = dataset.table("raw_carriers")
    batch_df = silver.build_full_batch(dataset.table("raw_shipments"), carriers_df)
    return _run_quality_gate(
        Lakehouse.at(spark, lake_root),
        LoadContext(full=True),
        batch_df,
        carriers_df,
        enforce,
    )


def quality_gate_daily(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    load_date: date | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Run the quality checks for the ``load_date`` upsert (default: latest landing date). See :func:`quality_gate_full`.

    The checks cover that date's rows after the upsert, including existing rows retained because their
    correction was invalid. Only shipments with that pickup date in at least one version can be in scope.
    """
    bronze_df, carriers_df = (
        read_extract(spark, data_dir, name)
        for name in ("raw_shipments", "raw_carriers")
    )
    load = LoadContext(load_date or get_latest_landing_date(bronze_df))
    affected_ids_df = (
        silver.get_shipments_by_pickup_date(bronze_df, load.load_date)
        .select("shipment_id")
        .distinct()
    )
    history_df = bronze_df.filter(F.col("landing_date") < load.load_date)
    existing_df = silver.build_full_batch(
        skew_aware_join(
            history_df, affected_ids_df, "shipment_id", "left_semi", null_safe=True
        ),
        carriers_df,
    )
    batch_df = silver.build_daily_batch(bronze_df, carriers_df, load.load_date)
    merged_df = upsert(
        silver.filter_valid_rows(existing_df),
        silver.filter_valid_rows(batch_df),
        "shipment_id",
    )
    loaded_df = merged_df.unionByName(
        silver.filter_quarantined_rows(batch_df), allowMissingColumns=True
    )
    return _run_quality_gate(
        Lakehouse.at(spark, lake_root), load, loaded_df, carriers_df, enforce
    )


def _run_quality_gate(
    lake: Lakehouse,
    load: LoadContext,
    loaded_df: DataFrame,
    carriers_df: DataFrame,
    enforce: bool,
) -> DataFrame:
    gate_result = gate.check_rows(lake, load, loaded_df, carriers_df)
    if enforce:
        gate_result.enforce()
    return create_small_dataframe(lake.spark, gate_result.checks, schemas.CHECK_RESULT)


def gold_dim_carriers(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the carrier dimension with one row per carrier ID."""
    table = Lakehouse.at(spark, lake_root).dim_carriers
    table.replace(Dataset(spark, data_dir).carriers)
    return table.read()


def gold_dim_lanes(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the lane dimension with one row per lane ID."""
    table = Lakehouse.at(spark, lake_root).dim_lanes
    table.replace(Dataset(spark, data_dir).lanes)
    return table.read()


def gold_fact_shipments(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Overwrite the fact table with one row per delivered shipment on a known lane, including its costs."""
    table = Lakehouse.at(spark, lake_root).facts
    table.replace(Dataset(spark, data_dir).star.facts)
    return table.read().select(*schemas.FACT.names)


def gold_star_build(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write silver, build the full star schema from it and return a referential integrity report."""
    lake = Lakehouse.at(spark, lake_root)
    run_concurrently(
        spark,
        lambda: _load_all_shipments(lake, data_dir),
        lambda: conform_extract(lake, data_dir, "raw_carriers"),
        lambda: conform_extract(lake, data_dir, "raw_lanes"),
    )
    publish.build_gold(lake)
    return publish.check_referential_integrity(lake)


def carrier_scorecard(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the carrier scorecard for all months, with one snapshot per month."""
    table = Lakehouse.at(spark, lake_root).scorecard
    dataset = Dataset(spark, data_dir)
    table.replace(marts.scorecard(dataset.star.facts, dataset.carriers))
    return table.read()


def landing_export(
    spark: SparkSession, data_dir: str, landing_root: str | None = None
) -> DataFrame:
    """Export the raw shipment history to landing folders by pickup date, to seed a new environment.

    Returns the rows read back from the landing zone, each with its ``folder``.
    """
    landing = Landing(
        spark, landing_root or create_temp_dir(spark, "landing"), multiline=True
    )
    landing_schema = schemas.LANDING_SCHEMAS["shipments"]
    pickup_date = utc_date(parse_timestamp(F.col("pickup_ts")))
    shipments_df = read_extract(spark, data_dir, "raw_shipments").select(
        *landing_schema.names, pickup_date.alias("day")
    )
    if not landing.write_dated(shipments_df, "shipments", "day"):
        return create_small_dataframe(
            spark,
            [],
            schemas.columns(schemas.columns(folder=schemas.TEXT), landing_schema),
        )
    exported_df = landing.read("shipments", "csv", landing_schema).records
    return exported_df.select(
        F.substring_index("file_path", "/", 4).alias("folder"), *landing_schema.names
    )


def _load_all_shipments(lake: Lakehouse, data_dir: str) -> LoadContext:
    dataset = Dataset(lake.spark, data_dir)
    load = LoadContext(full=True)
    conform.load_shipments(
        lake, dataset.table("raw_shipments"), dataset.table("raw_carriers"), load
    )
    return load
