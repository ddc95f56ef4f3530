"""Readers for bronze extracts and lookup tables, stored as one ``<name>.parquet`` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from haulhouse import schemas
from haulhouse.sources.feeds import read_file_stream
from haulhouse.sources.files import Folder

EXTRACT_SCHEMAS = {
    "raw_shipments": schemas.columns(
        schemas.LANDING_SCHEMAS["shipments"], schemas.LANDING_METADATA
    ),
    "raw_carriers": schemas.columns(
        schemas.LANDING_SCHEMAS["dim_carriers"], schemas.LANDING_METADATA
    ),
    "raw_lanes": schemas.columns(
        schemas.LANDING_SCHEMAS["dim_lanes"], schemas.LANDING_METADATA
    ),
    "raw_fuel": schemas.LANDING_SCHEMAS["fuel_purchases"],
    "raw_pings": schemas.columns(schemas.READING, received_at=schemas.TIME),
    "ping_messages": schemas.MESSAGE,
    "cities": schemas.CITY,
    "user_regions": schemas.USER_REGION,
    "ingestion_control": schemas.CONTROL,
    "run_log": schemas.RUN_LOG,
}


def _get_extract_path(spark: SparkSession, data_dir: str, name: str) -> Folder:
    return Folder(spark, str(data_dir)) / f"{name}.parquet"


def read_extract(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[name]).parquet(
        _get_extract_path(spark, data_dir, name).literal
    )


def read_extract_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract as a stream. The path is a glob because Spark rejects a single file as a streaming source."""
    return read_file_stream(
        spark,
        f"{Folder(spark, str(data_dir)).literal}/{{{name}.parquet}}",
        EXTRACT_SCHEMAS[name],
    )
