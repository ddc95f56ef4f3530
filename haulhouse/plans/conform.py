"""Silver transforms that the control table can reference. Each writes its table and returns load metrics."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.times import format_iso_seconds
from haulhouse.layers import silver
from haulhouse.plans.runs import LoadContext
from haulhouse.session import run_concurrently, materialize_to_parquet
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.sources.tables import UNDATED_PARTITION, MergeResult

_DIMENSION_SCHEMAS = {"dim_carriers": schemas.CARRIER, "dim_lanes": schemas.LANE}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ConformResult:
    """Silver load metrics: ``rows`` written, how many ``updated`` an existing row, and the table's final row count."""

    rows: int
    table_rows: int
    updated: int = 0
    quarantined: int | None = None
    watermark: str | None = None


Transform = Callable[[Lakehouse, str, DataFrame, LoadContext], ConformResult | None]


def conform_dimension(
    lake: Lakehouse, source: str, bronze: DataFrame, load: LoadContext
) -> ConformResult:
    """Overwrite a silver dimension. A dimension without a declared schema is only deduplicated."""
    schema = _DIMENSION_SCHEMAS.get(source) or schemas.to_string_schema(
        bronze.drop(*schemas.PROVENANCE.names).schema
    )
    return _replace(lake, source, silver.conform_dimension(bronze, schema))


def conform_fuel(
    lake: Lakehouse, source: str, bronze: DataFrame, load: LoadContext
) -> ConformResult:
    """Overwrite the silver fuel purchases table."""
    return _replace(lake, source, silver.conform_fuel(bronze))


def conform_shipments(
    lake: Lakehouse, source: str, bronze: DataFrame, load: LoadContext
) -> ConformResult:
    """Run :func:`load_shipments`, validating against the silver carriers table."""
    carriers_table = lake.silver("dim_carriers")
    if not carriers_table.exists():
        raise RuntimeError(
            "silver carriers were never loaded, so every shipment would be quarantined"
        )
    return load_shipments(lake, bronze, carriers_table.read(), load)


def copy_only(
    lake: Lakehouse, source: str, bronze: DataFrame, load: LoadContext
) -> None:
    """No-op transform for sources that are only loaded to bronze."""


TRANSFORMS: Mapping[str, Transform] = {
    "conform_dimension": conform_dimension,
    "conform_fuel": conform_fuel,
    "conform_shipments": conform_shipments,
    "copy_only": copy_only,
}


def load_shipments(
    lake: Lakehouse, bronze: DataFrame, carriers_df: DataFrame, load: LoadContext
) -> ConformResult:
    """Overwrite silver shipments on a full load, or merge in one pickup date, and quarantine invalid rows.

    The watermark is the latest pickup time actually written, or the load date if no row was valid.
    Each row records the ``run_id`` that last wrote it, matching the run log.
    """
    shipments_df = (
        silver.build_full_batch(bronze, carriers_df)
        if load.full
        else silver.build_daily_batch(bronze, carriers_df, load.load_date)
    )
    shipments_df = shipments_df.withColumn("run_id", F.lit(load.run_id))
    latest_pickup = format_iso_seconds(
        F.max(F.when(silver.is_valid_row(), F.col("pickup_ts")))
    )

    def quarantine_rows(invalid_df: DataFrame) -> int:
        return quarantine(
            lake,
            invalid_df.withColumn("load_date", F.lit(load.load_date)),
            load.load_id,
        )

    if load.full:
        written_count, quarantined_count = lake.shipments.replace_except(
            shipments_df.drop("landing_date"), ~silver.is_valid_row(), quarantine_rows
        )
        merge_result = MergeResult(written_count, 0)
        watermark = _get_latest_stored_pickup(lake)
    else:
        batch_df = materialize_to_parquet(
            shipments_df.observe(
                observation := Observation(), latest_pickup.alias("watermark")
            )
        )
        merge_result, quarantined_count = run_concurrently(
            lake.spark,
            lambda: lake.shipments.merge(silver.filter_valid_rows(batch_df)),
            lambda: quarantine_rows(silver.filter_quarantined_rows(batch_df)),
        )
        written_count = merge_result.inserted + merge_result.updated
        watermark = observation.get["watermark"]
    watermark = watermark or load.load_date.isoformat()
    logger.info(
        "shipments, load %s: %d good, %d bad, watermark %s",
        load.load_id,
        written_count,
        quarantined_count,
        watermark,
    )
    return ConformResult(
        written_count,
        lake.shipments.row_count(),
        merge_result.updated,
        quarantined_count,
        watermark,
    )


def quarantine(lake: Lakehouse, invalid_df: DataFrame, load_id: str) -> int:
    """Write a load's invalid rows to quarantine, overwriting only those from earlier attempts at the same load."""
    quarantined_df = invalid_df.withColumns(
        {"quarantined_at": F.current_timestamp(), "load_id": F.lit(load_id)}
    )
    return lake.quarantine.replace(quarantined_df, partitions=[load_id])


def _replace(lake: Lakehouse, source: str, conformed_df: DataFrame) -> ConformResult:
    row_count = lake.silver(source).replace(conformed_df)
    logger.info("%s: %d rows in silver", source, row_count)
    return ConformResult(row_count, row_count)


def _get_latest_stored_pickup(lake: Lakehouse) -> str | None:
    """Return the latest pickup time after a full load, reading only the most recent partition."""
    dated_partitions = sorted(lake.shipments.partitions() - {UNDATED_PARTITION})
    return (
        lake.shipments.read(dated_partitions[-1:])
        .agg(format_iso_seconds(F.max("pickup_ts")))
        .first()[0]
    )
