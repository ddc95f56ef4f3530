"""Bronze to silver: cast types, deduplicate shipments, and quarantine invalid rows with a reason."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulhouse import schemas
from haulhouse.functions.parsing import conversions
from haulhouse.functions.times import elapsed_hours, utc_date, within_days
from haulhouse.operators.joins import skew_aware_join
from haulhouse.operators.versions import get_latest_records

QUARANTINE_REASON_COL = "quarantine_reason"


def conform_dimension(bronze: DataFrame, schema: StructType) -> DataFrame:
    """Deduplicate a master data export and cast it to ``schema``, keeping each version's latest ``landing_date``.

    Rows are compared as strings, before casting, so versions that differ in any way are all retained.
    """
    versions = bronze.groupBy(*schema.names).agg(
        F.max("landing_date").alias("landing_date")
    )
    return versions.withColumns(conversions(schema))


def conform_fuel(bronze: DataFrame) -> DataFrame:
    """Deduplicate fuel purchases and cast them to their declared types. Only exact duplicates are removed."""
    return (
        bronze.select(*schemas.FUEL_PURCHASE.names)
        .distinct()
        .withColumns(conversions(schemas.FUEL_PURCHASE))
    )


def convert_shipments(bronze: DataFrame) -> DataFrame:
    """Cast every bronze shipment row to its declared types, adding ``transit_hours`` and keeping ``landing_date``."""
    typed = bronze.withColumns(conversions(schemas.SHIPMENT))
    with_transit_hours = typed.withColumn(
        "transit_hours", elapsed_hours("pickup_ts", "delivery_ts")
    )
    return with_transit_hours.selectExpr(*schemas.SHIPMENT_VERSION.names)


def deduplicate_shipments(versions: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the latest version of each shipment by ``landing_date``, within each group of ``partition_cols``."""
    return get_latest_records(
        versions, [*partition_cols, "shipment_id"], "landing_date"
    )


def get_carrier_ids(carriers: DataFrame) -> DataFrame:
    """Return the distinct non-null carrier ids from a carriers table of any layer."""
    return carriers.select("carrier_id").filter(F.isnotnull("carrier_id")).distinct()


def validate_shipments(shipments: DataFrame, carriers: DataFrame) -> DataFrame:
    """Add ``quarantine_reason`` (null for valid rows) and the columns of ``carriers``, which must have one row per id.

    A missing weight or carrier does not quarantine a row: it is still usable, and the quality gate checks null keys.
    """
    joined = skew_aware_join(
        shipments, carriers.withColumn("_known", F.lit(True)), "carrier_id"
    )
    is_unknown_carrier = F.isnotnull("carrier_id") & F.isnull("_known")
    reason = F.when(F.col("weight_kg") <= 0, "invalid_weight").when(
        is_unknown_carrier, "unknown_carrier"
    )
    return joined.withColumn(QUARANTINE_REASON_COL, reason).drop("_known")


def is_valid_row() -> Column:
    """Return a condition that is true for rows that passed validation."""
    return F.isnull(QUARANTINE_REASON_COL)


def filter_valid_rows(batch: DataFrame) -> DataFrame:
    """Return the rows of a validated batch to load into silver."""
    return batch.filter(is_valid_row()).drop(QUARANTINE_REASON_COL)


def filter_quarantined_rows(batch: DataFrame) -> DataFrame:
    """Return the rows of a validated batch to quarantine."""
    return batch.filter(~is_valid_row())


def build_full_batch(bronze: DataFrame, carriers: DataFrame) -> DataFrame:
    """Deduplicate and validate all of ``bronze``. An invalid latest version never falls back to an older valid one."""
    return validate_shipments(
        deduplicate_shipments(convert_shipments(bronze)), get_carrier_ids(carriers)
    )


def get_shipments_by_pickup_date(bronze: DataFrame, pickup_date: date) -> DataFrame:
    """Return the typed rows for one UTC pickup date, regardless of the source timestamp's time zone."""
    return convert_shipments(bronze).filter(
        within_days("pickup_ts", pickup_date, pickup_date)
    )


def build_daily_batch(
    bronze: DataFrame, carriers: DataFrame, load_date: date
) -> DataFrame:
    """Deduplicate and validate the shipments picked up on ``load_date``, regardless of landing date."""
    return validate_shipments(
        deduplicate_shipments(get_shipments_by_pickup_date(bronze, load_date)),
        get_carrier_ids(carriers),
    )


def build_all_daily_batches(bronze: DataFrame, carriers: DataFrame) -> DataFrame:
    """Compute :func:`build_daily_batch` for every pickup date in one pass, with ``load_date`` identifying the batch."""
    with_load_date = (
        convert_shipments(bronze)
        .withColumn("load_date", utc_date("pickup_ts"))
        .dropna(subset="load_date")
    )
    return validate_shipments(
        deduplicate_shipments(with_load_date, "load_date"), get_carrier_ids(carriers)
    )
