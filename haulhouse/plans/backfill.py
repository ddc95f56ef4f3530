"""Backfill a past date to pick up late-arriving rows and corrections that its nightly run missed."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.layers import silver
from haulhouse.layers.quality import VolumeBand
from haulhouse.operators.joins import skew_aware_join
from haulhouse.plans.nightly import RunReport, run_nightly
from haulhouse.plans.runs import raise_first_error
from haulhouse.session import checkpointed
from haulhouse.sources.lakehouse import Lakehouse, get_partitions_for_date


def backfill(
    lake: Lakehouse, load_date: date, volume_band: VolumeBand | None = None
) -> tuple[RunReport, DataFrame]:
    """Rerun the nightly job for the shipments of ``load_date``, using all data currently in bronze.

    Returns the run report and the silver shipments, each with a ``merge_action`` of
    ``inserted``, ``updated`` or ``untouched``. The watermark is reset to that of this load.
    """
    bronze_df = lake.bronze("shipments").read(get_partitions_for_date(load_date))
    affected_ids_df = (
        silver.get_shipments_by_pickup_date(bronze_df, load_date)
        .select("shipment_id")
        .distinct()
    )
    existing_ids_df = checkpointed(
        skew_aware_join(
            lake.shipments.read().select("shipment_id"),
            affected_ids_df,
            "shipment_id",
            "left_semi",
        )
    )

    report = run_nightly(
        lake, None, load_date, table_filter="shipments", volume_band=volume_band
    )
    raise_first_error(report.sources)

    flagged_df = skew_aware_join(
        lake.shipments.read(),
        existing_ids_df.withColumn("existed", F.lit(True)),
        "shipment_id",
    )
    written_by_run = F.col("run_id") == report.load.run_id
    merge_action = (
        F.when(written_by_run & F.col("existed"), "updated")
        .when(written_by_run, "inserted")
        .otherwise("untouched")
    )
    return report, flagged_df.select(
        *schemas.SILVER_SHIPMENT.names, merge_action.alias("merge_action")
    )
