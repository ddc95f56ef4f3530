"""Streaming upserts of bronze shipments into silver, so late-arriving rows need no backfill.

Unlike the nightly load, the stream cannot see future versions, so it validates each one independently:
an invalid correction is quarantined and the last valid version is retained. It writes to a separate table.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from haulhouse.layers import silver
from haulhouse.plans.conform import quarantine
from haulhouse.session import cached
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.streaming.runner import with_checkpoint


def build_shipment_writer(
    lake: Lakehouse, bronze: DataFrame, carriers: DataFrame | None = None
) -> DataStreamWriter:
    """Build a writer that upserts bronze shipments. Without ``carriers``, each batch reads the current silver carriers."""
    return with_checkpoint(
        bronze.writeStream.foreachBatch(partial(upsert_batch, lake, carriers)),
        lake,
        "live_shipments",
    )


def upsert_batch(
    lake: Lakehouse, carriers: DataFrame | None, bronze: DataFrame, batch_id: int
) -> None:
    """Upsert a micro-batch by latest ``landing_date``, which makes the merge idempotent and order-independent."""
    carrier_ids = silver.get_carrier_ids(
        lake.silver("dim_carriers").read() if carriers is None else carriers
    )
    with cached(
        silver.validate_shipments(silver.convert_shipments(bronze), carrier_ids)
    ) as batch:
        quarantine(
            lake,
            silver.filter_quarantined_rows(batch).withColumnRenamed(
                "landing_date", "load_date"
            ),
            f"stream-{batch_id}",
        )
        lake.live_shipments.merge_newest(
            silver.filter_valid_rows(batch), "landing_date"
        )
