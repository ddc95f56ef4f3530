"""Data access for reports and models: stored lakehouse layers, or the same layers derived from bronze extracts."""

from dataclasses import replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.functions.parsing import conversions
from haulhouse.layers import gold, marts, silver, telematics
from haulhouse.operators.joins import skew_aware_join
from haulhouse.semantic.star import Star
from haulhouse.session import materialize_to_parquet
from haulhouse.sources.extracts import read_extract
from haulhouse.sources.lakehouse import Lakehouse

# Maps each bronze extract to its source name in the control table.
EXTRACT_TO_SOURCE = {
    "raw_shipments": "shipments",
    "raw_carriers": "dim_carriers",
    "raw_lanes": "dim_lanes",
    "raw_fuel": "fuel_purchases",
}


class Dataset:
    """Dataset backed by a directory of bronze extracts. Silver and gold are derived lazily, matching a full load."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark, self.location = spark, location

    def table(self, name: str) -> DataFrame:
        """Read an input table by its extract name."""
        return read_extract(self.spark, self.location, name)

    @cached_property
    def carriers(self) -> DataFrame:
        """The carrier dimension."""
        return gold.get_latest_dimension_rows(
            self.table("raw_carriers").withColumns(conversions(schemas.CARRIER)),
            "carrier_id",
        )

    @cached_property
    def lanes(self) -> DataFrame:
        """The lane dimension."""
        return gold.get_latest_dimension_rows(
            self.table("raw_lanes").withColumns(conversions(schemas.LANE)), "lane_id"
        )

    @cached_property
    def fuel(self) -> DataFrame:
        """Silver fuel purchases."""
        return silver.conform_fuel(self.table("raw_fuel"))

    @cached_property
    def shipments(self) -> DataFrame:
        """Silver shipments. The carrier columns joined during validation are kept for the star schema."""
        versions = silver.convert_shipments(self.table("raw_shipments"))
        return silver.filter_valid_rows(
            silver.validate_shipments(
                silver.deduplicate_shipments(versions), self.carriers
            )
        )

    def shipments_among(self, ids: DataFrame) -> DataFrame:
        """Return silver shipments whose ``shipment_id`` is in ``ids``, filtering before parsing and deduplication."""
        bronze = skew_aware_join(
            self.table("raw_shipments"), ids, "shipment_id", "left_semi"
        )
        return silver.filter_valid_rows(
            silver.build_full_batch(bronze, self.table("raw_carriers"))
        )

    @cached_property
    def star(self) -> Star:
        """The gold star schema."""
        return Star(
            gold.build_shipment_costs(self.shipments, self.lanes),
            self.carriers,
            self.lanes,
            gold.calendar(self.spark),
        )

    def keep_facts(self) -> None:
        """Materialize the fact table to shared storage, for reports that read it more than once."""
        self.star = replace(
            self.star,
            facts=materialize_to_parquet(
                self.star.facts.select(*schemas.STORED_FACT.names)
            ),
        )

    @cached_property
    def scorecard(self) -> DataFrame:
        """The monthly carrier scorecard."""
        return marts.scorecard(self.star.facts, self.carriers)

    @cached_property
    def rejects(self) -> DataFrame:
        """Telematics messages that did not produce a valid ping."""
        return telematics.rejected_messages(self.table("ping_messages"))

    def arrivals(self) -> DataFrame:
        """Return rows whose ``received_at`` values include the latest ping arrival time."""
        return self.table("raw_pings")

    def pings_after(self, cutoff: Column) -> DataFrame:
        """Return the pings whose ``ts`` is later than ``cutoff``."""
        return self.table("raw_pings").filter(F.col("ts") > cutoff)

    def alerts_after(self, cutoff: Column) -> DataFrame:
        """Return the alerts whose ``ts`` is later than ``cutoff``."""
        return telematics.alerts_from(self.pings_after(cutoff))


class StoredDataset(Dataset):
    """Dataset backed by a lakehouse. Layers are read as stored, so gold is from the last run to pass the quality gate."""

    def __init__(self, lake: Lakehouse):
        super().__init__(lake.spark, lake.root.path)
        self.lake = lake

    def table(self, name: str) -> DataFrame:
        lake = self.lake
        tables = {
            **{
                extract: lake.bronze(source)
                for extract, source in EXTRACT_TO_SOURCE.items()
            },
            "raw_pings": lake.pings,
            "cities": lake.cities,
            "user_regions": lake.user_regions,
            "ingestion_control": lake.control,
            "run_log": lake.run_log,
        }
        return tables[name].read()

    @cached_property
    def carriers(self) -> DataFrame:
        return self.lake.dim_carriers.read()

    @cached_property
    def lanes(self) -> DataFrame:
        return self.lake.dim_lanes.read()

    @cached_property
    def fuel(self) -> DataFrame:
        return self.lake.silver("fuel_purchases").read()

    @cached_property
    def shipments(self) -> DataFrame:
        return self.lake.shipments.read()

    def shipments_among(self, ids: DataFrame) -> DataFrame:
        return skew_aware_join(self.shipments, ids, "shipment_id", "left_semi")

    @cached_property
    def star(self) -> Star:
        return Star(
            self.lake.facts.read(), self.carriers, self.lanes, self.lake.dim_date.read()
        )

    def keep_facts(self) -> None:
        """No-op: the fact table is already materialized."""

    @cached_property
    def scorecard(self) -> DataFrame:
        return self.lake.scorecard.read()

    @cached_property
    def rejects(self) -> DataFrame:
        return self.lake.rejects.read()

    def arrivals(self) -> DataFrame:
        return (
            self.lake.latest_arrival.read()
            if self.lake.latest_arrival.exists()
            else super().arrivals()
        )

    def pings_after(self, cutoff: Column) -> DataFrame:
        return self.lake.pings.read(cutoff)

    def alerts_after(self, cutoff: Column) -> DataFrame:
        return self.lake.alerts.read(cutoff)


def open_dataset(spark: SparkSession, location: str) -> Dataset:
    """Open ``location`` as a lakehouse if it contains stored tables, otherwise as a directory of extracts."""
    lake = Lakehouse(spark, location)
    return StoredDataset(lake) if lake.exists() else Dataset(spark, location)
