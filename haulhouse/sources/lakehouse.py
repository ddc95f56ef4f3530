"""Table definitions and storage layouts for one lakehouse environment."""

from collections.abc import Callable
from datetime import date
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulhouse import schemas
from haulhouse.functions.parsing import parse_timestamp
from haulhouse.functions.times import HOUR, format_utc_date
from haulhouse.session import create_temp_dir
from haulhouse.sources.contents import TableSnapshot
from haulhouse.sources.feed_tables import FeedTable
from haulhouse.sources.files import Folder
from haulhouse.sources.tables import (
    UNDATED_PARTITION,
    MergeOnReadTable,
    MetadataTable,
    Table,
)

NAMESPACES = frozenset(
    {"bronze", "silver", "gold", "mart", "telematics", "lists", "etl"}
)

_SILVER_SCHEMAS = {
    "dim_carriers": schemas.columns(schemas.CARRIER, schemas.LANDING_METADATA),
    "dim_lanes": schemas.columns(schemas.LANE, schemas.LANDING_METADATA),
    "fuel_purchases": schemas.FUEL_PURCHASE,
}


class Grain(Enum):
    """Granularity of a shipment table's pickup partitions. It does not affect row values, and a table may mix both.

    Daily partitions keep nightly merges small. Monthly partitions produce fewer files and suit fully rebuilt tables.
    """

    DAY = "yyyy-MM-dd"
    MONTH = "yyyy-MM"


def get_partitions_for_date(pickup_date: date) -> list[str]:
    """Return the daily and monthly partitions that may contain ``pickup_date``."""
    return [pickup_date.isoformat(), pickup_date.isoformat()[:7]]


def epoch_hour(timestamp: Column | str) -> Column:
    """Return a timestamp as whole hours since the Unix epoch, used to partition the alert counts."""
    return F.floor(F.unix_seconds(timestamp) / HOUR)


def _landing_date_partition() -> Column:
    return F.coalesce(F.col("landing_date").cast("string"), F.lit(UNDATED_PARTITION))


class Lakehouse:
    """Catalog of the tables under ``root``, each stored in the directory of one of the :data:`NAMESPACES`."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        grain: Grain = Grain.DAY,
        environment: str = "dev",
    ):
        self.spark = spark
        self.root = Folder(spark, str(root))
        self.grain = grain
        self.environment = environment

        self.control = MetadataTable(
            self.root / "etl/ingestion_control", schemas.CONTROL
        )
        self.source_columns = MetadataTable(
            self.root / "etl/source_columns", schemas.SOURCE_COLUMNS
        )
        self.run_log = MetadataTable(self.root / "etl/run_log", schemas.RUN_LOG)
        self.failure_notices = MetadataTable(
            self.root / "etl/failure_notices", schemas.FAILURE_NOTICE
        )
        self.quality_results = MetadataTable(
            self.root / "etl/quality_results", schemas.RECORDED_CHECK
        )
        self.gold_lineage = MetadataTable(
            self.root / "etl/gold_lineage", schemas.LINEAGE
        )

        self.cities = self._table("lists/cities", schemas.CITY)
        self.user_regions = self._table("lists/user_regions", schemas.USER_REGION)

        self.shipments = self._by_pickup(
            "silver/shipments", schemas.LOADED_SHIPMENT, "shipment_id"
        )
        self.live_shipments = self._by_pickup(
            "silver/live_shipments", schemas.SHIPMENT_VERSION, "shipment_id"
        )
        self.quarantine = self._table(
            "silver/quarantine_shipments",
            schemas.QUARANTINED_SHIPMENT,
            lambda: F.col("load_id"),
        )

        self.facts = self._by_pickup(
            "gold/fact_shipments", schemas.STORED_FACT, "date_key", "carrier_id"
        )
        self.dim_date = self._table("gold/dim_date", schemas.CALENDAR, None, "date")
        self.dim_carriers = self._table(
            "gold/dim_carriers", schemas.CARRIER, None, "carrier_id"
        )
        self.dim_lanes = self._table("gold/dim_lanes", schemas.LANE, None, "lane_id")
        self.scorecard = self._table(
            "mart/carrier_scorecard", schemas.SCORECARD, lambda: F.col("year_month")
        )

        self.pings = FeedTable(
            self.root / "telematics/pings", schemas.PING, day_column="received_at"
        )
        self.rejects = FeedTable(
            self.root / "telematics/rejected_messages",
            schemas.REJECTED_MESSAGE,
            "received_at",
            "received_at",
        )
        self.alerts = FeedTable(self.root / "telematics/alerts", schemas.ALERT)
        self.notifications = FeedTable(
            self.root / "telematics/notifications", schemas.NOTIFICATION
        )
        self.positions = MergeOnReadTable(
            self._table("telematics/positions", schemas.POSITION), "truck_id", "ts"
        )
        self.latest_arrival = MetadataTable(
            self.root / "telematics/latest_arrival", schemas.ARRIVAL
        )
        self.alert_rate = self._hourly(
            "telematics/alert_rate", schemas.ALERT_COUNT, "bin_start"
        )
        self.alert_minutes = self._hourly(
            "telematics/alert_minutes", schemas.ALERT_COUNT, "bin_start"
        )
        self.escalations = self._hourly(
            "telematics/escalations", schemas.ESCALATION, "window_start"
        )

    @classmethod
    def at(
        cls, spark: SparkSession, root: str | None, grain: Grain = Grain.MONTH
    ) -> "Lakehouse":
        """Return the lakehouse at ``root``, or a temporary one on shared storage, for a standalone job."""
        return cls(spark, root or create_temp_dir(spark, "lakehouse"), grain)

    def exists(self) -> bool:
        """Return whether any table has been written to this lakehouse."""
        return any((self.root / namespace).exists() for namespace in NAMESPACES)

    def landing_schema(self, source: str) -> StructType | None:
        """Return a source's file schema, either built in or declared at onboarding, or None if unknown."""
        if source in schemas.LANDING_SCHEMAS or not self.source_columns.exists():
            return schemas.LANDING_SCHEMAS.get(source)
        schema_row = (
            self.source_columns.read().filter(F.col("table_name") == source).first()
        )
        return schema_row and StructType.fromDDL(schema_row.columns)

    def bronze(self, source: str) -> Table:
        """Return a source's bronze table: raw records with their landing date and file path.

        Shipments are partitioned by pickup date and onboarded sources by landing date. Master data is unpartitioned.
        """
        source_schema = self.landing_schema(source)
        schema = (
            schemas.columns(source_schema, schemas.PROVENANCE)
            if source_schema
            else None
        )
        partitioners = {
            "shipments": self._written_pickup_period,
            **dict.fromkeys(_SILVER_SCHEMAS),
        }
        return self._table(
            f"bronze/{source}",
            schema,
            partitioners.get(source, _landing_date_partition),
            key="landing_date",
        )

    def silver(self, source: str) -> Table:
        """Return a source's silver table of conformed rows."""
        return (
            self.shipments
            if source == "shipments"
            else self._table(f"silver/{source}", _SILVER_SCHEMAS.get(source))
        )

    def feeds(self) -> dict[str, FeedTable]:
        """Return the tables that streaming jobs append to, keyed by name."""
        return {
            "pings": self.pings,
            "rejected_messages": self.rejects,
            "alerts": self.alerts,
            "notifications": self.notifications,
        }

    def stream_checkpoint(self, name: str) -> str:
        """Return a stream's checkpoint location, stored alongside the tables because the two must stay consistent."""
        return (self.root / f"etl/streams/{name}").path

    def views(self) -> dict[str, DataFrame]:
        """Return the DataFrames that analysts query in SQL, keyed by view name."""
        tables = {
            "silver_shipments": self.shipments,
            "silver_live_shipments": self.live_shipments,
            "silver_quarantine_shipments": self.quarantine,
            **{f"silver_{source}": self.silver(source) for source in _SILVER_SCHEMAS},
            "gold_fact_shipments": self.facts,
            "gold_dim_date": self.dim_date,
            "gold_dim_carriers": self.dim_carriers,
            "gold_dim_lanes": self.dim_lanes,
            "mart_carrier_scorecard": self.scorecard,
            "etl_ingestion_control": self.control,
            "etl_run_log": self.run_log,
            "etl_failure_notices": self.failure_notices,
            "etl_quality_results": self.quality_results,
            "telematics_pings": self.pings,
            "telematics_alerts": self.alerts,
            "telematics_notifications": self.notifications,
            "telematics_positions": self.positions,
            "telematics_alert_rate": self.alert_rate,
            "telematics_escalations": self.escalations,
        }
        return {name: table.read() for name, table in tables.items()}

    def superseded(self) -> list[str]:
        """List the directories no longer referenced by any table. They are safe to delete while no job is running."""
        table_dirs = [
            self.root / namespace / name
            for namespace in NAMESPACES
            for name in (self.root / namespace).names()
        ]
        return sorted(
            path
            for table_dir in table_dirs
            for path in TableSnapshot(table_dir).superseded()
        )

    def _table(
        self,
        name: str,
        schema: StructType | None,
        partitioning: Callable[[], Column] | None = None,
        *sort_by: str,
        key: str | None = None,
    ) -> Table:
        if {"", ".", ".."} & set(name.split("/")) or name.count("/") != 1:
            raise ValueError(f"not a table name: {name!r}")
        return Table(self.root / name, schema, partitioning, sort_by, key)

    def _by_pickup(self, name: str, schema: StructType, *sort_by: str) -> Table:
        return self._table(
            name, schema, self._pickup_period, *sort_by, key="shipment_id"
        )

    def _hourly(self, name: str, schema: StructType, timestamp_column: str) -> Table:
        return self._table(
            name, schema, lambda: epoch_hour(timestamp_column).cast("string")
        )

    def _pickup_period(self) -> Column:
        return F.coalesce(
            format_utc_date("pickup_ts", self.grain.value), F.lit(UNDATED_PARTITION)
        )

    def _written_pickup_period(self) -> Column:
        """Derive the bronze partition from the raw pickup time, so a load finds its day's rows whenever they landed."""
        return F.coalesce(
            format_utc_date(parse_timestamp(F.col("pickup_ts")), self.grain.value),
            F.lit(UNDATED_PARTITION),
        )
