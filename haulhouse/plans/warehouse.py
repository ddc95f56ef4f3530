"""Register gold and the finance mart as views in the Spark catalog for SQL users.

No data is copied. Each view references its table's directories as of publish time and is replaced in a
single catalog operation, so queries never see a partial write. Views last as long as the session's
catalog: they outlive the application only if the catalog is backed by a metastore.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from haulhouse import schemas
from haulhouse.layers import marts
from haulhouse.plans import publish
from haulhouse.sources.lakehouse import Lakehouse
from haulhouse.sources.tables import Table

SCORECARD = "carrier_scorecard_monthly"
LANE_VIEW = "v_lane_profitability"


@dataclass(frozen=True)
class Warehouse:
    """The SQL interface to a lakehouse. Environments that share a catalog need separate namespaces."""

    lake: Lakehouse
    gold: str = "gold"
    mart: str = "mart"

    def __post_init__(self):
        if self.gold.lower() == self.mart.lower():
            raise ValueError("gold and the mart need separate namespaces")

    def in_gold(self, name: str) -> str:
        """Return the quoted, qualified name of a gold table."""
        return f"{_quote_identifier(self.gold)}.{_quote_identifier(name)}"

    def in_mart(self, name: str) -> str:
        """Return the quoted, qualified name of a mart table or view."""
        return f"{_quote_identifier(self.mart)}.{_quote_identifier(name)}"

    def publish_gold(self) -> None:
        """Create or replace the four gold views over the current table files. Dependent views reflect the change."""
        lake = self.lake
        self._create_namespace(self.gold, "gold")
        self._point(self.in_gold("dim_date"), lake.dim_date)
        self._point(self.in_gold("dim_carriers"), lake.dim_carriers)
        self._point(self.in_gold("dim_lanes"), lake.dim_lanes)
        self._point(self.in_gold("fact_shipments"), lake.facts, schemas.FACT.names)

    def publish_mart(self) -> None:
        """Register the stored scorecard and create the lane view if it does not exist. Gold must be published first."""
        self._create_namespace(self.mart, "mart")
        self._point(self.in_mart(SCORECARD), self.lake.scorecard)
        ranking_sql = marts.rank_lanes_sql(
            self.in_gold("fact_shipments"), self.in_gold("dim_lanes")
        )
        self.lake.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.in_mart(LANE_VIEW)} AS {ranking_sql}"
        )

    def rebuild_gold(self) -> None:
        """Rebuild gold from stored silver and publish it. This updates the lane view but not the scorecard snapshot."""
        publish.build_gold(self.lake)
        self.publish_gold()

    def snapshot_scorecard(self) -> None:
        """Write the scorecard for all months from the published gold views, then publish the mart."""
        facts_df, carriers_df = (
            self.lake.spark.table(self.in_gold(name))
            for name in ("fact_shipments", "dim_carriers")
        )
        self.lake.scorecard.replace(marts.scorecard(facts_df, carriers_df))
        self.publish_mart()

    def lanes_beside_snapshot(self) -> DataFrame:
        """Query the mart's live lane view, adding the total shipment count from the scorecard snapshot."""
        snapshot_total_sql = (
            f"SELECT coalesce(sum(shipments), 0) FROM {self.in_mart(SCORECARD)}"
        )
        return self.lake.spark.sql(
            f"SELECT *, ({snapshot_total_sql}) AS snapshot_shipments FROM {self.in_mart(LANE_VIEW)}"
        )

    def _create_namespace(self, name: str, layer: str) -> None:
        """Create the namespace in its own directory, so dropping it does not delete any table data."""
        location = (
            (self.lake.root / f"catalog/{layer}")
            .path.replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        self.lake.spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {_quote_identifier(name)} LOCATION '{location}'"
        )

    def _point(
        self, view_name: str, table: Table, columns: list[str] | None = None
    ) -> None:
        fields = [table.schema[column] for column in columns or table.schema.names]
        if path_pattern := table.path_pattern():
            query = f"SELECT {', '.join(_quote_identifier(field.name) for field in fields)} FROM parquet.{_quote_identifier(path_pattern)}"
        else:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {_quote_identifier(field.name)}"
                for field in fields
            )
            query = f"SELECT {', '.join(null_exprs)} WHERE false"
        self.lake.spark.sql(f"CREATE OR REPLACE VIEW {view_name} AS {query}")


def _quote_identifier(identifier: str) -> str:
    return f"`{identifier.replace('`', '``')}`"
