"""The gold-layer star schema, with filter propagation from dimensions to the fact table."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulhouse import schemas
from haulhouse.operators.joins import skew_aware_join

# The join key and columns of each dimension other than the calendar.
DIMENSIONS = {
    "carriers": ("carrier_id", schemas.CARRIER.names),
    "lanes": ("lane_id", schemas.LANE.names),
}


@dataclass(frozen=True)
class Star:
    """A star schema with one fact table and three dimensions.

    Facts derived on the fly already include their dimension columns and are not joined again.
    Stored facts are joined to a dimension only when a report uses one of its columns.
    """

    facts: DataFrame
    carriers: DataFrame
    lanes: DataFrame
    calendar: DataFrame

    @property
    def is_derived(self) -> bool:
        """Whether the facts are derived on the fly, and so recomputed on every pass."""
        return set(schemas.LANE.names) <= set(self.facts.columns)

    def facts_with(self, *columns: str) -> DataFrame:
        """Left join the facts to the dimensions needed for ``columns``. Unmatched facts get null attributes."""
        facts_df = self.facts
        for dimension, (join_key, attributes) in DIMENSIONS.items():
            missing_columns = [
                name for name in attributes if name not in facts_df.columns
            ]
            if set(missing_columns) & set(columns):
                facts_df = skew_aware_join(
                    facts_df,
                    getattr(self, dimension).select(join_key, *missing_columns),
                    join_key,
                )
        return facts_df

    def where(self, dimension: str, condition: Column) -> "Star":
        """Filter ``carriers`` or ``lanes`` by ``condition`` and propagate the filter to the facts."""
        join_key, attributes = DIMENSIONS[dimension]
        members_df = getattr(self, dimension).filter(condition)
        missing_columns = [
            name for name in attributes if name not in self.facts.columns
        ]
        if missing_columns:
            facts_df = skew_aware_join(
                self.facts,
                members_df.select(join_key, *missing_columns),
                join_key,
                "inner",
            )
        else:
            facts_df = self.facts.filter(F.isnotnull(join_key) & condition)
        return replace(self, facts=facts_df, **{dimension: members_df})

    def from_cities(self, cities_df: DataFrame) -> "Star":
        """Filter the lanes and their facts to those whose ``origin_city`` is in ``cities_df``."""
        lanes_df = skew_aware_join(self.lanes, cities_df, "origin_city", "left_semi")
        if "origin_city" in self.facts.columns:
            return replace(
                self,
                lanes=lanes_df,
                facts=skew_aware_join(
                    self.facts, cities_df, "origin_city", "left_semi"
                ),
            )
        return replace(self, lanes=lanes_df).where("lanes", F.lit(True))
