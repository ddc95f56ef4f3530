"""Security roles: row-level security and access restrictions on columns and measures."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulhouse.operators.joins import skew_aware_join
from haulhouse.semantic.star import Star

# The origin cities of the home region.
HOME_REGION = ("Brakkemond", "Oltersluis", "Wendelvoort", "Kessemeer", "Zuiverhaal")

# Every measure and column that exposes margin or is derived from it.
MARGIN_COLUMNS = frozenset(
    {
        "margin",
        "margin_pct",
        "margin_per_km",
        "avg_lane_margin",
        "lanes_below",
        "margin_eur",
        "margin_rank",
        "margin_decile",
        "reprice_flag",
    }
)


@dataclass(frozen=True)
class Role:
    """A security role. ``restrict`` filters rows before any computation, so hidden facts cannot affect totals."""

    name: str
    restrict: Callable[[Star], Star]
    hidden: frozenset[str] = frozenset()
    sees_all_lanes: bool = True

    def refuse_hidden(self, names: Iterable[str]) -> None:
        """Raise ``PermissionError`` if any measure or column in ``names`` is hidden from this role."""
        if denied_names := sorted(self.hidden.intersection(names)):
            raise PermissionError(
                f"role {self.name} may not see {', '.join(denied_names)}"
            )

    def view(self, star: Star) -> Star:
        """Apply this role's row and column restrictions to the star schema."""
        restricted_star = self.restrict(star)
        return replace(restricted_star, facts=self._redacted(restricted_star.facts))

    def view_scorecard(self, scorecard_df: DataFrame, star: Star) -> DataFrame:
        """Filter the scorecard to this role's carriers. It aggregates all lanes, so regional roles are denied."""
        if not self.sees_all_lanes:
            raise PermissionError(
                f"role {self.name} may not see figures that cover other regions"
            )
        carriers_df = self.restrict(star).carriers.select("carrier_id")
        return self._redacted(
            skew_aware_join(scorecard_df, carriers_df, "carrier_id", "left_semi")
        )

    def _redacted(self, df: DataFrame) -> DataFrame:
        """Drop hidden columns. Without the alias, Spark would still resolve them in a filter or sort."""
        return df.drop(*self.hidden).alias("visible") if self.hidden else df


UNRESTRICTED = Role("unrestricted", lambda star: star)


def regional_manager(cities: Iterable[str] = HOME_REGION) -> Role:
    """Return a role restricted to lanes that originate in a fixed list of cities."""
    origins = list(cities)
    return Role(
        "regional manager",
        lambda star: star.where("lanes", F.col("origin_city").isin(origins)),
        sees_all_lanes=False,
    )


def carrier_portal(carrier_id: str) -> Role:
    """Return a role that restricts an external carrier to its own shipments and hides margin."""
    return Role(
        "carrier portal",
        lambda star: star.where("carriers", F.col("carrier_id") == carrier_id),
        MARGIN_COLUMNS,
    )


def get_user_grants(user_regions_df: DataFrame) -> DataFrame:
    """Return each user's distinct origin cities. UPNs are lowercased for case-insensitive matching."""
    valid_df = user_regions_df.filter(F.isnotnull("upn"))
    return valid_df.select(F.lower("upn").alias("upn"), "origin_city").distinct()


def signed_in_user(user_regions_df: DataFrame, upn: str) -> Role:
    """Return a role restricted to lanes from the cities granted to ``upn``. Without a grant, no lanes are visible."""
    cities_df = (
        get_user_grants(user_regions_df)
        .filter(F.col("upn") == F.lower(F.lit(upn)))
        .select("origin_city")
    )
    return Role(
        f"user {upn}", lambda star: star.from_cities(cities_df), sees_all_lanes=False
    )
