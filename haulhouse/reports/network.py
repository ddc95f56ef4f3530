"""Graph reports on the lane network: candidate lanes, routes from ports and carrier operating areas."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulhouse.dataset import open_dataset
from haulhouse.functions.geo import MEAN_SPEED_KPH, road_km
from haulhouse.operators.graphs import connected_components, shortest_paths
from haulhouse.operators.joins import skew_aware_join

# Block size for the cross join of cities. Each join key yields at most about CITIES_PER_BLOCK ** 2 rows.
CITIES_PER_BLOCK = 100


def lane_candidates(
    spark: SparkSession, location: str, min_km: float = 60
) -> DataFrame:
    """Return candidate lanes between listed cities, with estimated distance, driving time and a ``served`` flag.

    The output is quadratic in the number of cities, so this is meant for the planning list and not for
    data that grows with the business. Joining on pairs of hash blocks distributes the work evenly.
    """
    data = open_dataset(spark, location)
    cities = data.table("cities")
    num_blocks = max(1, math.ceil(cities.count() / CITIES_PER_BLOCK))

    def build_join_side(prefix: str, other_prefix: str) -> DataFrame:
        return cities.select(
            F.col("city").alias(f"{prefix}_city"),
            F.struct("lat", "lon").alias(prefix),
            F.pmod(F.hash("city"), F.lit(num_blocks)).alias(f"{prefix}_block"),
            F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
                f"{other_prefix}_block"
            ),
        )

    join_keys = ["origin_block", "dest_block"]
    city_pairs = (
        build_join_side("origin", "dest")
        .repartition(num_blocks, *join_keys)
        .join(build_join_side("dest", "origin"), join_keys)
    )
    pair_distances = city_pairs.filter("origin_city <> dest_city").withColumn(
        "km", road_km(F.col("origin"), F.col("dest"))
    )
    existing_lanes = data.lanes.select(
        "origin_city", "dest_city", F.lit(True).alias("has_lane")
    ).distinct()
    return skew_aware_join(
        pair_distances.filter(F.col("km") >= min_km),
        existing_lanes,
        ["origin_city", "dest_city"],
    ).select(
        "origin_city",
        "dest_city",
        F.round("km").cast("int").alias("distance_km"),
        (F.col("km") / MEAN_SPEED_KPH).alias("driving_hours"),
        F.isnotnull("has_lane").alias("served"),
    )


def port_shortest_routes(spark: SparkSession, location: str) -> DataFrame:
    """Find the shortest route over existing lanes from each port to each reachable city, breaking ties by fewest legs."""
    data = open_dataset(spark, location)
    valid_lanes = data.lanes.dropna(subset=["origin_city", "dest_city"]).filter(
        "distance_km > 0"
    )
    edges = valid_lanes.selectExpr(
        "origin_city AS src", "dest_city AS dst", "distance_km AS length"
    )
    routes = shortest_paths(
        edges, data.table("cities").filter("is_port").selectExpr("city AS source")
    )
    return routes.selectExpr(
        "source AS port_city", "node AS dest_city", "length AS total_km", "hops AS legs"
    )


def carrier_network_components(spark: SparkSession, location: str) -> DataFrame:
    """Group each carrier's cities into connected components based on the lanes it has shipped on."""
    facts = open_dataset(spark, location).star.facts_with("origin_city", "dest_city")
    edges = facts.selectExpr(
        "carrier_id", "origin_city AS src", "dest_city AS dst"
    ).dropna()
    return connected_components(edges, within=["carrier_id"]).toDF(
        "carrier_id", "city", "area", "area_cities"
    )
