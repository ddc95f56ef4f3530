"""Great-circle distances between coordinates, and planning constants for road estimates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Planning constants: Earth's radius, the ratio of road to great-circle distance, and mean truck speed.
EARTH_RADIUS_KM = 6371
ROAD_FACTOR = 1.28
MEAN_SPEED_KPH = 62


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance between two structs with ``lat`` and ``lon`` in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.pow(F.sin(F.radians(degrees) / 2), 2)

    cos_lat_product = F.cos(F.radians(start["lat"])) * F.cos(F.radians(end["lat"]))
    hav_angle = haversine(end["lat"] - start["lat"]) + cos_lat_product * haversine(
        end["lon"] - start["lon"]
    )
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def road_km(start: Column, end: Column) -> Column:
    """Estimate the road distance between two coordinates."""
    return great_circle_km(start, end) * ROAD_FACTOR
