"""Geospatial column functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
VALID_COORDINATES = "latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180"


def haversine_distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two ``latitude``/``longitude`` structs (in degrees)."""
    lat_a, lon_a, lat_b, lon_b = (
        F.radians(point[axis])
        for point in (point_a, point_b)
        for axis in ("latitude", "longitude")
    )
    lat_term = F.sin((lat_b - lat_a) / 2)
    lon_term = F.sin((lon_b - lon_a) / 2)
    haversine = lat_term * lat_term + F.cos(lat_a) * F.cos(lat_b) * lon_term * lon_term
    # Clamp to 1: rounding can push antipodal points just above it, where asin is undefined.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
