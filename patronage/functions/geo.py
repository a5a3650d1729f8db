"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km between two `struct<lat, lng>` coordinates given in degrees."""
    start_lat = F.radians(start["lat"])
    end_lat = F.radians(end["lat"])
    lat_term = F.sin((end_lat - start_lat) / 2) ** 2
    lng_term = F.sin(F.radians(end["lng"] - start["lng"]) / 2) ** 2
    haversine = lat_term + F.cos(start_lat) * F.cos(end_lat) * lng_term
    # Floating-point error can push the value just outside [0, 1].
    clamped = F.when(haversine > 1, 1.0).otherwise(F.abs(haversine))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
