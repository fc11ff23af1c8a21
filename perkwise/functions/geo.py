"""Geospatial distance functions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, least, lit, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Return the haversine distance in km between points in degrees; null if either is invalid."""
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = _haversine(lat_b - lat_a) + cos_lat_product * _haversine(lon_b - lon_a)
    distance = 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))
    return when(
        _is_valid_coordinate(lat_a, lon_a) & _is_valid_coordinate(lat_b, lon_b),
        distance,
    )


def _haversine(degrees: Column) -> Column:
    return sin(radians(degrees) / 2) ** 2


def _is_valid_coordinate(lat: Column, lon: Column) -> Column:
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
