"""Expressions for coordinates, distances and country pairs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, greatest, least, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.01


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude, in degrees, are within range. NaN is invalid."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def great_circle_km(
    lat1: Column,
    lon1: Column,
    lat2: Column,
    lon2: Column,
    radius: float = EARTH_RADIUS_KM,
) -> Column:
    """Return the great-circle distance between two points given in degrees, or null if either is invalid.

    Combining the haversines to the second point and to its antipode keeps the result accurate at any distance.
    """
    half_dlon = radians(lon2 - lon1) / 2
    cos_product = cos(radians(lat1)) * cos(radians(lat2))
    hav = F.pow(sin(radians(lat2 - lat1) / 2), 2) + cos_product * F.pow(
        sin(half_dlon), 2
    )
    hav_antipode = F.pow(sin(radians(lat2 + lat1) / 2), 2) + cos_product * F.pow(
        cos(half_dlon), 2
    )
    return when(
        is_valid_coordinate(lat1, lon1) & is_valid_coordinate(lat2, lon2),
        2 * radius * atan2(sqrt(hav), sqrt(hav_antipode)),
    )


def undirected_pair_key(geo_a: Column | str, geo_b: Column | str) -> list[Column]:
    """Return ``geo_low`` and ``geo_high``, an order-independent key for a country pair."""
    return [
        least(geo_a, geo_b).alias("geo_low"),
        greatest(geo_a, geo_b).alias("geo_high"),
    ]
