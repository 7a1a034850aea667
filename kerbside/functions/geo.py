"""Geospatial expressions using a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_METRES = 6_371_000


def metres_between(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    lat_term = F.pow(sin((radians(lat_b) - radians(lat_a)) / 2), 2)
    lon_term = F.pow(sin((radians(lon_b) - radians(lon_a)) / 2), 2)
    half_chord = sqrt(
        F.abs(lat_term + cos(radians(lat_a)) * cos(radians(lat_b)) * lon_term)
    )
    return (
        2 * EARTH_RADIUS_METRES * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
    )


def to_cartesian(latitude: str, longitude: str) -> dict[str, Column]:
    """Return Cartesian coordinates in metres. A grid over them has no discontinuity at the poles or antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_METRES * cos(lat)
    return {
        "x": xy_radius * cos(lon),
        "y": xy_radius * sin(lon),
        "z": EARTH_RADIUS_METRES * sin(lat),
    }
