"""Coordinates and distances on a spherical Earth. Angles are in degrees, distances in kilometres."""

from pyspark.sql import Column
from pyspark.sql.functions import asin, col, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates() -> Column:
    """Check that the ``latitude`` and ``longitude`` columns are within their valid ranges."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def normalize_longitude(longitude: Column) -> Column:
    """Map longitude 180 to -180 so the antimeridian has a single representation."""
    return when(longitude == 180, -180.0).otherwise(longitude)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(latitude: Column, longitude: Column) -> list[Column]:
    """Convert to Earth-centred x, y and z, which need no special handling at the poles or the antimeridian."""
    lat = radians(latitude)
    lon = radians(longitude)
    xy_radius = EARTH_RADIUS_KM * cos(lat)
    return [xy_radius * cos(lon), xy_radius * sin(lon), EARTH_RADIUS_KM * sin(lat)]
