"""Map layers: readings aggregated into cells, and interpolated onto a grid."""

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    ceil,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    to_date,
    when,
)

from skyledger.functions.geo import (
    EARTH_RADIUS_KM,
    distance_km,
    has_valid_coordinates,
    normalize_longitude,
)
from skyledger.functions.measures import is_plausible
from skyledger.functions.time import timestamp_lit
from skyledger.operators.keys import first_per_key

# Distances are clamped to this minimum to cap the weight of sites very close to a grid point.
MIN_DISTANCE_KM = 1.0


def weather_map_cells(
    readings: DataFrame, cell_sizes: Sequence[int] = (1, 5, 15)
) -> DataFrame:
    """Aggregate daily weather per map cell at each size in whole degrees. Cells are keyed by their south-west corner.

    Readings are pre-aggregated by site, day and one-degree cell, so only the aggregates are replicated for each size.
    """
    site_days = (
        readings.filter(has_valid_coordinates() & is_plausible("temperature"))
        .groupBy(
            "id",
            to_date("dt").alias("date"),
            least(floor("latitude"), lit(89)).cast("int").alias("cell_lat"),
            floor(normalize_longitude(col("longitude"))).cast("int").alias("cell_lon"),
        )
        .agg(
            count("*").alias("readings"),
            F.sum("temperature").alias("degrees"),
            F.max("wind_speed").alias("wind"),
        )
    )
    corners = {
        name: col(name) - pmod(name, "cell_size") for name in ("cell_lat", "cell_lon")
    }
    return (
        site_days.withColumn("cell_size", explode(lit(list(cell_sizes))))
        .withColumns(corners)
        .groupBy("cell_size", *corners, "date")
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("id").alias("site_count"),
            (F.sum("degrees") / F.sum("readings")).alias("avg_temperature"),
            F.max("wind").alias("max_wind_speed"),
        )
    )


def interpolated_temperature_grid(
    readings: DataFrame,
    as_of: datetime,
    max_age: timedelta = timedelta(hours=6),
    radius_km: float = 100.0,
    points_per_degree: int = 2,
) -> DataFrame:
    """Interpolate each site's latest temperature onto nearby grid points, weighted by inverse squared distance.

    Each site is exploded into its surrounding grid points, so there is no join and cost scales with the site count.
    """
    recent = readings.filter(
        col("dt").between(timestamp_lit(as_of - max_age), timestamp_lit(as_of))
    )
    sites = first_per_key(
        recent.filter(has_valid_coordinates() & is_plausible("temperature")),
        ["id"],
        ["-dt"],
    )
    distance = distance_km(*map(col, ("latitude", "longitude", "grid_lat", "grid_lon")))
    candidates = _explode_grid_points(sites, radius_km, points_per_degree).withColumn(
        "km", distance
    )
    weight = 1 / F.pow(greatest("km", lit(MIN_DISTANCE_KM)), 2)
    weighted_mean = F.sum(weight * col("temperature")) / F.sum(weight)
    temperature = least(
        greatest(weighted_mean, F.min("temperature")), F.max("temperature")
    )
    return (
        candidates.filter(col("km") <= radius_km)
        .groupBy("grid_lat", "grid_lon")
        .agg(count("*").alias("site_count"), temperature.alias("temperature"))
    )


def _explode_grid_points(
    sites: DataFrame, radius_km: float, per_degree: int
) -> DataFrame:
    """Explode each site into one row per grid point in the bounding box of its search radius."""
    angle = radius_km / EARTH_RADIUS_KM
    lon_offset = 180 * per_degree
    lon_count = 360 * per_degree

    def grid_indexes(centre: str, delta: Column | float) -> Column:
        return sequence(
            floor((col(centre) - delta) * per_degree),
            ceil((col(centre) + delta) * per_degree),
        )

    covers_pole = F.abs("latitude") + math.degrees(angle) >= 90
    lon_delta = degrees(
        asin(least(math.sin(angle) / cos(radians("latitude")), lit(1.0)))
    )
    lon_indexes = when(covers_pole, sequence(lit(1), lit(lon_count))).otherwise(
        grid_indexes("longitude", lon_delta)
    )
    return (
        sites.withColumn("row", explode(grid_indexes("latitude", math.degrees(angle))))
        .filter(F.abs("row") <= 90 * per_degree)
        .withColumn("column", explode(lon_indexes))
        .withColumn("grid_lat", col("row") / per_degree)
        .withColumn(
            "grid_lon",
            (pmod(col("column") + lon_offset, lit(lon_count)) - lon_offset)
            / per_degree,
        )
    )
