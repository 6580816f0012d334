"""Storm system detection: cluster severe readings that are adjacent in space and time."""

from itertools import count, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    struct,
    to_date,
    when,
    xxhash64,
)

from skyledger.functions.geo import has_valid_coordinates, normalize_longitude
from skyledger.operators.joins import salted_join
from skyledger.session import materialize

# Force 7 on the Beaufort scale, in m/s.
SEVERE_WIND_THRESHOLD = 13.9
CELL_DAY_KEY = ("date", "cell_lat", "cell_lon")


def detect_storm_systems(readings: DataFrame) -> DataFrame:
    """Cluster readings with a thunderstorm or at least near-gale wind, and return one row per storm system.

    A system is a connected component of adjacent cell-days (one-degree grid cell and date), with no size limit.
    It is identified by its minimum cell-day: ``start_date``, ``cell_lat`` and ``cell_lon``.
    """
    is_severe = (col("wind_speed") >= SEVERE_WIND_THRESHOLD) | (
        col("weather_main") == "Thunderstorm"
    )
    severe_site_days = materialize(
        readings.filter(has_valid_coordinates() & is_severe)
        .groupBy(
            to_date("dt").alias("date"),
            floor("latitude").cast("int").alias("cell_lat"),
            floor(normalize_longitude(col("longitude"))).cast("int").alias("cell_lon"),
            "id",
        )
        .agg(F.max("wind_speed").alias("wind_speed"))
        .withColumn("node", _cell_day_id())
    )
    cells = severe_site_days.select("node", *CELL_DAY_KEY).distinct()
    forward_offsets = [
        offset for offset in product((-1, 0, 1), repeat=3) if offset > (0, 0, 0)
    ]
    neighbours = cells.select(
        "node",
        explode(array(*[_cell_day_id(*offset) for offset in forward_offsets])).alias(
            "other"
        ),
    )
    edges = neighbours.join(
        cells.select(col("node").alias("other")), "other", "left_semi"
    )
    members = salted_join(
        severe_site_days,
        connected_components(edges),
        ["node"],
        spread_by=["id"],
        how="left",
    )
    systems = members.groupBy(coalesce("component", "node")).agg(
        F.min(struct(col("date").alias("start_date"), "cell_lat", "cell_lon")).alias(
            "origin"
        ),
        F.max("date").alias("end_date"),
        count_distinct("node").alias("cell_days"),
        count_distinct("id").alias("site_count"),
        F.max("wind_speed").alias("peak_wind_speed"),
    )
    return systems.select(
        "origin.*", "end_date", "cell_days", "site_count", "peak_wind_speed"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the (``node``, ``other``) edge list with its ``component``, the ID of one member node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
    In each iteration, every node takes the lowest-hash node among itself and its neighbours as its representative,
    and nodes with the same representative merge. This removes a constant fraction of the nodes, so even a long chain
    converges in O(log n) iterations.
    """
    edges = materialize(edges)
    mappings = []
    for seed in count():
        endpoints = edges.select(
            explode(array("node", "other")).alias("end"),
            _min_hash_node(seed).alias("pick"),
        )
        mapping = endpoints.groupBy(col("end").alias("node")).agg(
            min_by("pick", _hash("pick", seed)).alias("pick")
        )
        mapping = materialize(mapping)
        mappings.append(mapping)
        contracted = (
            edges.join(mapping, "node")
            .join(mapping.toDF("other", "other_pick"), "other")
            .filter("pick != other_pick")
        )
        endpoints = (
            least("pick", "other_pick").alias("node"),
            greatest("pick", "other_pick").alias("other"),
        )
        edges = materialize(contracted.select(*endpoints).distinct())
        if edges.isEmpty():
            break

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(components.toDF("pick", "component"), "pick", "left")
        components = resolved.select(
            "node", coalesce("component", "pick").alias("component")
        )
    return components


def _hash(column: str, seed: int) -> Column:
    return xxhash64(lit(seed), column)


def _min_hash_node(seed: int) -> Column:
    return when(_hash("node", seed) < _hash("other", seed), col("node")).otherwise(
        col("other")
    )


def _cell_day_id(
    day_offset: int = 0, lat_offset: int = 0, lon_offset: int = 0
) -> Column:
    """Encode the row's cell-day, shifted by the given offsets, as an integer ID.

    Longitude wraps around; the latitude range is padded so that offsets cannot cause collisions.
    """
    return expr(
        f"(CAST(unix_date(date) + {day_offset} AS BIGINT) * 200 + cell_lat + {lat_offset}) * 360 + pmod(cell_lon + {lon_offset}, 360)"
    )
