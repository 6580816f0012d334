"""Spatial lookups that match requested coordinates to the nearest site or station."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    col,
    explode,
    floor,
    get,
    getbit,
    last,
    lit,
    max_by,
    sequence,
    struct,
    xxhash64,
)

from skyledger.functions.geo import distance_km, to_cartesian, has_valid_coordinates
from skyledger.functions.numbers import TOLERANCE
from skyledger.functions.time import MINUTE, floor_time
from skyledger.operators.air_quality import with_air_items
from skyledger.operators.climate import pivot_station_days
from skyledger.operators.daily import group_by_city_day, earliest_value
from skyledger.operators.joins import salted_join, prefilter_by_keys
from skyledger.operators.keys import first_per_key, union_batches
from skyledger.operators.neighbours import DISTANCE_TOLERANCE, NeighbourSearch
from skyledger.schemas import CITY_DAY
from skyledger.session import materialize

MAX_KM = 50.0
LOOKBACK = timedelta(hours=6)
COORDINATE_COLUMNS = ("latitude", "longitude")


def get_station_positions(inventory: DataFrame) -> DataFrame:
    """Return one position per station: the smallest valid (latitude, longitude) pair listed for it."""
    stations = (
        inventory.filter(has_valid_coordinates())
        .groupBy("station_id")
        .agg(F.min(struct(*COORDINATE_COLUMNS)).alias("position"))
    )
    return stations.select("station_id", "position.*")


def join_positions_within_radius(
    requests: DataFrame, sites: DataFrame, search: NeighbourSearch, max_km: float
) -> DataFrame:
    """Join each request to candidate sites within ``max_km``, including all neighbours required by ``search``.

    Both inputs have ``latitude`` and ``longitude``; the result keeps the site's and adds ``distance_km``. Cells are
    cubes in 3D Cartesian space, twice as wide as the search radius, so each request probes at most eight.
    """
    cell_size = 2 * (max_km + DISTANCE_TOLERANCE)
    vector = to_cartesian(col("latitude"), col("longitude"))
    points = sites.filter(has_valid_coordinates()).withColumns(
        {f"point_{axis}": value for axis, value in enumerate(vector)}
    )
    points = points.withColumn(
        "cell",
        xxhash64(*[floor(col(f"point_{axis}") / cell_size) for axis in range(3)]),
    )

    probes = requests.filter(has_valid_coordinates()).withColumns(
        {f"probe_{axis}": value for axis, value in enumerate(vector)}
    )
    min_indexes = [floor(col(f"probe_{axis}") / cell_size - 0.5) for axis in range(3)]
    cell = xxhash64(
        *[min_indexes[axis] + getbit("corner", lit(axis)) for axis in range(3)]
    )
    probes = (
        probes.withColumn("corner", explode(sequence(lit(0), lit(7))))
        .withColumns({"cell": cell, "reach": lit(float(max_km))})
        .withColumnsRenamed(
            {"latitude": "request_latitude", "longitude": "request_longitude"}
        )
        .drop("corner")
    )

    distance = distance_km(
        *map(col, ("request_latitude", "request_longitude", *COORDINATE_COLUMNS))
    )
    matches = (
        search.candidates(probes, points)
        .withColumn("distance_km", distance)
        .filter(col("distance_km") <= max_km)
    )
    return matches.select(
        *dict.fromkeys([*requests.columns, *sites.columns, "distance_km"])
    )


def find_nearest_positions(
    requests: DataFrame, sites: DataFrame, search: NeighbourSearch, max_km: float
) -> DataFrame:
    """Return the nearest sites to each request from ``join_positions_within_radius``, including ties."""
    min_distance = F.min("distance_km").over(Window.partitionBy(*search.probe_key))
    candidates = join_positions_within_radius(
        requests, sites, search, max_km
    ).withColumn("least", min_distance)
    return candidates.filter(col("distance_km") <= col("least") + TOLERANCE).drop(
        "least"
    )


def find_nearest_site(
    requests: DataFrame,
    sites: DataFrame,
    request_key: Sequence[str] = ("request_id",),
    site_key: str = "id",
    same: Sequence[str] = (),
    max_km: float = MAX_KM,
) -> DataFrame:
    """Return each request's key with its nearest site's columns and ``distance_km``, or nulls if no site matches.

    Request and site must match on the ``same`` columns, which are part of the request's key. Ties go to the lowest
    ``site_key``.
    """
    requests = requests.select(*request_key, *COORDINATE_COLUMNS)
    deduplicated_sites = first_per_key(sites, [*same, *COORDINATE_COLUMNS], [site_key])
    nearest = find_nearest_positions(
        requests, deduplicated_sites, NeighbourSearch(3, request_key, same), max_km
    )
    return requests.drop(*COORDINATE_COLUMNS).join(
        first_per_key(nearest, request_key, [site_key]), list(request_key), "left"
    )


def get_weather_at_coordinates(
    requests: DataFrame, readings: DataFrame, max_km: float = MAX_KM
) -> DataFrame:
    """Return current weather at each request's nearest site, using each site's latest reading with a valid position."""
    columns = (
        "city_name",
        "dt",
        "temperature",
        "humidity",
        "wind_speed",
        "weather_main",
    )
    sites = first_per_key(
        readings.filter(has_valid_coordinates()), ["id"], ["-dt"]
    ).select("id", *COORDINATE_COLUMNS, *columns)
    return find_nearest_site(requests, sites, max_km=max_km).select(
        "request_id", "id", "distance_km", *columns
    )


def air_pollution_at_coordinates(
    requests: DataFrame, air_payloads: DataFrame, max_km: float = MAX_KM
) -> DataFrame:
    """Return the nearest site's latest air-quality document for each request, with its ``aqi`` if present."""
    columns = ("payload_id", "extracted_at", "aqi", "body")
    latest = first_per_key(
        air_payloads.filter(has_valid_coordinates()),
        ["id"],
        ["-extracted_at", "-payload_id"],
    )
    sites = (
        with_air_items(latest)
        .withColumn("aqi", get("items.aqi", 0))
        .select("id", *COORDINATE_COLUMNS, *columns)
    )
    return find_nearest_site(requests, sites, max_km=max_km).select(
        "request_id", "id", "distance_km", *columns
    )


def get_weather_at_point_and_time(
    requests: DataFrame,
    readings: DataFrame,
    max_km: float = MAX_KM,
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Return each request's nearest reading in the ``lookback`` up to ``requested_at``. Ties go to the latest.

    Time is bucketed into periods of length ``lookback``, so a request spans the end of one and the start of the next.
    A position's first and last timestamps in a period then determine whether it has a matching reading. The spatial
    search runs on positions and the reading is looked up afterwards, which avoids joining requests to every reading
    from a high-volume site.
    """
    columns = ("dt", "temperature", "wind_speed", "weather_main")
    position_key = ["period", *COORDINATE_COLUMNS]
    until = col("requested_at")
    period = floor_time(until, lookback)
    probes = requests.select(
        "request_id",
        *COORDINATE_COLUMNS,
        (until - lit(lookback)).alias("since"),
        until.alias("until"),
        explode(array(period - lit(lookback), period)).alias("period"),
    )
    bucketed = readings.filter(has_valid_coordinates()).withColumn(
        "period", floor_time(col("dt"), lookback)
    )
    bucketed = materialize(
        _filter_matching_periods(bucketed, probes, "period").select(
            *position_key, "id", *columns
        )
    )
    positions = bucketed.groupBy(*position_key).agg(
        F.min("dt").alias("first"), F.max("dt").alias("last")
    )
    search = NeighbourSearch(3, ["request_id"], same=["period"], timed=True)
    nearest = materialize(
        find_nearest_positions(probes, positions, search, max_km).drop(
            "since", "first", "last"
        )
    )
    matches = salted_join(
        nearest,
        _as_of_join(nearest, bucketed, position_key),
        [*position_key, "until"],
        spread_by=["request_id"],
    )
    latest = first_per_key(matches, ["request_id"], ["-dt", "id"]).select(
        "request_id", "id", "distance_km", *columns
    )
    return requests.select("request_id").join(latest, "request_id", "left")


def city_daily_precipitation(
    readings: DataFrame,
    records: DataFrame,
    inventory: DataFrame,
    max_km: float = MAX_KM,
) -> DataFrame:
    """Return precipitation per city and day from the nearest station that measured it that day, or null if none."""
    position = struct(*COORDINATE_COLUMNS)
    city_days = group_by_city_day(readings).agg(
        earliest_value(position, has_valid_coordinates()).alias("position")
    )
    city_days = materialize(city_days.select(*CITY_DAY, "position.*"))
    station_days = _filter_matching_periods(
        pivot_station_days(records, "PRCP"), city_days, "date"
    ).join(get_station_positions(inventory), "station_id")
    station_days = station_days.select(
        "date",
        "station_id",
        *COORDINATE_COLUMNS,
        col("prcp").alias("total_precipitation"),
    )
    nearest = find_nearest_site(
        city_days, station_days, CITY_DAY, "station_id", same=["date"], max_km=max_km
    )
    return nearest.select(*CITY_DAY, "station_id", "distance_km", "total_precipitation")


def _filter_matching_periods(
    rows: DataFrame, lookup: DataFrame, period_column: str
) -> DataFrame:
    """Keep rows whose date or period occurs in ``lookup``. Calendar periods are few enough to broadcast safely."""
    return rows.join(
        broadcast(lookup.select(period_column).distinct()), period_column, "left_semi"
    )


def _as_of_join(requests: DataFrame, readings: DataFrame, key: list[str]) -> DataFrame:
    """For each ``key`` and ``until`` in ``requests``, return that key's latest reading at or before ``until``.

    Both sides are reduced to one row per key and timestamp, then sorted within one-minute buckets. Each bucket is
    seeded with the latest reading from earlier buckets, so no single task sorts all of a hot key's rows in a period.
    """
    reading = struct(
        "id", *[name for name in readings.columns if name not in ("id", *key)]
    )
    observations = prefilter_by_keys(readings, requests, key).select(
        *key, col("dt").alias("until"), reading.alias("reading")
    )
    events = materialize(
        union_batches(
            [observations, requests.select(*key, "until", lit(True).alias("is_asked"))]
        )
        .groupBy(*key, floor_time(col("until"), MINUTE).alias("minute"), "until")
        .agg(F.min("reading").alias("reading"), bool_or("is_asked").alias("is_asked"))
    )
    latest = last("reading", ignorenulls=True)
    latest_per_minute = events.groupBy(*key, "minute").agg(
        max_by("reading", "reading.dt").alias("reading")
    )
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("minute")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeded = union_batches(
        [events, latest_per_minute.withColumn("reading", latest.over(preceding_window))]
    )
    forward_filled = seeded.withColumn(
        "reading", latest.over(Window.partitionBy(*key, "minute").orderBy("until"))
    )
    return forward_filled.filter("is_asked").select(*key, "until", "reading.*")
