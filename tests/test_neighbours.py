"""Tests for nearest-neighbour search and storm detection against brute force, on data dense enough to force cell splits."""

import math
from datetime import date, timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, collect_list, lit, rand

from skyledger.operators import places, storms
from skyledger.operators.neighbours import NeighbourSearch
from skyledger.operators.similarity import find_similar_cities
from skyledger.queries import lookups, lookups_sql
from tests.builders import NOON, make_df, hours, reading, write_inputs
from tests.support import assert_matches_sql, assert_same_rows, to_tuples


def random_position(rng, stddev):
    """Return random coordinates near a fixed town, the antimeridian or the North Pole."""
    latitude, longitude = rng.choice(
        [(52.0, -1.0), (52.0, -1.0), (0.0, 180.0), (90.0, rng.uniform(-180, 180))]
    )
    latitude = rng.gauss(latitude, stddev)
    longitude = rng.gauss(longitude, stddev)
    return {
        "latitude": min(latitude, 180 - latitude),
        "longitude": (longitude + 180) % 360 - 180,
    }


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory):
    rng = Random(5)
    readings = [
        reading(
            NOON - hours(rng.randrange(40) / 2),
            id=site_id,
            **random_position(rng, rng.choice([1e-4, 0.3])),
        )
        for site_id in range(3000)
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": NOON - hours(rng.randrange(-14, 44) / 2),
            **random_position(rng, 0.6),
        }
        for request_id in range(400)
    ]
    return write_inputs(
        tmp_path_factory.mktemp("crowded"),
        weather_current=readings,
        point_requests=requests,
    )


def test_weather_at_coordinates_matches_sql_on_dense_data(spark, crowded_dir):
    result_df = lookups.weather_at_coordinates(spark, crowded_dir)
    assert_matches_sql(result_df, lookups_sql.WEATHER_AT_COORDINATES, crowded_dir)


def test_weather_at_point_and_time_matches_sql_on_dense_data(spark, crowded_dir):
    result_df = lookups.weather_at_point_and_time(spark, crowded_dir)
    assert_matches_sql(result_df, lookups_sql.WEATHER_AT_POINT_AND_TIME, crowded_dir)


def test_neighbour_search_prunes_most_candidates_in_dense_cell(spark):
    def make_random_points(size, role, seed):
        coordinates = [
            rand(seed + 100 * axis).alias(f"{role}_{axis}") for axis in range(2)
        ]
        return spark.range(size).select(
            col("id").alias(role), *coordinates, lit(0).cast("long").alias("cell")
        )

    probes_df = make_random_points(200, "probe", 1).withColumn("reach", lit(2.0))
    points_df = make_random_points(5000, "point", 1000)
    candidate_counts = (
        NeighbourSearch(2, ["probe"])
        .candidates(probes_df, points_df)
        .groupBy("probe")
        .count()
        .collect()
    )
    assert (
        len(candidate_counts) == 200
        and sum(row["count"] for row in candidate_counts) < 200 * 5000 / 8
    )


def test_search_radius_is_configurable(spark):
    requests_df = make_df(
        spark, "point_requests", [(1, 0.0, 179.9, NOON), (2, None, 0.0, NOON)]
    )
    readings_df = make_df(
        spark, "weather_current", [reading(latitude=0.0, longitude=-179.9)]
    )
    for max_km, expected_site_id in [(22.3, 1), (22.2, None)]:
        result_df = places.get_weather_at_coordinates(requests_df, readings_df, max_km)
        assert_same_rows(
            result_df.select("request_id", "id"), [(1, expected_site_id), (2, None)]
        )


def test_similar_cities_match_brute_force_on_large_input_with_duplicates(spark):
    rng = Random(7)
    profiles = {f"Copy {i:03}": [5.0] * 7 for i in range(300)}
    for i in range(600):
        base_temperature = rng.choice([rng.uniform(-30, 35)] * 50 + [290])
        profiles[f"City {i:03}"] = [
            base_temperature + rng.gauss(0, 3) for _ in range(7)
        ]
    rows = [
        (date(2025, 3, 5 + day), name, "XA", value)
        for name, profile in {**profiles, "Six days": [5.0] * 6}.items()
        for day, value in enumerate(profile)
    ]
    temperatures_df = make_df(
        spark,
        "date DATE, city_name STRING, country_code STRING, avg_temperature DOUBLE",
        rows,
    )
    expected = []
    for name, profile in profiles.items():
        neighbours = sorted(
            (math.dist(profile, profiles[other]), other)
            for other in profiles
            if other != name
        )
        expected += [
            (name, "XA", rank, other, "XA", distance)
            for rank, (distance, other) in enumerate(neighbours[:5], 1)
        ]
    assert_same_rows(find_similar_cities(temperatures_df, NOON), expected)
    subset_df = temperatures_df.filter(
        "city_name IN ('City 000', 'City 001', 'Copy 000')"
    )
    assert find_similar_cities(subset_df, NOON).count() == 6


def test_storm_track_circling_the_globe_is_one_system(spark):
    def make_severe_reading(day, longitude, latitude=10.5):
        return reading(
            NOON + timedelta(days=day),
            id=day % 7,
            latitude=latitude,
            longitude=longitude,
            wind_speed=14.0,
        )

    track = [
        make_severe_reading(step // 2, (step + 270) % 360 - 179.5)
        for step in range(400)
    ]
    systems_df = storms.detect_storm_systems(
        make_df(
            spark,
            "weather_current",
            [*track, make_severe_reading(0, 90.5, latitude=12.0), reading()],
        )
    )
    assert to_tuples(systems_df.orderBy("cell_lat")) == [
        (NOON.date(), 10, 90, NOON.date() + timedelta(days=199), 400, 7, 14.0),
        (NOON.date(), 12, 90, NOON.date(), 1, 1, 14.0),
    ]


def test_connected_components_match_brute_force(spark):
    rng = Random(11)
    edges = [tuple(rng.sample(range(600), 2)) for _ in range(330)]
    expected = {}
    for src, dst in edges:
        merged = expected.get(src, frozenset([src])) | expected.get(
            dst, frozenset([dst])
        )
        expected |= dict.fromkeys(merged, merged)
    components_df = storms.connected_components(
        make_df(spark, "node BIGINT, other BIGINT", edges)
    )
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(nodes) for _, nodes in actual) == sorted(
        map(sorted, set(expected.values()))
    )
