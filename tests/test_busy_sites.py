"""Data skew tests: a site that reports every few seconds must be spread across tasks without changing results."""

from datetime import timedelta
from itertools import groupby
from random import Random
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import forecast_skill, places, site_series
from tests.builders import NOON, make_df, reading, slot
from tests.support import (
    assert_same_rows,
    force_skew_joins,
    get_physical_plan,
    to_tuples,
    settings,
)

STEP = timedelta(seconds=3)


@pytest.fixture(scope="module")
def busy_day():
    rng = Random(5)
    values = [
        value
        for _ in range(150)
        for value in [rng.choice([1.0, 2.0, None])] * rng.choice([1, 5, 6, 70])
    ]
    return [
        reading(NOON + i * STEP, temperature=value) for i, value in enumerate(values)
    ]


@pytest.fixture
def readings(spark, busy_day):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield make_df(spark, "weather_current", busy_day)


def max_partition_fraction(df) -> float:
    sizes = [
        row["count"]
        for row in df.checkpoint().groupBy(spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_stuck_sensor_runs_are_merged_across_partitions(readings, busy_day):
    runs = [
        list(run)
        for value, run in groupby(busy_day, lambda row: row["temperature"])
        if value is not None
    ]
    expected = [
        (1, run[0]["dt"], run[-1]["dt"], len(run), run[0]["temperature"])
        for run in runs
        if len(run) >= 6
    ]
    with patch.object(
        site_series, "number_runs", wraps=site_series.number_runs
    ) as number_runs_spy:
        assert_same_rows(site_series.detect_stuck_sensor_runs(readings), expected)
    by_minute, by_day, _ = (call.args[0] for call in number_runs_spy.call_args_list)
    assert (
        max_partition_fraction(by_minute) < 0.25 and by_day.count() < len(busy_day) / 8
    )


def test_neighbours_are_found_across_time_buckets(readings, busy_day):
    neighbours_df = site_series.with_neighbours(readings, "temperature")
    times = [row["dt"] for row in busy_day]
    expected = list(zip([None, *times], times, [*times[1:], None]))
    assert (
        to_tuples(neighbours_df.orderBy("dt"), "before.dt", "dt", "after.dt")
        == expected
    )
    with settings(readings.sparkSession, {"spark.sql.shuffle.partitions": "50"}):
        assert max_partition_fraction(neighbours_df) < 0.25


def test_latest_reading_is_forward_filled_across_empty_minutes(
    spark, readings, busy_day
):
    times = [NOON + timedelta(seconds=seconds) for seconds in range(-50, 12_000, 119)]
    requests = make_df(
        spark, "point_requests", [(i, 50.0, 0.0, time) for i, time in enumerate(times)]
    )
    result_df = places.get_weather_at_point_and_time(
        requests, readings.filter("temperature = 1")
    ).orderBy("request_id")
    reading_times = [row["dt"] for row in busy_day if row["temperature"] == 1]
    assert to_tuples(result_df, "dt") == [
        (max((dt for dt in reading_times if dt <= time), default=None),)
        for time in times
    ]


def test_hot_city_hour_key_is_salted(spark, readings, busy_day):
    with force_skew_joins():
        observed_df = forecast_skill.aggregate_observed_weather(
            make_df(spark, "weather_forecast", [slot()]), readings
        )
    values = [
        row["temperature"] for row in busy_day[:600] if row["temperature"] is not None
    ]
    assert "_salt" in get_physical_plan(observed_df)
    expected = [(len(values), sum(values) / len(values))]
    assert_same_rows(
        observed_df.select("reading_count", "observed_temperature"), expected
    )
