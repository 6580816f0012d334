"""Tests that compare column expressions with their plain Python equivalents."""

import math
from datetime import datetime, timedelta, timezone
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from skyledger.functions import geo, numbers, text, time
from tests.builders import at, make_df, hours

# DST edge cases: in New York, the second timestamp does not exist and the third is ambiguous.
TIMES = [
    at("2025-03-12T12:00:05.12"),
    at("2025-03-09T02:30:00"),
    at("2024-11-03T01:30:00.000001"),
]
TIMES += [at("1969-12-31T23:59:59.5"), at("9999-12-31T23:59:59.999999")]


def evaluate(spark, sql_type, values, expression):
    df = make_df(spark, f"value {sql_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression(col("value"))).collect()]


@pytest.mark.parametrize(
    ("expression", "expected"),
    [
        (time.clock_text, lambda value: f"{value:%H:%M}"),
        (time.compact_text, lambda value: f"{value:%Y%m%d_%H%M%S}"),
        (time.iso_text, lambda value: value.isoformat(timespec="microseconds")),
        (time.epoch_micros, lambda value: (value - time.EPOCH) // timedelta.resolution),
        (
            lambda value: time.floor_time(value, hours(3)),
            lambda value: value - (value - time.EPOCH) % hours(3),
        ),
    ],
)
def test_time_helpers_ignore_session_timezone(spark, expression, expected):
    assert evaluate(spark, "TIMESTAMP_NTZ", [*TIMES, None], expression) == [
        *map(expected, TIMES),
        None,
    ]


def test_timezone_aware_datetime_is_converted_to_utc(spark):
    tokyo_time = datetime(2025, 3, 13, 1, tzinfo=timezone(hours(9)))
    assert spark.range(1).select(time.timestamp_lit(tokyo_time)).first()[0] == at(
        "2025-03-12T16:00"
    )
    assert str(time.days_before(tokyo_time, 0)) == "2025-03-12"


def test_format_measure_matches_python(spark):
    rng = Random(1)
    values = [0.25, 0.35, -0.04, 0.05, 1234.55, *[i / 20 for i in range(-400, 400)]]
    values += [rng.uniform(-1e4, 1e4) for _ in range(300)]
    labels = evaluate(
        spark, "DOUBLE", [*values, None], lambda value: text.format_measure(value, "°C")
    )
    assert labels == [*[f"{value:.1f}°C" for value in values], None]


def test_count_label_adds_thousands_separators(spark):
    assert evaluate(spark, "BIGINT", [0, 999, 1234567], text.count_label) == [
        "0",
        "999",
        "1,234,567",
    ]


def test_title_case_matches_python(spark):
    values = [
        "dust/grit swirls",
        "LIGHT  rain",
        "o'clock 3rd",
        "éclair über\nalles",
        "",
    ]
    assert evaluate(spark, "STRING", [*values, None], text.title_case) == [
        *[value.title() for value in values],
        None,
    ]


def test_split_names_trims_whitespace_and_keeps_empty_tokens(spark):
    assert evaluate(spark, "STRING", [" a b,\t,\r\nc\n", None], text.split_names) == [
        ["a b", "", "c"],
        None,
    ]


def test_composite_key_is_null_if_any_part_is_null(spark):
    assert evaluate(
        spark, "INT", [7, None], lambda value: text.build_composite_key(lit("a"), value)
    ) == ["a_7", None]


def test_rounds_half_to_even(spark):
    assert evaluate(
        spark, "DOUBLE", [70.5, 71.5, -0.5, 70.51, None], numbers.nearest_int
    ) == [70, 72, 0, 71, None]
    values = [1.005, 1.015, -1.015, 2.675, 1.005 + 5e-10, 1.005 + 5e-9, 1.0049, None]
    rounded = evaluate(
        spark, "DOUBLE", values, lambda value: numbers.round_half_even(value, 2)
    )
    assert rounded == [1.0, 1.02, -1.02, 2.68, 1.0, 1.01, 1.0, None]


@pytest.mark.parametrize(
    ("positions", "degrees_apart"),
    [
        ((0, 179.9, 0, -179.9), 0.2),
        ((89.9, 0, 89.9, 180), 0.2),
        ((90, 10, 90, -70), 0),
        ((10, 20, -10, -160), 180),
    ],
)
def test_distance_handles_antimeridian_and_poles(spark, positions, degrees_apart):
    distance = (
        spark.range(1)
        .select(geo.distance_km(*[lit(float(value)) for value in positions]))
        .first()[0]
    )
    assert distance == pytest.approx(math.radians(degrees_apart) * 6371, abs=1e-3)
