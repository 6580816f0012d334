"""Tests for daily and monthly rollups and dashboard datasets, using hand-computed expected values."""

from datetime import date

import pytest

from skyledger.operators import dashboard, filters, monitoring
from skyledger.operators.daily import aggregate_daily_weather
from skyledger.operators.monthly import temperature_trends, weather_patterns
from skyledger.queries import dashboard as dashboard_queries
from skyledger.schemas import CITY, PATTERNS
from tests.builders import NOON, at, make_df, hours, reading, slot
from tests.support import assert_same_rows, to_tuples


@pytest.fixture
def days(spark):
    return lambda *readings: aggregate_daily_weather(
        make_df(spark, "weather_current", readings), NOON
    )


def test_day_boundary_is_utc_midnight(spark, days):
    rows = [
        reading(at("2025-03-11T23:59:59.999999")),
        reading(at("2025-03-12T00:00")),
        reading(at("2025-03-13T00:00")),
    ]
    assert [row.date.day for row in days(*rows).orderBy("date").collect()] == [
        11,
        12,
        13,
    ]
    today_df = filters.filter_observations_by_date(
        make_df(spark, "weather_current", rows), date(2025, 3, 12)
    )
    assert to_tuples(today_df, "dt") == [(at("2025-03-12T00:00"),)]


def test_daily_aggregate_values(days):
    first = reading(
        id=2,
        latitude=None,
        longitude=2.0,
        humidity=70,
        pressure=1011,
        weather_main="Rain",
    )
    second = reading(
        id=3,
        latitude=3.0,
        longitude=3.0,
        humidity=71,
        pressure=1012,
        weather_main="Clear",
    )
    last = reading(
        NOON + hours(1),
        humidity=None,
        pressure=None,
        weather_main=None,
        temperature=None,
        temp_min=-1.0,
    )
    (day,) = days(last, second, first, reading(country_code=None)).collect()
    assert (day.latitude, day.longitude, day.avg_humidity, day.avg_pressure) == (
        3.0,
        2.0,
        70,
        1012,
    )
    assert (
        day.weather_condition,
        day.record_count,
        day.avg_temperature,
        day.min_temperature,
    ) == ("Clear", 3, 10, -1)


def test_trends_compare_days_against_full_period_mean(days):
    means = {"2025-01-01": 0.0, "2025-01-02": 10.0, "2025-02-01": 20.0}
    trends_df = temperature_trends(
        days(*[reading(at(day), temperature=mean) for day, mean in means.items()]), NOON
    )
    columns = ("month", "temperature_variance", "days_above_avg", "days_below_avg")
    assert_same_rows(trends_df.select(*columns), [(1, 50.0, 0, 1), (2, None, 1, 0)])
    assert to_tuples(dashboard.get_latest_trend(trends_df), *columns) == [
        (2, 50.0, 1, 0)
    ]


def test_same_name_cities_share_baseline_by_default(days):
    daily_df = days(
        reading(temperature=0.0), reading(id=2, country_code="XB", temperature=20.0)
    )
    assert sorted(to_tuples(temperature_trends(daily_df, NOON), "days_above_avg")) == [
        (0,),
        (1,),
    ]
    assert to_tuples(
        temperature_trends(daily_df, NOON, baseline_keys=CITY), "days_above_avg"
    ) == [(0,), (0,)]
    assert (
        dashboard.city_summary(daily_df).count(),
        dashboard.city_summary(daily_df, CITY).count(),
    ) == (1, 2)


def test_patterns_combine_same_month_across_years(days):
    daily_df = days(
        *[reading(at(day)) for day in ("2023-06-15", "2023-06-20", "2024-06-10")]
    )
    assert to_tuples(
        weather_patterns(daily_df, at("2024-06-15")), "month", "frequency"
    ) == [(6, 2)]


def test_heatmap_averages_same_name_cities(spark):
    patterns_df = make_df(
        spark,
        PATTERNS.columns,
        [("Aldby", "XA", 6, "Rain", 2), ("Aldby", "XB", 6, "Rain", 3)],
    )
    assert to_tuples(dashboard.pattern_heatmap(patterns_df)) == [
        ("Aldby", "Rain", *[0] * 5, 2.5, *[0] * 6)
    ]


def test_filters_by_date_and_city(days):
    rows = [reading(at(day)) for day in ("2024-01-30", "2024-01-31", "2024-05-01")]
    daily_df = days(*rows, reading(at("2024-05-01"), city_name="Brom"))
    assert {
        row.date.day
        for row in filters.filter_trailing_days(
            daily_df, at("2024-04-30T12:00"), 90
        ).collect()
    } == {31, 1}
    assert (
        filters.filter_cities(daily_df, ["Brom", "aldby"]).count(),
        filters.filter_cities(daily_df, []).count(),
    ) == (1, 0)
    assert filters.filter_city_date(daily_df, city="Aldby").count() == 3
    assert filters.filter_city_date(daily_df, "Aldby", date(2024, 5, 1)).count() == 1
    assert to_tuples(dashboard.distinct_cities(daily_df)) == [("Aldby",), ("Brom",)]


def test_daily_history_accepts_only_supported_ranges(days):
    daily_df = days(*[reading(NOON - hours(24 * days_ago)) for days_ago in (0, 7, 8)])
    assert dashboard.daily_history(daily_df, NOON, 7).count() == 2
    with pytest.raises(ValueError):
        dashboard.daily_history(daily_df, NOON, 8)


def test_upcoming_forecast_limit_is_global_not_per_city(spark):
    cities = enumerate(["F", "E", "D", "C", "B", "A", None])
    rows = [
        slot(NOON + hours(3 * step), site, city_name=name)
        for site, name in cities
        for step in range(-1, 40)
    ]
    forecast_df = dashboard.upcoming_forecast(
        make_df(spark, "weather_forecast", rows), NOON
    )
    expected = [
        (name, NOON + hours(3 * step)) for name in "ABCDE" for step in range(40)
    ]
    assert to_tuples(forecast_df, "city_name", "forecast_time") == expected


@pytest.mark.parametrize(
    ("query", "order"),
    [
        (
            dashboard_queries.daily_history,
            lambda row: (-row.date.toordinal(), row.city_name),
        ),
        (dashboard_queries.trend_history, lambda row: (-row.year, -row.month)),
        (dashboard_queries.pattern_listing, lambda row: (row.city_name, row.month)),
        (dashboard_queries.city_picker, lambda row: row.position),
        (dashboard_queries.variance_ranking, lambda row: row.position),
    ],
)
def test_listings_are_sorted(spark, tiny_dir, query, order):
    sort_keys = [order(row) for row in query(spark, tiny_dir).collect()]
    assert len(set(sort_keys)) > 1 and sort_keys == sorted(sort_keys)


def test_monitoring_handles_empty_store(store):
    status_df = monitoring.layer_status(
        store.readings.read(), store.daily.read(), store.trends.read()
    )
    assert_same_rows(
        status_df,
        [("raw", 0, "No data"), ("clean", 0, "Pending"), ("analytics", 0, "Pending")],
    )
    freshness_df = monitoring.data_freshness(
        store.readings.read(), store.daily.read(), store.forecasts.read()
    )
    assert to_tuples(freshness_df, "latest_record", "record_count") == [(None, 0)] * 3
