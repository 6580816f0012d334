"""Operators that partition a time series by period must match a single pass over the full series."""

from datetime import date, timedelta

from skyledger.operators import climate, forecast_skill, site_series
from tests.builders import NOON, make_df, hours, reading, station_record, slot
from tests.support import assert_same_rows, to_tuples


def series(spark, temperatures_by_hour):
    rows = [
        reading(NOON + hours(hour), temperature=value)
        for hour, value in temperatures_by_hour
    ]
    return make_df(spark, "weather_current", rows)


def test_polling_gap_must_exceed_twelve_hours(spark):
    times = [NOON + hours(offset) for offset in (-60, -48, -36, -30, 1)]
    times[2] += timedelta.resolution
    gaps_df = site_series.polling_gaps(
        make_df(spark, "weather_current", map(reading, times)), NOON
    )
    assert_same_rows(
        gaps_df.select("gap_start", "gap_end", "is_open"),
        [(*times[1:3], False), (times[3], NOON, True)],
    )


def test_detects_stuck_sensor_runs_within_and_across_days(spark):
    temperatures = [
        1.0,
        *[2.0] * 6,
        *[1.0] * 80,
        None,
        *[1.0] * 5,
        3.0,
        *[1.0] * 14,
        *[None] * 7,
    ]
    runs_df = site_series.detect_stuck_sensor_runs(
        series(spark, enumerate(temperatures))
    ).orderBy("started_at")
    assert to_tuples(runs_df, "started_at", "reading_count", "temperature") == [
        (NOON + hours(1), 6, 2.0),
        (NOON + hours(7), 80, 1.0),
        (NOON + hours(94), 14, 1.0),
    ]


def test_hourly_interpolation_fills_only_short_gaps(spark):
    readings_df = series(
        spark,
        [(0.25, 99.0), (0.5, 0.0), (2.5, 4.0), (2.75, 9.0), (12, 7.0), (21.5, 1.0)],
    )
    hourly_df = site_series.interpolate_hourly_temperatures(readings_df).drop("id")
    expected = [
        (NOON + hours(1), 1.0, False),
        (NOON + hours(2), 3.0, False),
        (NOON + hours(12), 7.0, True),
    ]
    assert_same_rows(hourly_df, expected)


def test_forecast_revisions_are_tracked_across_issue_dates(spark):
    issues = [
        (-50, 1.0, "Rain"),
        (-49, 2.0, "Snow"),
        (-26, None, "Rain"),
        (-25, 9.0, "Clear"),
        (-1, 8.0, None),
    ]
    rows = [
        slot(extracted_at=NOON + hours(hour), temperature=value, weather_main=main)
        for hour, value, main in issues
    ]
    revisions_df = forecast_skill.summarize_forecast_revisions(
        make_df(spark, "weather_forecast", [*rows, slot(site=2)])
    )
    assert to_tuples(revisions_df.drop("forecast_id")) == [(4, 1.0, 8.0, 7.0, 2)]


def test_heat_wave_spans_year_boundary_but_ends_at_missing_day(spark):
    def date_at(offset):
        return date(2024, 12, 30) + timedelta(days=offset)

    rows = [
        station_record(date_at(offset), "TMAX", 30.0 + offset)
        for offset in (0, 1, 2, 4, 5)
    ]
    rows += [
        station_record(date_at(-days_ago), "TMAX", 20.0) for days_ago in range(1, 46)
    ]
    assert to_tuples(
        climate.detect_heat_waves(make_df(spark, "climate_data", rows))
    ) == [("S1", date_at(0), date_at(2), 3, 20.0, 32.0)]


def test_annual_spells_end_at_missing_days_and_year_boundary(spark):
    amounts = {
        -1: 0.0,
        0: 0.0,
        1: 0.9,
        3: 0.0,
        4: 10.0,
        5: 1.0,
        6: 0.0,
        7: 2.0,
        8: None,
        9: 50.0,
    }
    rows = [
        station_record(date(2025, 1, 1) + timedelta(days=offset), "PRCP", amount)
        for offset, amount in amounts.items()
    ]
    indices_df = climate.compute_annual_indices(make_df(spark, "climate_data", rows))
    columns = (
        "year",
        "frost_days",
        "heavy_rain_days",
        "longest_dry_spell",
        "max_5day_precipitation",
    )
    assert_same_rows(
        indices_df.select(*columns),
        [(2024, None, 0, 1, None), (2025, None, 2, 2, 13.0)],
    )
