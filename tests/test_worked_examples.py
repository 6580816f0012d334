"""Query tests on small synthetic datasets, with expected results calculated by hand from the intended behaviour."""

import json
import math
from datetime import date, timedelta

import pytest

from skyledger.cli import get_query_registry
from tests.builders import (
    NOON,
    at,
    current_document,
    hours,
    payload_rows,
    reading,
    station_record,
    to_epoch_seconds,
    slot,
    write_inputs,
)
from tests.support import assert_same_rows

TODAY, LEAP_DAY = NOON.date(), date(2024, 2, 29)
ALDBY = ("Aldby", "XA")
DAY = timedelta(days=1)
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark, tmp_path):
    return lambda query_name, **tables: get_query_registry()[query_name](
        spark, write_inputs(tmp_path / "inputs", **tables)
    )


def daily_records(start_date, num_days, datatype, value, station_id="S1"):
    return [
        station_record(start_date + offset * DAY, datatype, value, station_id)
        for offset in range(num_days)
    ]


def station(station_id, latitude, longitude=0.0):
    return {"station_id": station_id, "latitude": latitude, "longitude": longitude}


def air(payload_id, *samples, **overrides):
    items = [
        {
            "dt": to_epoch_seconds(time),
            "main": {"aqi": aqi},
            "components": {"pm2_5": pm2_5},
        }
        for time, aqi, pm2_5 in samples
    ]
    site = {"id": 1, "latitude": 50.0, "longitude": 0.0}
    return {
        "payload_id": payload_id,
        **site,
        "extracted_at": NOON,
        "body": json.dumps({"list": items}),
        **overrides,
    }


def test_forecast_outlook_takes_extremes_and_averages_rain_across_sites(run):
    forecasts = [
        slot(site=1, temp_min=2.0, temp_max=9.0, wind_speed=20.0, rain_3h=4.0, pop=0.9),
        slot(site=2, temp_min=4.0, temp_max=13.0, wind_speed=4.0, rain_3h=0.0, pop=0.1),
        slot(NOON + hours(3), rain_3h=1.0),
        slot(NOON - hours(3), wind_speed=99.0),
        slot(NOON + hours(12), snow_3h=5.0),
        slot(site=3, country_code=None),
    ]
    expected = [
        (TODAY, *ALDBY, 2, 2.0, 13.0, 3.0, None, 0.9, 20.0),
        (TODAY + DAY, *ALDBY, 1, None, None, None, 5.0, 0.2, None),
    ]
    assert_same_rows(run("forecast_outlook", weather_forecast=forecasts), expected)


def test_canonical_site_name_breaks_frequency_ties_lexicographically(run):
    names = ["aldby", "Aldby", "aldby", "Aldby", "Aldby ", None, None, None]
    readings = [
        reading(NOON + hours(hour), city_name=name) for hour, name in enumerate(names)
    ]
    expected = [
        (1, "aldby", "XA", 2, NOON, NOON + hours(2), *ALDBY),
        (1, "Aldby ", "XA", 1, NOON + hours(4), NOON + hours(4), *ALDBY),
    ]
    assert_same_rows(
        run(
            "site_name_variants",
            weather_current=[*readings, readings[0], reading(id=2)],
        ),
        expected,
    )


def test_wind_rose_wraps_around_north_and_bins_calm_separately(run):
    winds = [
        (360, 2.0),
        (0, 4.0),
        (350, 9.0),
        (90, 5.0),
        (None, 0.0),
        (None, 5.0),
        (400, 5.0),
        (90, -1.0),
        (90, None),
    ]
    readings = [
        reading(NOON + hours(hour), wind_deg=degrees, wind_speed=speed)
        for hour, (degrees, speed) in enumerate(winds)
    ]
    expected = [
        (*ALDBY, "N", 3, 5.0, 9.0, 0.6),
        (*ALDBY, "E", 1, 5.0, 5.0, 0.2),
        (*ALDBY, "calm", 1, 0.0, 0.0, 0.2),
    ]
    assert_same_rows(run("wind_rose", weather_current=readings), expected)


def test_diurnal_cycle_uses_local_days_with_sufficient_hourly_coverage(run):
    temps_by_local_hour = {
        0: 4.0,
        6: 6.0,
        12: 15.0,
        12.5: 17.0,
        18: 14.0,
        20: 290.0,
        24: 30.0,
    }
    midnight = at("2024-02-28T22:00")
    readings = [
        reading(midnight + hours(hour), temperature=value, timezone=7200)
        for hour, value in temps_by_local_hour.items()
    ]
    expected = [
        (*ALDBY, hour, 1, departure)
        for hour, departure in {0: -6.0, 6: -4.0, 12: 6.0, 18: 4.0}.items()
    ]
    assert_same_rows(
        run("diurnal_temperature_cycle", weather_current=readings), expected
    )


def test_broken_temperature_records_exclude_ties_and_compare_leap_days_separately(run):
    highs = {
        date(2020, 2, 28): 10.0,
        date(2021, 2, 28): 10.0,
        date(2024, 2, 28): 11.0,
        date(2020, 2, 29): 1.0,
        LEAP_DAY: 2.0,
    }
    lows = {date(2020, 2, 28): 0.0, date(2021, 2, 28): -1.0, date(2024, 2, 28): None}
    records = [
        station_record(day, datatype, value)
        for datatype, values in (("TMAX", highs), ("TMIN", lows))
        for day, value in values.items()
    ]
    expected = [
        ("S1", 2020, 0, 0.0, 0, 0.0),
        ("S1", 2021, 0, 1 / 2, 1, 1 / 2),
        ("S1", 2024, 2, 1 / 3 + 1 / 2, 0, 0.0),
    ]
    assert_same_rows(run("broken_temperature_records", climate_data=records), expected)


def test_city_baseline_uses_90_day_lookback_grouped_by_city_name(run):
    readings = [
        reading(NOON - days * DAY, temperature=value)
        for days, value in {91: 99.0, 90: 2.0, 1: None}.items()
    ]
    readings += [
        reading(id=2, country_code="XB", temperature=8.0),
        reading(id=3, country_code="XB", temperature=12.0),
    ]
    expected = [
        (TODAY - 90 * DAY, *ALDBY, 2.0, 6.0),
        (TODAY - DAY, *ALDBY, None, 6.0),
        (TODAY, "Aldby", "XB", 10.0, 6.0),
    ]
    assert_same_rows(run("city_baseline", weather_current=readings), expected)


def test_union_batches_preserves_duplicates(run):
    payloads = payload_rows("current", current_document(), current_document(), None)
    union_df = run(
        "union_batches", weather_current=[reading()] * 2, current_payloads=payloads
    )
    assert_same_rows(
        union_df.select("temperature", "payload_id"),
        [(10.0, None), (10.0, None), (10.5, 1), (10.5, 2)],
    )


def test_latest_observations_return_whole_row_from_first_extraction(run):
    one_hour_later = NOON + hours(1)
    readings = [
        reading(NOON - DAY),
        reading(),
        reading(id=3, extracted_at=one_hour_later),
        reading(NOON - 900 * DAY, city_name=None),
    ]
    readings += [
        reading(id=2, extracted_at=one_hour_later, country_code="XB", temperature=None)
    ]
    readings += [reading(extracted_at=NOON + DAY, city_name="Refetched")]
    latest_df = run("latest_observations", weather_current=readings)
    latest_df = latest_df.select(
        "city_name", "country_code", "temperature", "last_updated"
    )
    assert_same_rows(latest_df, [("Aldby", "XB", None, NOON), (None, "XA", 10.0, NOON)])


def test_conditions_are_counted_by_day_for_tracked_cities(run):
    conditions = [
        (31, 1, "Snow"),
        (30, 1, "Rain"),
        (30, 2, "Clear"),
        (5, 1, None),
        (-1, 1, "Rain"),
    ]
    readings = [
        reading(NOON - days * DAY, id=site_id, weather_main=condition)
        for days, site_id, condition in conditions
    ]
    readings += [
        reading(NOON + DAY, id=3, country_code="XB", weather_main="Rain"),
        reading(id=4, city_name="Brom"),
    ]
    requests = [
        {"request_id": 1, "cities": "brom,\tAldby ,Aldby", "country_code": "XZ"}
    ]
    result_df = run(
        "condition_distribution", weather_current=readings, city_requests=requests
    )
    assert_same_rows(result_df, [("Aldby", "Clear", 1), ("Aldby", "Rain", 2)])


def test_forecast_days_returns_five_dates_and_rounds_half_to_even(run):
    pop_by_hour = {
        -3: 0.5,
        0: 0.125,
        3: 0.375,
        12: 1.0,
        84: 1.5,
        108: None,
        132: 0.0,
        156: 0.5,
    }
    forecasts = [
        slot(NOON + hours(hour), pop=pop) for hour, pop in pop_by_hour.items()
    ] + [slot(site=2, city_name=None)]
    result_df = run("forecast_days", weather_forecast=forecasts).select(
        "day_number", "clock_time", "rain_percent"
    )
    midnight_rows = [
        (2, "00:00", 100),
        (3, "00:00", None),
        (4, "00:00", None),
        (5, "00:00", 0),
    ]
    assert_same_rows(result_df, [(1, "12:00", 12), (1, "15:00", 38), *midnight_rows])


def test_air_pollution_uses_latest_payload_with_valid_coordinates_from_nearest_site(
    run,
):
    payloads = [
        air(1, (NOON, 5, 1)),
        air(2, (NOON, 2, 1), (NOON, 4, 1)),
        air(3, (NOON, 1, 1), latitude=91.0),
    ]
    payloads += [
        air(4, (NOON, 1, 1), id=2),
        air(5, id=3, latitude=0.0, longitude=179.9, body="<html>"),
    ]
    points = [
        (1, 50.1, 0.0, NOON),
        (2, 0.0, -180.0, NOON),
        (3, 50.5, 0.0, NOON),
        (4, None, 0.0, NOON),
    ]
    result_df = run(
        "air_pollution_at_coordinates", air_payloads=payloads, point_requests=points
    )
    distance_km = KM_PER_DEGREE / 10
    nulls = (None,) * 4
    assert_same_rows(
        result_df.drop("extracted_at", "body"),
        [
            (1, 1, distance_km, 2, 2),
            (2, 3, distance_km, 5, None),
            (3, *nulls),
            (4, *nulls),
        ],
    )


def test_air_quality_deduplicates_samples_by_latest_extraction(run):
    payloads = [
        air(9, (NOON, 5, 90), extracted_at=NOON - DAY),
        air(1, (NOON, 2, 10), (NOON, 4, 70)),
    ]
    payloads += [
        air(
            2,
            (NOON + hours(1), 3, "n/a"),
            (NOON + hours(2), 4.5, 1),
            (NOON + hours(12), 1, None),
        )
    ]
    readings = [
        reading(),
        reading(NOON + hours(1), wind_speed=6.0),
        reading(id=2, wind_speed=50.0),
    ]
    result_df = run(
        "air_quality_daily", air_payloads=payloads, weather_current=readings
    )
    assert_same_rows(
        result_df, [(1, TODAY, 2, 3, 10.0, 5.0), (1, TODAY + DAY, 1, 1, None, None)]
    )


def test_quality_scores_treat_boundary_values_as_valid(run):
    valid_cases = [
        {"temperature": 60.0, "humidity": 100, "pressure": 850},
        {"temperature": -90.0, "wind_speed": 0.0, "extracted_at": NOON},
    ]
    invalid_cases = [{"humidity": 101}, {"pressure": None}, {"temp_min": 12.5}]
    readings = [
        reading(id=site_id, **overrides)
        for site_id, overrides in enumerate(valid_cases + invalid_cases)
    ]
    result_df = run(
        "daily_quality_scores",
        weather_current=[*readings, reading(NOON + DAY, weather_main=None)],
    )
    assert_same_rows(
        result_df,
        [(TODAY, *ALDBY, 5, 2, 0.4, -15.0), (TODAY + DAY, *ALDBY, 1, 0, 0.0, None)],
    )


def test_station_quality_includes_leap_day_and_counts_only_changed_values_as_revisions(
    run,
):
    earlier_fetch = {"extracted_at": NOON - DAY}
    records = [
        station_record(LEAP_DAY - DAY, "TMAX", 1.0, attributes=",X,"),
        station_record(LEAP_DAY - DAY, "TMAX", 2.0, **earlier_fetch),
    ] * 2
    records += [
        station_record(LEAP_DAY + DAY, "TMAX", 3.0, attributes="T,,E"),
        station_record(LEAP_DAY + DAY, "TMAX", None, attributes=",X", **earlier_fetch),
    ]
    records += [station_record(LEAP_DAY + 2 * DAY, "TMAX", None)]
    expected = [("S1", "TMAX", date(2024, 2, 28), date(2024, 3, 2), 2, 0.5, 1, 1)]
    assert_same_rows(run("station_record_quality", climate_data=records), expected)


def test_temperature_anomalies_require_10_days_of_history_in_30_day_window(run):
    def build_history(site_id, city_name, max_days_ago):
        values = {
            days: 9.0 + 2 * (days % 2) for days in (*range(1, 10), max_days_ago)
        } | {0: 20.0}
        return [
            reading(
                NOON - days * DAY, id=site_id, city_name=city_name, temperature=value
            )
            for days, value in values.items()
        ]

    stddev = math.sqrt(10 / 9)
    result_df = run(
        "temperature_anomalies",
        weather_current=build_history(1, "Aldby", 30) + build_history(2, "Brom", 31),
    )
    assert_same_rows(result_df, [(TODAY, *ALDBY, 20.0, 10.0, stddev, 10 / stddev)])


def test_degree_days_accumulate_within_each_year(run):
    means = {
        "2023-12-31": 15.0,
        "2024-01-01": 12.0,
        "2024-02-28": 18.0,
        "2024-02-29": 21.0,
        "2024-03-01": 61.0,
    }
    result_df = run(
        "degree_days",
        weather_current=[
            reading(at(day), temperature=value) for day, value in means.items()
        ],
    )
    expected = [
        (2023, 12, 1, 3.0, 0.0, 5.0, 5.0),
        (2024, 1, 1, 6.0, 0.0, 2.0, 2.0),
        (2024, 2, 2, 0.0, 3.0, 19.0, 21.0),
    ]
    assert_same_rows(result_df, [(*ALDBY, *row) for row in expected])


def test_correlations_skip_implausible_values_and_constant_measures(run):
    pairs = [(1.0, 10), (2.0, 30), (3.0, 20), (4.0, 101)]
    readings = [
        reading(id=site_id, temperature=value, humidity=humidity, wind_speed=None)
        for site_id, (value, humidity) in enumerate(pairs)
    ]
    expected = [
        ("humidity", "temperature", 3, 0.5),
        ("humidity", "pressure", 3, None),
        ("pressure", "temperature", 4, None),
    ]
    expected += [
        (measure, "wind_speed", 0, None)
        for measure in ("humidity", "pressure", "temperature")
    ]
    assert_same_rows(
        run("weather_correlations", weather_current=readings),
        [(*ALDBY, *row) for row in expected],
    )


def test_forecast_accuracy_matches_readings_in_centred_half_open_hour_window(run):
    observations = [(-0.5, 1, 8.0), (0, 2, 12.0), (0.5, 1, 50.0), (0.1, 1, 283.0)]
    readings = [
        reading(NOON + hours(hour), id=site_id, temperature=value)
        for hour, site_id, value in observations
    ]
    predictions = [(0, 13.0), (0, 13.0), (23.9, 6.0), (24, 11.0), (-1, 10.0), (5, None)]
    forecasts = [
        slot(extracted_at=NOON - hours(lead_hours), temperature=value)
        for lead_hours, value in predictions
    ]
    expected = [
        (*ALDBY, 0, 2, -0.5, 3.5, math.sqrt(12.5)),
        (*ALDBY, 1, 1, 1.0, 1.0, 1.0),
    ]
    assert_same_rows(
        run(
            "forecast_accuracy_by_lead",
            weather_current=readings,
            weather_forecast=forecasts,
        ),
        expected,
    )


def test_rain_calibration_counts_rain_at_any_site_and_puts_probability_one_in_last_bin(
    run,
):
    readings = [
        reading(),
        reading(id=2, weather_main="Rain"),
        reading(NOON + hours(3), weather_main="rain"),
    ]
    readings += [reading(NOON + hours(6), weather_main=None)]
    forecasts = [
        slot(pop=1.0),
        slot(NOON + hours(3), pop=0.9),
        slot(NOON + hours(6)),
        slot(site=2, pop=0.0),
        slot(site=3, pop=1.1),
    ]
    result_df = run(
        "rain_probability_calibration",
        weather_current=readings,
        weather_forecast=forecasts,
    )
    assert_same_rows(result_df, [(1, 9, 2, 0.95, 0.5, 0.405), (1, 0, 1, 0.0, 1.0, 1.0)])


def test_map_cells_floor_coordinates_and_handle_pole_and_antimeridian(run):
    readings = [
        reading(id=1, latitude=90.0, longitude=180.0, wind_speed=None),
        reading(id=3, latitude=None),
    ]
    readings += [
        reading(
            NOON + hours(hour), id=2, latitude=-0.5, longitude=6.0, temperature=value
        )
        for hour, value in enumerate([2.0, 60.0, 61.0])
    ]
    expected = [(size, 90 - size, -180, TODAY, 1, 1, 10.0, None) for size in (1, 5, 15)]
    expected += [
        (size, -size, west_lon, TODAY, 2, 1, 31.0, 4.0)
        for size, west_lon in {1: 6, 5: 5, 15: 0}.items()
    ]
    assert_same_rows(run("weather_map_cells", weather_current=readings), expected)


def test_temperature_grid_weights_sites_by_inverse_squared_distance(run):
    readings = [
        reading(id=1, latitude=0.25, temperature=10.0),
        reading(NOON + hours(1), id=1, latitude=0.25, temperature=50.0),
    ]
    readings += [
        reading(NOON - hours(6), id=2, latitude=-0.5, temperature=20.0),
        reading(NOON - hours(7), id=3, latitude=0.0),
    ]
    meridian_df = (
        run("interpolated_temperature_grid", weather_current=readings)
        .filter("grid_lon = 0")
        .drop("grid_lon")
    )
    far_weight = (0.75 * KM_PER_DEGREE) ** -2
    expected = [
        (1.0, 1, 10.0),
        (0.5, 1, 10.0),
        (0.0, 2, 12.0),
        (-0.5, 2, (20 + 10 * far_weight) / (1 + far_weight)),
        (-1.0, 1, 20.0),
    ]
    assert_same_rows(meridian_df, expected)


def test_city_precipitation_uses_nearest_reporting_station_per_day(run):
    stations = [
        station("A", 50.1),
        station("B", 50.2),
        station("C", 50.2),
        station("C", 95.0),
        station("D", 50.5),
    ]
    amounts = [
        (0, "A", 0.0),
        (0, "B", 2.0),
        (1, "A", None),
        (1, "C", 4.0),
        (1, "B", 3.0),
        (2, "D", 5.0),
    ]
    result_df = run(
        "city_daily_precipitation",
        weather_current=[reading(NOON - days * DAY) for days in range(3)],
        climate_data=[
            station_record(TODAY - days * DAY, "PRCP", value, station_id)
            for days, station_id, value in amounts
        ],
        station_inventory=stations,
    )
    expected = [
        ("A", KM_PER_DEGREE / 10, 0.0),
        ("B", KM_PER_DEGREE / 5, 3.0),
        (None, None, None),
    ]
    assert_same_rows(
        result_df,
        [(TODAY - days * DAY, *ALDBY, *row) for days, row in enumerate(expected)],
    )


def test_station_daily_wide_uses_latest_revision_and_nulls_derived_values_when_tmin_exceeds_tmax(
    run,
):
    records = [
        station_record(LEAP_DAY, "TMAX", 9.0),
        station_record(LEAP_DAY, "TMIN", 1.0),
        station_record(LEAP_DAY, "PRCP", None),
    ]
    records += [
        station_record(LEAP_DAY, "PRCP", 5.0, extracted_at=NOON - DAY),
        station_record(TODAY - DAY, "AWND", 3.0),
    ]
    records += [
        station_record(TODAY, "TMAX", 1.0),
        station_record(TODAY, "TMIN", 2.0),
        station_record(TODAY, "SNOW", 0.0),
    ]
    expected = [
        ("S1", LEAP_DAY, 9.0, 1.0, None, None, 5.0, 8.0),
        ("S1", TODAY, 1.0, 2.0, None, 0.0, None, None),
    ]
    assert_same_rows(run("station_daily_wide", climate_data=records), expected)


def test_monthly_precipitation_breaks_wettest_day_ties_by_earliest_date(run):
    amounts = {-3: 0.5, -2: 1.0, -1: 4.0, 0: 4.0, 1: 0.0, 2: 0.0, 3: None}
    records = [
        station_record(LEAP_DAY + days * DAY, "PRCP", value)
        for days, value in amounts.items()
    ]
    records += [
        station_record(date(2024, 2, 1), "SNOW", 7.0),
        station_record(date(2024, 1, 1), "SNOW", 7.0),
    ]
    expected = [
        ("S1", 2024, 2, 4, 9.5, 3, 4.0, date(2024, 2, 28), 7.0),
        ("S1", 2024, 3, 2, 0.0, 0, 0.0, date(2024, 3, 1), None),
    ]
    assert_same_rows(run("monthly_precipitation", climate_data=records), expected)


def test_climate_normal_requires_two_prior_years_with_sufficient_monthly_coverage(run):
    months = [
        (2022, 1, 19, 50.0),
        (2023, 1, 20, 4.0),
        (2024, 1, 31, 8.0),
        (2025, 1, 20, 9.0),
        (2024, 2, 29, 5.0),
    ]
    records = [
        row
        for year, month, days, value in months
        for row in daily_records(date(year, month, 1), days, "TMAX", value)
    ]
    expected = [
        (2023, 1, 4.0, 2, 6.0, -2.0),
        (2024, 1, 8.0, 2, 6.0, 2.0),
        (2025, 1, 9.0, 2, 6.0, 3.0),
        (2024, 2, 5.0, 1, None, None),
    ]
    assert_same_rows(
        run("climate_normal_departures", climate_data=records),
        [("S1", "TMAX", *row) for row in expected],
    )


def test_warming_trends_are_seasonally_adjusted(run):
    months = [
        (2020, 1, 0.0),
        (2022, 1, 1.0),
        (2022, 7, 20.0),
        (2024, 7, 20.5),
        (2024, 8, 99.0),
    ]
    records = [
        row
        for year, month, value in months
        for row in daily_records(date(year, month, 1), 20, "TMAX", value)
    ]
    result_df = run(
        "warming_trends",
        climate_data=records + daily_records(date(2020, 1, 1), 51, "TMIN", 1.0),
    )
    assert_same_rows(
        result_df,
        [("S1", "TMAX", 5, 2020, 2024, 3.75), ("S1", "TMIN", 2, 2020, 2020, None)],
    )


def test_return_levels_require_two_years_with_at_least_300_records_each(run):
    station_years = [
        ("S1", 2020, 300, 20.0),
        ("S1", 2021, 300, 30.0),
        ("S1", 2022, 365, 40.0),
        ("S1", 2023, 299, 500.0),
        ("S2", 2024, 366, 7.0),
    ]
    records = [
        row
        for station_id, year, days, value in station_years
        for row in daily_records(date(year, 1, 1), days, "PRCP", value, station_id)
    ]
    s1_row, s2_row = (
        run("rainfall_return_levels", climate_data=records)
        .orderBy("station_id")
        .collect()
    )
    # Gumbel's tabulated frequency factors for 10- and 50-year return periods are 1.305 and 2.592.
    assert s1_row[1:] == pytest.approx(
        (3, 30, 30 + 10 * 1.305, 30 + 10 * 2.592), abs=0.01
    )
    assert s2_row == ("S2", 1, 7.0, None, None)


def test_gap_filling_uses_only_nearby_stations_with_30_overlapping_days(run):
    start_date = date(2024, 1, 30)
    records = daily_records(start_date, 30, "TMAX", 10.0) + [
        station_record(date(2024, 3, 2), "TMAX", 10.0)
    ]
    neighbours = [
        ("A", 0, 7.0, 9.0),
        ("B", 0, 12.0, 16.0),
        ("Brief", 1, 0.0, 50.0),
        ("Far", 0, 0.0, 50.0),
    ]
    for station_id, start_offset, baseline_tmax, leap_day_tmax in neighbours:
        records += [
            *daily_records(
                start_date + start_offset * DAY,
                30 - start_offset,
                "TMAX",
                baseline_tmax,
                station_id,
            ),
            station_record(LEAP_DAY, "TMAX", leap_day_tmax, station_id),
        ]
    stations = [
        station("S1", 50.0),
        station("A", 50.0),
        station("B", 54.4),
        station("Brief", 50.1),
        station("Far", 54.5),
    ]
    result_df = run(
        "fill_station_gaps", climate_data=records, station_inventory=stations
    )
    assert_same_rows(
        result_df,
        [("S1", "TMAX", LEAP_DAY, 2, 13.0), ("S1", "TMAX", date(2024, 3, 1), 0, None)],
    )


def test_global_anomalies_weight_cells_by_area_not_station_count(run):
    records = [
        row
        for station_id, anomaly in {"A": 1.0, "B": 3.0, "C": -1.0}.items()
        for year, value in {2023: 0.0, 2024: 0.0, 2025: anomaly}.items()
        for datatype in ("TMAX", "TMIN")
        for row in daily_records(date(year, 1, 1), 20, datatype, value, station_id)
    ]
    stations = [
        station("A", 90.0, 180.0),
        station("B", 85.0, -179.0),
        station("C", -0.1),
    ]
    result_df = run(
        "global_temperature_anomalies", climate_data=records, station_inventory=stations
    ).filter("year = 2025")
    polar_weight = math.cos(math.radians(87.5))
    tropical_weight = math.cos(math.radians(2.5))
    expected = [
        ("north", 2, 1, 2.0),
        ("south", 1, 1, -1.0),
        (
            "global",
            3,
            2,
            (2 * polar_weight - tropical_weight) / (polar_weight + tropical_weight),
        ),
    ]
    assert_same_rows(result_df.drop("year", "month"), expected)


def test_soil_water_balance_handles_runoff_year_end_carryover_and_irrigation(run):
    # Evapotranspiration is zero when TMAX equals TMIN. The last date has 24-hour daylight at the South Pole.
    daily_weather = [
        (date(2023, 12, 30), 30.0, 5.0),
        (date(2023, 12, 31), -99.0, 5.0),
        (date(2024, 12, 30), 0.0, 21.0),
    ]
    records = [
        station_record(day, *measurement)
        for day, prcp, tmax in daily_weather
        for measurement in (("PRCP", prcp), ("TMAX", tmax), ("TMIN", 5.0))
    ]
    radiation = 15.335 * 1.033 * math.pi * math.sin(0.409 * math.sin(1.39))
    evapotranspiration = 0.0023 * radiation * (13 + 17.8) * 4
    expected = [
        ("S1", 2023, 12, 2, 0.0, 30.0, 0.0, 1.0),
        ("S1", 2024, 12, 1, evapotranspiration, 0.0, evapotranspiration - 1, 0.0),
    ]
    assert_same_rows(
        run(
            "soil_water_balance",
            climate_data=records,
            station_inventory=[station("S1", -90.0)],
        ),
        expected,
    )
