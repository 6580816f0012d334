"""Tests for city name and station record lookups, with hand-computed expected results."""

from datetime import date

import pytest

from skyledger.operators import cities, stations
from tests.builders import NOON, make_df, station_record
from tests.support import assert_same_rows, to_tuples


@pytest.fixture
def inventory(spark):
    rows = [
        ("S2", "Second", "GHCND", "TEMP", "TMIN", "FIPS:UK"),
        ("S1", "First", "GHCND", "TEMP", "TMAX", "FIPS:UK"),
        ("S1", None, "GHCND", "PRCP", "PRCP", "CITY:1"),
        ("S3", "Third", "GSOM", None, "TMAX", "CITY:1"),
    ]
    return make_df(spark, "station_inventory", rows * 2)


def test_null_city_list_falls_back_to_default_cities(spark):
    requests_df = make_df(
        spark, "city_requests", [(1, None, "XA"), (2, " a,,\tb c,a", ""), (3, "", "XA")]
    )
    result_df = cities.build_city_requests(
        requests_df, default_cities=["Aldby"], default_country="XB"
    )
    expected = [(1, 0, "Aldby,XB"), (2, 0, "a"), (2, 2, "b c"), (2, 3, "a")]
    assert_same_rows(result_df.select("request_id", "position", "location"), expected)


def test_geocoding_ranks_common_name_within_requested_country(spark):
    places = [
        (
            site_id,
            "Aldby",
            "XA" if site_id % 2 else "XB",
            None if site_id == 1 else 1.0,
            1.0,
        )
        for site_id in range(3000)
    ]
    requests = [
        (1, "Aldby", None, None),
        (2, "Aldby", "XA", 2),
        (3, "Aldby", "", 0),
        (4, "Aldby", "XB", 2**31 - 1),
    ]
    matches_df = cities.geocode_cities(
        make_df(spark, "city_requests", requests), make_df(spark, "gazetteer", places)
    )
    expected = [
        (1, 1, 0),
        (2, 1, 3),
        (2, 2, 5),
        *[(4, rank + 1, 2 * rank) for rank in range(1500)],
    ]
    assert_same_rows(matches_df.select("request_id", "match_rank", "id"), expected)


def test_catalog_applies_dataset_and_location_filters_and_limit(inventory):
    assert to_tuples(stations.list_datasets(inventory, limit=1)) == [("GHCND", 2)]
    assert to_tuples(stations.list_data_categories(inventory)) == [
        ("PRCP", ["PRCP"]),
        ("TEMP", ["TMAX", "TMIN"]),
    ]
    assert to_tuples(stations.list_data_categories(inventory, "GSOM")) == []
    assert to_tuples(stations.list_stations(inventory, limit=1)) == [
        ("S1", "First", ["PRCP", "TMAX"])
    ]
    assert to_tuples(stations.list_stations(inventory, location_id="CITY:1")) == [
        ("S1", None, ["PRCP"])
    ]
    assert to_tuples(stations.list_locations(inventory, "GSOM")) == [("CITY:1", 1)]


def test_default_start_date_is_independent_of_end_date(spark, inventory):
    records_df = make_df(
        spark,
        "climate_data",
        [station_record(date(2025, 2, day), "TMAX", 1.0) for day in (1, 9, 10, 11, 12)],
    )
    requests = [
        {"request_id": 1, "end_date": date(2025, 2, 11)},
        {"request_id": 2, "end_date": date(2025, 2, 9)},
    ]
    selected_df = stations.select_climate_data(
        make_df(spark, "climate_requests", requests), records_df, inventory, NOON
    )
    assert_same_rows(
        selected_df.select("request_id", "date"),
        [(1, date(2025, 2, 10)), (1, date(2025, 2, 11))],
    )


def test_limit_keeps_first_records_per_request_or_batch(spark, inventory):
    rows = [
        station_record(date(2025, 3, day), datatype, float(day))
        for day in (3, 1, 2)
        for datatype in ("TMAX", "PRCP")
    ]
    requests_df = make_df(
        spark, "climate_requests", [{"request_id": 1, "location_id": "CITY:1"}]
    )
    args = (requests_df, make_df(spark, "climate_data", rows), inventory, NOON)
    assert to_tuples(
        stations.select_climate_data(*args, limit=1), "datatype", "value"
    ) == [("PRCP", 1.0)]
    assert_same_rows(
        stations.select_daily_summaries(*args, limit=1).select("type_index", "value"),
        [(0, 1.0), (2, 1.0)],
    )
