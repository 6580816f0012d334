"""Tests for the side outputs that queries write in addition to their results."""

import pytest

from skyledger import schemas
from skyledger.queries import lookups, quality
from tests.builders import NOON, hours, reading, slot, write_inputs
from tests.support import assert_same_rows, to_tuples


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        (lookups.current_for_cities, schemas.CITIES_WITHOUT_READING),
        (lookups.forecast_for_cities, schemas.CITIES_WITHOUT_FORECAST),
    ],
)
def test_unknown_cities_are_reported(spark, store, tmp_path, query, spec):
    requests = [
        (1, "Aldby, aldby,Nowhere,Nowhere", ""),
        (2, "Aldby", "XB"),
        (3, None, None),
    ]
    tables = {
        "city_requests": requests,
        "weather_current": [reading()],
        "weather_forecast": [slot()],
    }
    result_df = query(
        spark, write_inputs(tmp_path / "inputs", **tables), store_root=store.root.path
    )
    assert to_tuples(result_df, "request_id", "city_name") == [(1, "Aldby")]
    assert_same_rows(
        store.table(spec).read(),
        [(1, "aldby", None), (1, "Nowhere", None), (2, "Aldby", "XB")],
    )


def test_failed_readings_are_stored_with_violated_rules(spark, store, tmp_path):
    invalid_row = reading(
        id=2, temperature=None, humidity=101, extracted_at=NOON - hours(1)
    )
    data_dir = write_inputs(
        tmp_path / "inputs",
        weather_current=[reading(), invalid_row, reading(id=3), reading(id=3)],
    )
    quality.observation_quality_checks(spark, data_dir, store_root=store.root.path)
    expected = [
        (2, 1, ["missing_temperature", "humidity_range", "observed_after_fetch"]),
        (3, 2, ["repeated_key"]),
    ]
    assert_same_rows(
        store.table(schemas.FAILED_READINGS).read().select("id", "copies", "rules"),
        expected,
    )


def test_query_rejects_existing_store(spark, store, tiny_dir):
    store.initialize()
    with pytest.raises(FileExistsError):
        quality.observation_quality_checks(spark, tiny_dir, store_root=store.root.path)
