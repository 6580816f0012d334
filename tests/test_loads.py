"""Tests for loading documents into the raw layer. The malformed documents are synthetic."""

import json

import pytest

from skyledger.operators.key_checks import check_key_conflicts
from skyledger.plans import loads
from tests.builders import (
    NOON,
    at,
    climate_document,
    climate_item,
    current_document,
    forecast_document,
    make_df,
    hours,
    weather_measurements,
    payloads,
    reading,
    to_epoch_seconds,
    slot,
)
from tests.support import assert_same_rows, to_tuples


def test_load_keeps_existing_readings_and_inserts_earliest_extract_of_new_ones(
    spark, store
):
    store.readings.replace(
        make_df(spark, "weather_current", [reading(extracted_at=NOON + hours(5))])
    )
    later_document = current_document(
        id=2, temp=2.0, extracted_at="2025-03-12T13:00:00"
    )
    bodies = [
        current_document(temp=1.0),
        later_document,
        *[current_document(id=2, temp=temp) for temp in (3.0, 4.0)],
        "{",
    ]
    for _ in range(2):
        loads.load_current_weather(store, payloads(spark, "current", *bodies))
    stored_df = store.readings.read().select(
        "id", "temperature", "payload_id", "raw_json"
    )
    assert_same_rows(
        stored_df, [(1, 10.0, None, None), (2, 3.0, 3, json.dumps(bodies[2]))]
    )
    assert to_tuples(store.quarantine.read(), "payload_id", "body") == [(5, "{")]


def test_forecast_upsert_replaces_entire_row_only_if_strictly_newer(spark, store):
    forecast_times = [NOON, NOON + hours(3), NOON + hours(6)]
    issue_times = [
        at("2025-03-12T08:00"),
        at("2025-03-12T09:00"),
        at("2025-03-12T10:00"),
    ]
    existing_rows = [
        slot(time, extracted_at=issued_at, wind_deg=90)
        for time, issued_at in zip(forecast_times, issue_times)
    ]
    store.forecasts.replace(make_df(spark, "weather_forecast", existing_rows))
    items = [
        weather_measurements(temp, dt=to_epoch_seconds(time), wind={"speed": 1})
        for temp in (1.0, 2.0)
        for time in forecast_times
    ]
    loads.load_forecasts(
        store,
        payloads(
            spark,
            "forecast",
            forecast_document(*items),
            forecast_document(*items[::-1]),
        ),
    )
    stored_df = store.forecasts.read().orderBy("forecast_time")
    assert to_tuples(stored_df, "temperature", "wind_deg", "payload_id") == [
        (1.0, None, 1),
        *[(11.0, 90, None)] * 2,
    ]


def test_strict_load_raises_on_invalid_document_and_writes_nothing(spark, store):
    payloads_df = payloads(
        spark,
        "climate",
        climate_document(climate_item()),
        climate_document(climate_item(value="n/a")),
    )
    with pytest.raises(
        loads.InvalidDocumentError, match=r"climate payload 2: data\[0\]\.value"
    ):
        loads.load_climate_records(store, payloads_df, strict=True)
    assert store.root.names() == []
    loads.load_climate_records(store, payloads_df)
    assert (store.records.read().count(), store.quarantine.read().count()) == (1, 1)


def test_quarantines_invalid_payloads_and_returns_valid_ones(spark, store):
    payloads_df = payloads(spark, "current", current_document(), "[]").union(
        payloads(spark, "climate", climate_document())
    )
    assert_same_rows(
        loads.quarantine_invalid_payloads(store, payloads_df),
        payloads_df.filter("body != '[]'"),
    )
    assert to_tuples(store.quarantine.read(), "kind", "payload_id") == [("current", 2)]


@pytest.mark.parametrize(
    ("policy", "days_stored"), [("refuse", [1, 4]), ("skip", [1, 2, 3, 4, 5])]
)
def test_conflict_policy_rejects_document_or_skips_conflicting_rows(
    spark, store, policy, days_stored
):
    def make_document(*days):
        return climate_document(*[climate_item(f"2025-03-0{day}") for day in days])

    loads.load_climate_records(store, payloads(spark, "climate", make_document(1)))
    payloads_df = payloads(
        spark,
        "climate",
        make_document(1, 2),
        make_document(3, 3),
        make_document(4),
        make_document(2, 5),
        make_document(),
        "{",
    )
    report_df = loads.append_station_documents(store, payloads_df, policy).orderBy(
        "payload_id"
    )
    assert to_tuples(
        report_df,
        "stored_keys",
        "repeated_keys",
        "earlier_keys",
        "accepted",
        "rows_written",
    ) == [
        (1, 0, 0, False, 0),
        (0, 1, 0, False, 0),
        (0, 0, 0, True, 1),
        (0, 0, 1, False, 0),
        (0, 0, 0, True, 0),
    ]
    assert sorted(row.date.day for row in store.records.read().collect()) == days_stored


def test_insert_with_null_key_is_rejected(spark):
    df = make_df(
        spark, "payload_id BIGINT, key STRING", [(1, "a"), (1, None), (2, "b")]
    )
    report_df = check_key_conflicts(
        df.select("payload_id").distinct(), df, df.select("key").limit(0), ["key"]
    )
    assert_same_rows(
        report_df.select("payload_id", "null_keys", "accepted"),
        [(1, 1, False), (2, 0, True)],
    )
