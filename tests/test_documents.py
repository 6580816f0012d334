"""Tests for document validation, flattening and provenance stamping. The malformed documents are synthetic."""

import json
from datetime import date

from skyledger.operators import documents
from skyledger.operators.provenance import stamp_provenance
from skyledger.operators.quality import compute_field_completeness
from tests.builders import (
    NOON,
    at,
    climate_document,
    climate_item,
    current_document,
    forecast_document,
    weather_measurements,
    payloads,
)
from tests.support import assert_same_rows, to_tuples


def parse_bodies(spark, kind, *bodies):
    return documents.parse(payloads(spark, kind, *bodies), kind)


def get_rejection_reasons(spark, kind, *bodies):
    return [
        row.reason
        for row in parse_bodies(spark, kind, *bodies).orderBy("payload_id").collect()
    ]


def test_flatten_current_returns_one_typed_row(spark):
    weather = [
        {"main": "Rain", "description": 'a "wet"\tday ☔'},
        {"main": "Mist", "description": "mist"},
    ]
    body = json.dumps(
        current_document(id=2**60 + 1, weather=weather, unlisted={"deep": [1]}),
        indent=2,
    )
    row = documents.flatten_current(parse_bodies(spark, "current", body)).first()
    assert (row.id, row.temp_min, row.pressure, row.timezone) == (
        2**60 + 1,
        8.0,
        1010,
        3600,
    )
    assert (row.weather_main, row.weather_description) == ("Rain", 'a "wet"\tday ☔')
    assert (row.dt, row.sunrise, row.extracted_at) == (
        NOON,
        at("1970-01-01"),
        at("2025-03-12T12:00:05.12"),
    )
    assert row.raw_json == body


def test_body_must_be_a_single_json_object(spark):
    body = json.dumps(current_document())
    malformed = [
        "[]",
        "null",
        "7",
        "<html>",
        "  ",
        body[:-1],
        f"{body} x",
        f"{body}{body}",
        f"{body},{body}",
        f"[{body}]",
    ]
    malformed += [
        f"{body}]}}",
        body.replace('"', "'"),
        body.replace("9000", "NaN"),
        body.replace("9000", "9e"),
    ]
    assert set(get_rejection_reasons(spark, "current", *malformed)) == {
        "the body is not a JSON object"
    }
    assert get_rejection_reasons(spark, "current", None, "", f"\n{body} \r\n") == [
        "the body is empty",
        "the body is empty",
        None,
    ]


def test_rejection_reason_names_invalid_required_field(spark):
    cases = [
        ("main.temp", {"temp": "10.5"}),
        ("main.temp", {"temp": True}),
        ("main.temp", {"temp": "NaN"}),
        ("main.temp", {"main": [1]}),
        ("name", {"name": 7}),
        ("id", {"id": "1"}),
        ("id", {"id": 1.5}),
        ("id", {"id": 2**63}),
        ("timezone", {"timezone": 2**31}),
        ("timezone", {"timezone": None}),
        ("dt", {"dt": 10**15}),
        ("weather[0].main", {"weather": []}),
        ("weather[0].main", {"weather": {"main": "Rain", "description": "rain"}}),
        ("extracted_at", {"extracted_at": "2025-02-30T00:00:00"}),
        ("extracted_at", {"extracted_at": "2025-03-12T12:00:00Z"}),
        ("extracted_at", {"extracted_at": "2025-03-12"}),
    ]
    reasons = get_rejection_reasons(
        spark, "current", *[current_document(**overrides) for _, overrides in cases]
    )
    assert [reason.split()[0] for reason in reasons] == [path for path, _ in cases]


def test_optional_fields_with_wrong_type_are_treated_as_missing(spark):
    weather = [{"main": "Rain", "description": "rain"}, 5]
    item = weather_measurements(
        visibility={"m": 1},
        wind={"deg": "N", "speed": 4},
        pop="high",
        rain=[1],
        weather=weather,
    )
    slots_df = documents.flatten_forecast(
        parse_bodies(spark, "forecast", forecast_document(item | {"snow": {"3h": 2}}))
    )
    columns = (
        "visibility",
        "wind_deg",
        "wind_speed",
        "pop",
        "rain_3h",
        "snow_3h",
        "weather_main",
    )
    assert to_tuples(slots_df, *columns) == [(None, None, 4.0, 0.0, 0.0, 2.0, "Rain")]


def test_flatten_forecast_preserves_order_key_and_raw_json(spark):
    items = [
        weather_measurements(28.0, dt=1704067200, gust={"z": 1, "a": 2}),
        weather_measurements(dt=-3600),
        weather_measurements(dt=-3600),
    ]
    slots_df = documents.flatten_forecast(
        parse_bodies(spark, "forecast", forecast_document(*items))
    ).orderBy("item_index")
    assert to_tuples(slots_df, "item_index", "forecast_id") == [
        (0, "1_1704067200"),
        (1, "1_-3600"),
        (2, "1_-3600"),
    ]
    assert slots_df.first().raw_json == json.dumps(items[0], separators=(",", ":"))


def test_invalid_item_rejects_only_its_own_document(spark):
    valid_items = [weather_measurements() for _ in range(39)]
    bodies = [
        forecast_document(*valid_items, invalid_item)
        for invalid_item in (
            weather_measurements(temp=None),
            5,
            None,
            json.dumps(weather_measurements()),
        )
    ]
    parsed_df = parse_bodies(
        spark,
        "forecast",
        *bodies,
        forecast_document(weather_measurements()),
        forecast_document(),
    )
    assert_same_rows(documents.accepted(parsed_df).select("payload_id"), [(5,), (6,)])
    assert to_tuples(documents.flatten_forecast(parsed_df), "payload_id") == [(5,)]
    assert (
        documents.rejected(parsed_df)
        .orderBy("payload_id")
        .first()
        .reason.startswith("list[39].main.temp")
    )


def test_union_of_accepted_and_rejected_equals_input(spark):
    payloads_df = payloads(
        spark, "climate", climate_document(climate_item()), "{", None
    )
    parsed_df = documents.parse(payloads_df, "climate")
    assert_same_rows(
        documents.accepted(parsed_df).union(
            documents.rejected(parsed_df).drop("reason")
        ),
        payloads_df,
    )


def test_multi_megabyte_document_is_fully_parsed(spark):
    items = [climate_item(value=i) for i in range(40_000)]
    parsed_df = parse_bodies(
        spark,
        "climate",
        climate_document(*items),
        climate_document(*items, climate_item(value="n/a")),
    )
    values = to_tuples(
        documents.flatten_climate(parsed_df), "payload_id", "item_index", "value"
    )
    assert values == [(1, i, i) for i in range(40_000)]


def test_location_id_is_read_from_either_envelope_format(spark):
    envelopes = [
        {"query_params": {"locationid": "A"}, "location_id": "B"},
        {"location_id": "B"},
        {"query_params": 3},
    ]
    bodies = [
        climate_document(climate_item(date="2024-01-01T23:30:00"), **envelope)
        for envelope in envelopes
    ]
    records_df = documents.flatten_climate(
        parse_bodies(spark, "climate", *bodies)
    ).orderBy("payload_id")
    assert to_tuples(records_df, "location_id") == [("A",), ("B",), (None,)]
    row = records_df.first()
    assert (row.record_id, row.date, row.attributes) == (
        "S1_2024-01-01T23:30:00_TMAX",
        date(2024, 1, 1),
        "",
    )


def test_stamp_provenance_fills_only_missing_fields_and_is_idempotent(spark):
    content = {
        "n": 5.0,
        'q"\n': "a\\b ☔",
        "looks_like_json": "[1]",
        "gone": None,
        "deep": {"source": None, "x": [1.0]},
    }
    complete_body = '{ "extracted_at": "n/a",  "source": "own" }'
    bodies = [
        content,
        {"source": None, **content, "extracted_at": 12},
        {},
        complete_body,
        "[]",
        None,
    ]
    stamped_df = stamp_provenance(
        payloads(spark, "climate", *bodies, landed_at=at("2025-03-09T02:30:00"))
    )
    rows = stamped_df.orderBy("payload_id").collect()
    provenance = {"extracted_at": "2025-03-09T02:30:00.000000", "source": "noaa_cdo"}
    expected = [
        content | provenance,
        content | provenance | {"extracted_at": 12},
        provenance,
    ]
    for row, document in zip(rows, expected):
        assert json.dumps(json.loads(row.body), sort_keys=True) == json.dumps(
            document, sort_keys=True
        )
    assert [row.stamped for row in rows] == [True, True, True, False] and rows[
        3
    ].body == complete_body
    restamped_df = stamp_provenance(stamped_df)
    assert_same_rows(restamped_df.drop("stamped"), stamped_df.drop("stamped"))
    assert restamped_df.filter("stamped").isEmpty()


def test_completeness_counts_each_document_once_per_field(spark):
    bodies = [
        {"a": {"b": 1, "c": {"d": 1}}, "a.b": 2, "e": None},
        {"a": [{"b": 1}], "e": ""},
        {},
        "[]",
    ]
    completeness_df = compute_field_completeness(payloads(spark, "current", *bodies))
    expected = [("a", 3, 2), ("a.b", 3, 1), ("a.c", 3, 1), ("e", 3, 1)]
    assert_same_rows(
        completeness_df.select("field", "document_count", "filled_count"), expected
    )
