"""Tests that synthetic payloads with duplicate keys or very large strings are treated as valid JSON objects."""

import json

import pytest

from skyledger.queries import documents, lookups, quality, weather
from tests.builders import (
    NOON,
    current_document,
    payload_rows,
    to_epoch_seconds,
    write_inputs,
)
from tests.support import to_tuples

HUGE_STRING = "x" * 21_000_000
AIR_QUALITY_JSON = json.dumps(
    {"list": [{"dt": to_epoch_seconds(NOON), "main": {"aqi": 3}}]}
)


def prepend_json_members(members: str, document: str) -> str:
    return f"{{{members}, {document[1:]}"


PLAIN = json.dumps(current_document())
MISTYPED = json.dumps(current_document(visibility="far"))
VALID_BODIES = [
    prepend_json_members('"name": "Superseded", "note": 1, "note": 2', PLAIN),
    PLAIN.replace('"description"', '"icon": 1, "icon": 2, "description"'),
    prepend_json_members('"note": 1, "note": 2', MISTYPED),
    prepend_json_members(f'"note": "{HUGE_STRING}"', MISTYPED),
    PLAIN.replace("few clouds", HUGE_STRING),
]
UNSTAMPED_BODIES = [
    '{"note": "a", "source": "own", "note": {"b": 1, "b": 2.0}, "source": null}',
    f'{{"note": "{HUGE_STRING}"}}',
]
AIR_BODIES = [
    AIR_QUALITY_JSON.replace('"aqi"', '"aqi": 5, "aqi"'),
    prepend_json_members('"list": 0', AIR_QUALITY_JSON),
    prepend_json_members(f'"a": "{HUGE_STRING}"', AIR_QUALITY_JSON),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    locations = [
        {"latitude": 10.0 * index, "longitude": 0.0} for index in range(len(AIR_BODIES))
    ]
    return write_inputs(
        tmp_path_factory.mktemp("unusual"),
        current_payloads=payload_rows("current", *VALID_BODIES, *UNSTAMPED_BODIES),
        air_payloads=[
            {
                "payload_id": index,
                "id": index,
                "extracted_at": NOON,
                "body": body,
                **locations[index],
            }
            for index, body in enumerate(AIR_BODIES)
        ],
        point_requests=[
            {"request_id": index, **location}
            for index, location in enumerate(locations)
        ],
    )


@pytest.fixture
def run(spark, data_dir):
    """Run each query in a new Spark session so it cannot rely on setup from an earlier call."""
    return lambda query: query(spark.newSession(), data_dir)


def test_valid_unusual_payloads_are_loaded_and_not_quarantined(run):
    loaded_rows = to_tuples(run(documents.flatten_current), "payload_id", "city_name")
    assert sorted(loaded_rows) == [(payload_id, "Aldby") for payload_id in range(1, 6)]
    assert sorted(to_tuples(run(documents.quarantine_payloads), "payload_id")) == [
        (6,),
        (7,),
    ]


def test_stamp_provenance_adds_metadata_and_keeps_last_value_of_duplicate_key(run):
    rows = sorted(
        to_tuples(run(documents.stamp_provenance), "payload_id", "stamped", "body")
    )
    provenance = {
        "extracted_at": "2025-03-12T12:00:00.000000",
        "source": "openweathermap",
    }
    assert [stamped for _, stamped, _ in rows] == [False] * 5 + [True] * 2
    assert all(
        json.loads(body) == json.loads(raw_body) | provenance
        for (*_, body), raw_body in zip(rows[5:], UNSTAMPED_BODIES)
    )


def test_field_completeness_includes_unusual_payloads(run):
    completeness_df = (
        run(quality.payload_field_completeness)
        .filter("field IN ('name', 'note', 'note.b')")
        .orderBy("field")
    )
    assert to_tuples(completeness_df, "document_count", "filled_count") == [
        (7, 5),
        (7, 5),
        (7, 1),
    ]


def test_air_quality_is_parsed_from_unusual_payloads(run):
    assert to_tuples(run(weather.air_quality_daily), "max_aqi") == [(3,)] * 3
    assert to_tuples(run(lookups.air_pollution_at_coordinates), "aqi") == [(3,)] * 3
