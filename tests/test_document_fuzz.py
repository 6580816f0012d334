"""Fuzz tests comparing the parser with a pure-Python reference on thousands of corrupted synthetic documents."""

import json
from datetime import datetime, timedelta
from random import Random

import pytest

from skyledger.functions import json_fields
from skyledger.functions.time import EPOCH
from skyledger.operators import documents
from skyledger.operators.layouts import DOCUMENT_SCHEMAS
from tests import builders

EDGE_CASE_VALUES = [
    None,
    True,
    0,
    -7,
    2.0,
    0.5,
    1e2,
    2**31,
    2**63,
    "",
    "3",
    "NaN",
    "null",
    "{}",
    "2024-02-29T23:59:59.5",
]
EDGE_CASE_VALUES += [
    [],
    [None],
    [[1], {"main": "x"}],
    {},
    {"3h": [1]},
    {"main": "x", "description": "y"},
    {"list": []},
]
FORECAST_ITEM = builders.weather_measurements(pop=0.5, rain={"3h": 1.5}, snow={"3h": 1})
SAMPLE_DOCUMENTS = {
    "current": builders.current_document(unlisted={"a": [1]}),
    "forecast": builders.forecast_document(FORECAST_ITEM, FORECAST_ITEM),
    "climate": builders.climate_document(
        builders.climate_item(attributes=",,E"),
        builders.climate_item(),
        query_params={"locationid": "A"},
    ),
}


def damaged(rng, value):
    """Return a copy with shuffled keys, occasionally replacing a value, dropping a key or appending an element."""
    if rng.random() < 0.012:
        return rng.choice(EDGE_CASE_VALUES)
    if isinstance(value, dict):
        keys = rng.sample(list(value), len(value))
        return {key: damaged(rng, value[key]) for key in keys if rng.random() > 0.004}
    if isinstance(value, list):
        return [damaged(rng, element) for element in value] + rng.choices(
            EDGE_CASE_VALUES, k=rng.random() < 0.1
        )
    return value


def corrupt_text(rng, text):
    pos = rng.randrange(len(text) + 1)
    return (
        text[:pos]
        + rng.choice(['"', *",:[]{} 1-.\\", ""])
        + text[pos + rng.randrange(2) :]
    )


def value_at(document, path):
    for segment in path.replace("[0]", ".[0]").split("."):
        if segment == "[0]":
            document = document[0] if isinstance(document, list) and document else None
        else:
            document = document.get(segment) if isinstance(document, dict) else None
    return document


def to_typed_value(value, json_type):
    is_number = type(value) in (int, float)
    is_integral = is_number and value == int(value)
    if json_type is json_fields.NUMBER:
        return float(value) if is_number else None
    if json_type in (json_fields.INTEGER, json_fields.IDENTIFIER):
        limit = 2**31 if json_type is json_fields.INTEGER else 2**63
        return int(value) if is_integral and -limit <= value < limit else None
    try:
        if json_type is json_fields.EPOCH_SECONDS:
            return EPOCH + timedelta(seconds=value) if is_integral else None
        if not isinstance(value, str) or json_type is json_fields.TEXT:
            return value if isinstance(value, str) else None
        timestamp = datetime.fromisoformat(value)
    except (OverflowError, ValueError):
        return None
    is_naive_iso = timestamp.tzinfo is None and timestamp.isoformat(
        timespec="microseconds"
    ).startswith(value[:26].replace(" ", "T"))
    return (
        (value if json_type is json_fields.ISO_TEXT else timestamp)
        if is_naive_iso
        else None
    )


def columns(document, fields):
    """Return the typed field values with defaults applied, or ``None`` if a required field is missing or invalid."""
    values = [
        to_typed_value(value_at(document, field.path), field.type) for field in fields
    ]
    if any(field.required and value is None for field, value in zip(fields, values)):
        return None
    defaults = {None: None, "0": 0.0, "''": ""}
    return tuple(
        defaults[field.default] if value is None else value
        for field, value in zip(fields, values)
    )


def content(body, schema):
    """Parse a JSON body into its fields, typed items and raw items, or return ``None`` if it is invalid."""
    try:
        document = json.loads(body)
    except ValueError:
        return None
    fields = columns(document, schema.fields)
    raw_items = value_at(document, schema.items_key) if schema.items_key else []
    items = (
        [columns(item, schema.item_fields) for item in raw_items]
        if isinstance(raw_items, list)
        else [None]
    )
    return None if fields is None or None in items else (fields, items, raw_items)


@pytest.mark.parametrize("kind", DOCUMENT_SCHEMAS)
def test_parser_matches_python_reference_on_corrupted_documents(spark, kind):
    rng = Random(kind)
    bodies = [json.dumps(damaged(rng, SAMPLE_DOCUMENTS[kind])) for _ in range(4000)]
    bodies = [
        corrupt_text(rng, body) if rng.random() < 0.3 else body for body in bodies
    ]
    rows = documents.parse(
        builders.payloads(spark, kind, *bodies).repartition(8), kind
    ).collect()
    for row in rows:
        actual = None
        if row.reason is None:
            items, texts = (
                row.asDict().get(name, []) for name in ("items", "item_texts")
            )
            actual = (
                tuple(row.fields),
                list(map(tuple, items)),
                list(map(json.loads, texts)),
            )
        assert actual == content(row.body, DOCUMENT_SCHEMAS[kind]), (
            row.reason,
            row.body,
        )
    assert 500 < sum(row.reason is None for row in rows) < 3500
