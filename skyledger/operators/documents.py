"""Validate landed JSON documents and flatten them into typed rows, without shuffling.

A payload is a row with a ``payload_id`` and the document's text as ``body``. ``parse`` decodes and validates each
payload once; ``accepted``, ``rejected`` and the ``flatten_*`` functions consume its output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    get,
    isnull,
    when,
)

from skyledger import schemas
from skyledger.functions.json_fields import (
    STRICT_JSON_OPTIONS,
    Field,
    build_json_schema,
    build_struct_sql,
)
from skyledger.functions.json_values import (
    allow_duplicate_keys,
    is_object,
    parse_object,
)
from skyledger.functions.text import build_composite_key
from skyledger.functions.time import epoch_seconds
from skyledger.operators.layouts import DOCUMENT_SCHEMAS, DocumentSchema

CONTENT = ("fields", "items", "item_texts")


def parse_json_objects(payloads: DataFrame) -> DataFrame:
    """Return payloads whose body is a JSON object, parsed into the variant column ``json`` without schema validation."""
    allow_duplicate_keys(payloads.sparkSession)
    return payloads.withColumn(
        "json", explode(array_compact(array(parse_object(col("body")))))
    )


def parse(payloads: DataFrame, kind: str) -> DataFrame:
    """Parse each body and validate it against the schema for ``kind``.

    Adds the struct ``fields``, the arrays ``items`` and ``item_texts`` if the schema has items, and ``reason``: the
    first validation error, or null for a valid document. One invalid item invalidates the whole document.
    """
    allow_duplicate_keys(payloads.sparkSession)
    schema = DOCUMENT_SCHEMAS[kind]
    projections = [
        "is_object",
        f"{build_struct_sql(schema.fields, 'document')} AS fields",
    ]
    error_exprs = [
        "CASE WHEN coalesce(body, '') = '' THEN 'the body is empty' END",
        "CASE WHEN is_object IS NOT TRUE THEN 'the body is not a JSON object' END",
        _first_error_sql(schema.fields, "fields"),
    ]
    extra_columns = {}
    if key := schema.items_key:
        projections.append(
            f"transform(document.`{key}`, item -> {build_struct_sql(schema.item_fields, 'item')}) AS items"
        )
        item_error = f"concat('{key}[', index, '].', {_first_error_sql(schema.item_fields, 'item')})"
        error_exprs.append(
            f"CASE WHEN items IS NULL THEN '{key} is absent or not an array of objects' END"
        )
        error_exprs.append(
            f"get(array_compact(transform(items, (item, index) -> {item_error})), 0)"
        )
        extra_columns["item_texts"] = from_json(
            "body", f"`{key}` ARRAY<STRING>", STRICT_JSON_OPTIONS
        )[key]
    # Catalyst inlines a projected column's expression into every filter that references it, which would parse each
    # document once per check. A single-row generator blocks predicate pushdown on the columns it produces.
    typed = _decode(payloads, schema).select(
        *payloads.columns, expr(f"inline(array(struct({', '.join(projections)})))")
    )
    return typed.withColumns(
        {**extra_columns, "reason": expr(f"coalesce({', '.join(error_exprs)})")}
    ).drop("is_object")


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the valid payloads in their original form."""
    return _filter_valid(parsed).drop(*CONTENT, "reason")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the invalid payloads in their original form, with the rejection ``reason``."""
    return parsed.filter(col("reason").isNotNull()).drop(*CONTENT)


def flatten_current(parsed: DataFrame) -> DataFrame:
    """Flatten each valid current-conditions document into one reading, keeping the document as ``raw_json``."""
    readings = _filter_valid(parsed).select(
        "payload_id", "fields.*", col("body").alias("raw_json")
    )
    return readings.select("payload_id", *schemas.READINGS.column_names)


def flatten_forecast(parsed: DataFrame) -> DataFrame:
    """Flatten valid forecast documents into one slot per item, with ``item_index`` and the item as ``raw_json``."""
    forecast_id = build_composite_key(
        col("city_id"), epoch_seconds(col("forecast_time"))
    )
    slots = _explode_items(parsed).withColumn("forecast_id", forecast_id)
    return slots.select("payload_id", "item_index", *schemas.FORECASTS.column_names)


def flatten_climate(parsed: DataFrame) -> DataFrame:
    """Flatten valid station documents into one record per item, with ``item_index`` and the item as ``raw_json``.

    The location comes from the request parameters or from the top level, depending on the envelope format.
    """
    records = _explode_items(parsed).withColumns(
        {
            "record_id": build_composite_key(
                col("station_id"), col("date_text"), col("datatype")
            ),
            "location_id": coalesce("queried_location_id", "location_id"),
            "date": col("date_text").try_cast("date"),
        }
    )
    return records.select("payload_id", "item_index", *schemas.RECORDS.column_names)


def _decode(payloads: DataFrame, schema: DocumentSchema) -> DataFrame:
    """Add the ``document`` parsed by ``from_json``, with mistyped values as nulls, and an ``is_object`` flag.

    As in ``is_object``, a checksum appended to the body detects trailing text. ``from_json`` flags both syntax errors
    and type mismatches as corrupt records, so those few bodies are parsed again to distinguish the two.
    """
    extra_fields = {"_checksum": "BIGINT"}
    if schema.items_key:
        extra_fields[schema.items_key] = (
            f"ARRAY<{build_json_schema(schema.item_fields)}>"
        )
    wrapped = expr(
        """concat('{"pair":[', body, ',{"_checksum":', xxhash64(body), '}]}')"""
    )
    wrapper_schema = f"pair ARRAY<{build_json_schema(schema.fields, extra_fields)}>, complaint STRING"
    decoded = from_json(
        wrapped,
        wrapper_schema,
        {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "complaint"},
    )
    is_complete = expr(
        "get(decoded.pair, 0) IS NOT NULL AND get(decoded.pair, 1)._checksum = xxhash64(body)"
    )
    is_json_object = when(isnull("decoded.complaint"), is_complete).otherwise(
        is_object(col("body"))
    )
    return payloads.withColumn("decoded", decoded).withColumns(
        {"document": get("decoded.pair", 0), "is_object": is_json_object}
    )


def _first_error_sql(fields: Sequence[Field], values: str) -> str:
    when_clauses = [
        f"WHEN {values}.{field.column} IS NULL THEN '{field.path} is absent, null or mistyped'"
        for field in fields
        if field.required
    ]
    return f"CASE {' '.join(when_clauses)} END"


def _filter_valid(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("reason").isNull())


def _explode_items(parsed: DataFrame) -> DataFrame:
    explode_expr = "posexplode(arrays_zip(items, item_texts)) AS (item_index, entry)"
    exploded = _filter_valid(parsed).selectExpr("payload_id", "fields", explode_expr)
    return exploded.selectExpr(
        "payload_id",
        "item_index",
        "fields.*",
        "entry.items.*",
        "entry.item_texts AS raw_json",
    )
