"""Provenance metadata for documents: extraction time and source provider."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    element_at,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    map_values,
    map_zip_with,
    schema_of_variant,
    transform,
    transform_values,
    try_variant_get,
    when,
)

from skyledger.functions.json_fields import STRICT_JSON_OPTIONS
from skyledger.functions.json_values import members, to_json_string
from skyledger.functions.time import iso_text
from skyledger.operators.documents import parse_json_objects
from skyledger.operators.layouts import DOCUMENT_SCHEMAS

PROVENANCE_COLUMNS = ("extracted_at", "source")


def stamp_provenance(payloads: DataFrame) -> DataFrame:
    """Fill in the top-level ``extracted_at`` and ``source`` of each JSON object where they are missing or null.

    They default to the landing time and the provider for the payload's ``kind``. Both are also added as string
    columns, and ``stamped`` flags whether either was filled in. Bodies that already have both are unchanged, so the
    operation is idempotent. Payloads whose body is not a JSON object are dropped.
    """
    body_time, body_source = (
        try_variant_get("json", f"$.{name}", "string") for name in PROVENANCE_COLUMNS
    )
    provider = coalesce(
        *[
            when(col("kind") == kind, schema.provider)
            for kind, schema in DOCUMENT_SCHEMAS.items()
        ]
    )
    documents = parse_json_objects(payloads).withColumns(
        {
            "extracted_at": coalesce(body_time, iso_text(col("landed_at"))),
            "source": coalesce(body_source, provider),
            "stamped": body_time.isNull() | body_source.isNull(),
        }
    )
    return documents.withColumn(
        "body", when(col("stamped"), _body_with_provenance()).otherwise(col("body"))
    ).drop("json")


def _body_with_provenance() -> Column:
    """Rebuild the JSON body from its top-level fields, filling missing or null provenance fields from their columns.

    Numbers, arrays and objects are taken from the text rather than the variant, which would turn ``5.0`` into ``5``.
    """

    def serialize_fields(raw_fields: Column) -> Column:
        def serialize_value(key: Column, value: Column) -> Column:
            last_value = element_at(
                F.filter(map_entries(raw_fields), lambda entry: entry.key == key), -1
            ).value
            return when(
                schema_of_variant(value) == "STRING", to_json_string(last_value)
            ).otherwise(last_value)

        return transform_values(map_from_entries(members(col("json"))), serialize_value)

    fields = transform(
        array(from_json("body", "map<string,string>", STRICT_JSON_OPTIONS)),
        serialize_fields,
    )[0]
    provenance = create_map(
        *[
            part
            for name in PROVENANCE_COLUMNS
            for part in (lit(name), to_json_string(col(name)))
        ]
    )
    pairs = map_zip_with(
        fields,
        provenance,
        lambda key, value, default: concat(
            to_json_string(key), lit(":"), coalesce(value, default, lit("null"))
        ),
    )
    return concat(lit("{"), array_join(map_values(pairs), ","), lit("}"))
