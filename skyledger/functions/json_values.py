"""Helpers for schemaless JSON stored as ``VARIANT``."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    exists,
    from_json,
    get,
    lit,
    map_entries,
    raise_error,
    to_json,
    try_variant_get,
    when,
    xxhash64,
)

from skyledger.functions.json_fields import STRICT_JSON_OPTIONS

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark only supports this as a session-wide setting."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def is_object(text: Column) -> Column:
    """Check whether the text is exactly one JSON object, of any size.

    Spark ignores trailing content after the first value. To detect it, the text is parsed as the first element of
    an array and accepted only if the second element holds its checksum.
    """
    parsed = from_json(
        _with_checksum(text), "array<map<string, string>>", STRICT_JSON_OPTIONS
    )
    checksum_matches = exists(
        array(parsed),
        lambda pair: get(pair, 1)["checksum"] == xxhash64(text).cast("string"),
    )
    return _starts_with_brace(text) & checksum_matches


def parse_object(text: Column) -> Column:
    """Parse the text as a variant, or return null if it fails ``is_object``. Call ``allow_duplicate_keys`` first.

    An object over the 128 MiB variant size limit raises an error instead of being treated as invalid.
    """

    def checksum_matches(pair: Column) -> Column:
        return try_variant_get(get(pair, 1), "$.checksum", "bigint") == xxhash64(text)

    parsed = from_json(_with_checksum(text), "array<variant>", STRICT_JSON_OPTIONS)
    value = when(
        _starts_with_brace(text),
        get(get(F.filter(array(parsed), checksum_matches), 0), 0),
    )
    return coalesce(
        value,
        when(
            is_object(text), raise_error("A JSON object does not fit into a variant.")
        ),
    )


def get_array_elements(value: Column, key: str) -> Column:
    """Return the array under ``key`` in a JSON object, or null if it is missing or not an array."""
    return try_variant_get(value, f"$.{key}", "array<variant>")


def members(value: Column) -> Column:
    """Return a JSON object's entries as ``key``/``value`` structs, or null if the value is not an object."""
    return map_entries(value.try_cast("map<string,variant>"))


def to_json_string(text: Column) -> Column:
    """Encode the text as a JSON string literal."""
    return to_json(text.cast("variant"))


def _with_checksum(text: Column) -> Column:
    return concat(
        lit("["), text, lit(',{"checksum":'), xxhash64(text).cast("string"), lit("}]")
    )


def _starts_with_brace(text: Column) -> Column:
    return text.rlike(r"\A\s*\{")
