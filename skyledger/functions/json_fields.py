"""Parsing for JSON with a known schema. One field list defines both the ``from_json`` schema and the typed columns."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

# By default, Spark's parser accepts non-standard JSON and rejects strings longer than 20 million characters.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}


@dataclass(frozen=True)
class JsonType:
    """The Spark type used to parse a value, and a SQL template that converts it (``$``) or returns null."""

    parsed_as: str
    conversion: str = "$"


NUMBER = JsonType("DOUBLE")
INTEGER = JsonType("DOUBLE", "CASE WHEN $ % 1 = 0 THEN try_cast($ AS INT) END")
# Parse as VARIANT because a double would lose precision on 64-bit ids.
IDENTIFIER = JsonType(
    "VARIANT",
    """CASE WHEN schema_of_variant($) NOT IN ('STRING', 'BOOLEAN') AND try_cast($ AS DOUBLE) % 1 = 0
       THEN try_cast($ AS BIGINT) END""",
)
# The bounds are 0001-01-01T00:00:00 and 9999-12-31T23:59:59.
EPOCH_SECONDS = JsonType(
    "DOUBLE",
    """CASE WHEN $ % 1 = 0 AND $ >= -62135596800 AND $ <= 253402300799
       THEN TIMESTAMP_NTZ '1970-01-01' + CAST(CAST($ AS BIGINT) AS INTERVAL SECOND) END""",
)
# Parse as VARIANT because STRING would accept any JSON value.
TEXT = JsonType(
    "VARIANT", "CASE WHEN schema_of_variant($) = 'STRING' THEN CAST($ AS STRING) END"
)
# A valid ISO timestamp without a time zone: ISO_TEXT keeps the raw string and ISO_TIME parses it.
ISO_TEXT = JsonType(
    "STRING",
    r"""CASE WHEN $ RLIKE r'\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?\z'
        AND try_cast($ AS TIMESTAMP_NTZ) IS NOT NULL THEN $ END""",
)
ISO_TIME = JsonType("STRING", f"CAST({ISO_TEXT.conversion} AS TIMESTAMP_NTZ)")


@dataclass(frozen=True)
class Field:
    """A mapping from a dotted JSON ``path`` to an output ``column``. Only ``TEXT`` paths may contain an array index.

    A missing, null or mistyped value yields null, or the SQL literal ``default`` if set. If the field is ``required``,
    such a value makes the document invalid.
    """

    column: str
    path: str
    type: JsonType
    required: bool = True
    default: str | None = None

    @property
    def keys(self) -> list[str]:
        """The object keys in the path, up to the first array index."""
        return self.path.partition("[")[0].split(".")

    def sql(self, struct_expr: str) -> str:
        """Build the SQL that extracts this column from ``struct_expr``, the struct returned by ``from_json``."""
        expr = ".".join([struct_expr, *[f"`{key}`" for key in self.keys]])
        if "[" in self.path:
            expr = (
                f"try_variant_get({expr}, '$[{self.path.partition('[')[2]}', 'variant')"
            )
        expr = self.type.conversion.replace("$", expr)
        return f"{f'coalesce({expr}, {self.default})' if self.default else expr} AS {self.column}"


def build_json_schema(
    fields: Iterable[Field], extra_fields: Mapping[str, str] | None = None
) -> str:
    """Build the ``from_json`` schema for ``fields`` and ``extra_fields``, a mapping of keys to SQL types."""
    tree: dict = dict(extra_fields or {})
    for field in fields:
        *parents, leaf = field.keys
        node = tree
        for key in parents:
            node = node.setdefault(key, {})
        node[leaf] = field.type.parsed_as
    return _build_struct_type(tree)


def build_struct_sql(fields: Iterable[Field], struct_expr: str) -> str:
    """Build the SQL for a flat struct with one column per field."""
    return f"struct({', '.join(field.sql(struct_expr) for field in fields)})"


def _build_struct_type(tree: dict | str) -> str:
    if isinstance(tree, str):
        return tree
    return f"STRUCT<{', '.join(f'`{key}`: {_build_struct_type(subtree)}' for key, subtree in tree.items())}>"
