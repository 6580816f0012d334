"""String helpers for name lists, composite keys and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    call_function,
    concat,
    format_number,
    initcap,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

WHITESPACE_CHARS = " \t\r\n"


def split_names(names: Column) -> Column:
    """Split a comma-separated list and trim spaces, tabs and line breaks from each item. Empty items are kept."""
    return transform(split(names, ","), lambda name: btrim(name, lit(WHITESPACE_CHARS)))


def build_composite_key(first: Column, *others: Column) -> Column:
    """Join the key parts with underscores, returning null if any part is null."""
    return concat(
        first.cast("string"),
        *[concat(lit("_"), part.cast("string")) for part in others]
    )


def title_case(text: Column) -> Column:
    """Capitalize each word. Unlike ``initcap``, any non-letter is a boundary: ``sand/dust`` becomes ``Sand/Dust``."""
    tokens = regexp_extract_all(text, lit(r"\p{L}+|\P{L}+"), 0)
    return array_join(
        transform(
            tokens,
            lambda token: when(token.rlike(r"^\p{L}"), initcap(token)).otherwise(token),
        ),
        "",
    )


def format_measure(value: Column, unit: str, prefix: str = "") -> Column:
    """Format a value with one decimal place and its unit, e.g. ``12.3°C``. Exact ties round to even."""
    return concat(
        lit(prefix), call_function("format_number", value, lit("0.0")), lit(unit)
    )


def count_label(count: Column) -> Column:
    """Format a count with thousands separators, e.g. ``12,345``."""
    return format_number(count, 0)
