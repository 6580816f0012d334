"""Join helpers for tables with skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle. It also detects
skew by compressed size, so many near-identical rows look small. These helpers use row counts and do not rely on AQE.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    try_element_at,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from skyledger.functions.numbers import total
from skyledger.session import materialize, get_shuffle_partitions

# A table is broadcast only if both its row count and its estimated size are within these limits.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 32 * 2**20
# Maximum number of 8-byte key hashes to broadcast.
MAX_BROADCAST_KEYS = 2_000_000
# Maximum number of keys to salt, and the minimum target row count per salt bucket.
MAX_HOT_KEYS = 1000
MIN_ROWS_PER_SALT = 1000


def broadcast_or_salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and otherwise fall back to ``salted_join``.

    ``lookup`` is materialized once. A single task then estimates its size, stopping once the row limit is exceeded.
    """
    lookup = materialize(lookup)
    row_sizes = (
        lookup.select(total(map(_estimate_field_bytes, lookup.schema)).alias("bytes"))
        .coalesce(1)
        .limit(MAX_BROADCAST_ROWS + 1)
    )
    row_count, total_bytes = row_sizes.agg(F.count("*"), F.sum("bytes")).first()
    if row_count <= MAX_BROADCAST_ROWS and (total_bytes or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, spread_by, how)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run an inner, left, semi or anti join, salting the hot keys of ``rows`` to distribute them across tasks.

    An approximate top-k sketch finds the keys that would overload a shuffle partition. Their rows are salted by a
    hash of the ``spread_by`` columns, and only the ``lookup`` rows for those keys are replicated.
    """
    key_hash = _key_hash(rows, key)
    hashes = rows.select(key_hash.alias("hash"))
    row_count, top_keys = hashes.selectExpr(
        "count(*)", f"approx_top_k(hash, {MAX_HOT_KEYS})"
    ).first()
    rows_per_salt = max(
        row_count / get_shuffle_partitions(rows.sparkSession), MIN_ROWS_PER_SALT
    )
    salt_counts = {
        value: math.ceil(count / rows_per_salt)
        for value, count in top_keys
        if count > rows_per_salt
    }
    if not salt_counts:
        return rows.join(lookup, list(key), how)

    salt_count_map = expr(
        f"map({', '.join(f'{value}L, {count}' for value, count in salt_counts.items())})"
    )
    num_salts = coalesce(try_element_at(salt_count_map, key_hash), lit(1))
    salted_rows = rows.withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_salts).cast("int")
    )
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*key, "_salt"], how).drop("_salt")


def prefilter_by_keys(
    rows: DataFrame, wanted: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Prefilter ``rows`` before a shuffle, keeping at least every row whose key occurs in ``wanted``.

    The distinct key hashes are broadcast for a semi join. If there are too many, ``rows`` is returned unfiltered.
    """
    key_hash = _key_hash(rows, key)
    hashes = materialize(wanted.select(key_hash.alias("_hash")).distinct())
    if hashes.coalesce(1).limit(MAX_BROADCAST_KEYS + 1).count() > MAX_BROADCAST_KEYS:
        return rows
    return rows.join(broadcast(hashes), key_hash == col("_hash"), "left_semi")


def _estimate_field_bytes(field: StructField) -> Column:
    value = col(f"`{field.name}`")
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        value = to_json(value)
    elif not isinstance(field.dataType, StringType | BinaryType):
        return lit(8).cast("long")
    return coalesce(octet_length(value), lit(0)).cast("long") + 8


def _key_hash(rows: DataFrame, key: Sequence[str]) -> Column:
    """Hash the join key using the types in ``rows``, since equal numbers of different types hash differently."""
    return xxhash64(
        *[col(name).cast(rows.schema[name].dataType.simpleString()) for name in key]
    )
