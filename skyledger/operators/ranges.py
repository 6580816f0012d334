"""Select the first rows per key from a full log or large batch, using one shuffle and bounded task sizes.

``first_per_key`` alone sorts every input partition before shuffling. Logs compress so well that a partition can
decompress to gigabytes, and the rows would be shuffled again on write. These operators repartition before sorting.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, isnull, xxhash64

from skyledger.operators import joins
from skyledger.operators.keys import first_per_key
from skyledger.session import materialize

# Rows sorted per task: below the target if cores would be idle, above it to limit the number of shuffle tasks.
MIN_ROWS_PER_TASK = 10_000
ROWS_PER_TASK = 250_000
MAX_ROWS_PER_TASK = 2_000_000
# By default, Spark buffers shuffle writes in memory when the partition count exceeds this threshold.
MAX_UNBUFFERED_TASKS = 200


def estimate_partition_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort ``row_count`` rows. AQE would size them by compressed bytes instead."""
    min_parallelism = min(
        math.ceil(row_count / MIN_ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    target_partitions = min(math.ceil(row_count / ROWS_PER_TASK), MAX_UNBUFFERED_TASKS)
    return max(
        1, min_parallelism, target_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK)
    )


def first_per_key_in_bulk(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Apply ``first_per_key`` when input partitions may be too large to sort. Scans ``rows`` more than once."""
    rows, num_partitions = _prepare_range_partitioning(rows, key, order, count)
    return first_per_key(rows.repartition(num_partitions, *key), key, order, count)


def deduplicate_and_range_partition(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    range_cols: Sequence[str],
    derived_from_key: bool = False,
) -> DataFrame:
    """Keep the first row per key, evenly range-partitioned by ``range_cols``. Skewed values are split by key.

    Scans ``rows`` more than once. Set ``derived_from_key`` if ``range_cols`` depend only on the key, to skip the
    check for keys that span multiple partitions.
    """
    rows, num_partitions = _prepare_range_partitioning(rows, key, order)
    if not derived_from_key:
        rows = _deduplicate_cross_partition_keys(
            rows, key, order, range_cols, num_partitions
        )
    return first_per_key(
        rows.repartitionByRange(num_partitions, *range_cols, *key),
        [*range_cols, *key],
        order,
    )


def _prepare_range_partitioning(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int = 1
) -> tuple[DataFrame, int]:
    """Reduce hot keys to their first ``count`` rows and return the result with the estimated partition count."""
    key_hash = xxhash64(*key)
    hashes = rows.select(key_hash.alias("hash"))
    row_count, top_hashes = hashes.selectExpr(
        "count(*)", f"approx_top_k(hash, {joins.MAX_HOT_KEYS})"
    ).first()
    num_partitions = estimate_partition_count(rows.sparkSession, row_count)
    # Range partitioning cannot split a key, so reduce hot keys before shuffling.
    if hot_hashes := [
        value for value, frequency in top_hashes if frequency > MIN_ROWS_PER_TASK
    ]:
        top_rows = materialize(
            first_per_key(rows.filter(key_hash.isin(hot_hashes)), key, order, count)
        )
        rows = rows.filter(~key_hash.isin(hot_hashes)).unionByName(top_rows)
    return rows, num_partitions


def _deduplicate_cross_partition_keys(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    range_cols: Sequence[str],
    num_partitions: int,
) -> DataFrame:
    """Keep only the first row of each key whose rows differ on ``range_cols``. Finds those keys by shuffling hashes."""
    key_hash = xxhash64(*key)
    # xxhash64 skips nulls, so include null indicators to distinguish which columns are null.
    range_hash = xxhash64(*range_cols, *map(isnull, range_cols))
    hashes = rows.select(
        key_hash.alias("_hash"), range_hash.alias("place")
    ).repartition(num_partitions, "_hash")
    flagged_keys = hashes.groupBy("_hash").agg(
        (F.min("place") < F.max("place")).alias("is_scattered")
    )
    cross_partition_keys = materialize(
        flagged_keys.filter("is_scattered").select("_hash")
    )
    key_count = cross_partition_keys.count()
    if not key_count:
        return rows
    if key_count > joins.MAX_BROADCAST_KEYS:
        return first_per_key(rows.repartition(num_partitions, *key), key, order)
    lookup = broadcast(cross_partition_keys)
    condition = key_hash == col("_hash")
    deduplicated = first_per_key(
        rows.join(lookup, condition, "left_semi").repartition(num_partitions, *key),
        key,
        order,
    )
    return rows.join(lookup, condition, "left_anti").unionByName(deduplicated)
