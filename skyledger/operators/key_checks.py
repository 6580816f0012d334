"""Bulk validation of inserts against a primary key constraint."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from skyledger.functions.logic import all_of, all_not_null
from skyledger.operators.joins import salted_join
from skyledger.operators.keys import union_batches

CONFLICT_COLUMNS = ("null_keys", "repeated_keys", "stored_keys", "earlier_keys")


def check_key_conflicts(
    inserts: DataFrame, rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Validate each ``payload_id`` in ``inserts`` as an atomic insert of its ``rows`` into ``existing``.

    Returns one row per insert with its item count and the number of distinct keys that are null, duplicated within
    it, already stored, or also in an insert with a lower ``payload_id``. It is ``accepted`` if it has no conflicts.

    To avoid a self-join on shared keys, ``earlier_keys`` is computed as the insert's distinct key count minus the
    number of keys for which it has the lowest ``payload_id``.
    """
    one = lit(1)
    key_counts = rows.groupBy("payload_id", *key).agg(count("*").alias("item_count"))
    partial_counts = [
        inserts.select("payload_id"),
        key_counts.select(
            "payload_id",
            "item_count",
            when(~all_not_null(*key), one).alias("null_keys"),
            when(col("item_count") > 1, one).alias("repeated_keys"),
            one.alias("earlier_keys"),
        ),
        rows.groupBy(*key)
        .agg(F.min("payload_id").alias("payload_id"), (-one).alias("earlier_keys"))
        .drop(*key),
        salted_join(key_counts, existing, key, ["payload_id"], "left_semi").select(
            "payload_id", one.alias("stored_keys")
        ),
    ]
    sums = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("item_count", *CONFLICT_COLUMNS)
    ]
    totals = union_batches(partial_counts).groupBy("payload_id").agg(*sums)
    is_valid = all_of(col(name) == 0 for name in CONFLICT_COLUMNS)
    return totals.withColumns(
        {
            "accepted": is_valid,
            "rows_written": when(is_valid, col("item_count")).otherwise(0),
        }
    )
