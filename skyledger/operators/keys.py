"""Deduplication and upsert helpers that turn fetch logs with duplicate and revised rows into keyed tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from skyledger.schemas import READING_KEY, STATION_VALUE_KEY


def parse_sort_order(names: Iterable[str]) -> list[Column]:
    """Convert column names to sort expressions. A leading ``-`` means descending."""
    return [desc(name[1:]) if name.startswith("-") else asc(name) for name in names]


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], count: int = 1
) -> DataFrame:
    """Return the first ``count`` rows per key, with all columns, ranked by ``order`` (see ``parse_sort_order``).

    Spark applies the limit within each input partition before the shuffle, so even a heavily skewed key shuffles
    at most ``count`` rows per partition.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key).orderBy(*parse_sort_order(order))
    )
    return (
        rows.withColumn("_place", row_number)
        .filter(col("_place") <= count)
        .drop("_place")
    )


def deduplicate_readings(log: DataFrame) -> DataFrame:
    """Keep the earliest fetch of each reading, since refetching does not change what was observed."""
    return first_per_key(log, READING_KEY, ["extracted_at"])


def deduplicate_forecast_issues(log: DataFrame) -> DataFrame:
    """Keep one row per forecast slot and issue time."""
    return first_per_key(log, ["forecast_id", "extracted_at"], ["forecast_time"])


def get_latest_slots(log: DataFrame) -> DataFrame:
    """Return the latest issue of each forecast slot."""
    return first_per_key(log, ["forecast_id"], ["-extracted_at"])


def get_latest_records(log: DataFrame) -> DataFrame:
    """Return the latest revision of each daily station value."""
    return first_per_key(log, STATION_VALUE_KEY, ["-extracted_at"])


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union batches by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def upsert_rows(
    updates: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``existing`` by ``key``. Unlike an anti join, this reads each input only once."""
    combined = union_batches(
        [updates.withColumn("_age", lit(0)), existing.withColumn("_age", lit(1))]
    )
    return first_per_key(combined, key, ["_age"]).drop("_age")
