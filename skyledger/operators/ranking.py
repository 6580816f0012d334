"""Assign global row numbers and IDs for runs of consecutive rows (gaps and islands)."""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    when,
)

from skyledger.session import materialize

# Number of low bits in which monotonically_increasing_id stores the row index within a partition.
ROW_BITS = 33


def with_global_row_number(rows: DataFrame, *order: Column | str) -> DataFrame:
    """Sort by ``order``, which must have no ties, and add a consecutive, 1-based ``position`` column.

    Rows are numbered within each range partition and offset by the sizes of the preceding partitions. Only those
    sizes are collected. The sorted rows are checkpointed, so sizes and numbers stay consistent if an executor is lost.
    """
    indexed = materialize(
        rows.orderBy(*order).withColumns(
            {
                "_part": spark_partition_id(),
                "_row": monotonically_increasing_id() % 2**ROW_BITS,
            }
        )
    )
    sizes = dict(indexed.groupBy("_part").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=1,
        )
    )
    offset = get(from_json(lit(json.dumps(offsets)), "array<bigint>"), "_part")
    return indexed.withColumn("position", offset + col("_row")).drop("_part", "_row")


def number_runs(rows: DataFrame, series: WindowSpec, carries_on: Column) -> DataFrame:
    """Add a ``run`` ID that increments over the ``series`` window whenever ``carries_on`` is false or null."""
    flagged = rows.withColumn("_breaks", when(carries_on, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("_breaks").over(series)).drop("_breaks")
