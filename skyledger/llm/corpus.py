"""Corpus table schemas and DataFrame helpers shared by several operators."""

import json
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    max_by,
    spark_partition_id,
    struct,
    to_json,
    transform,
    xxhash64,
)

from skyledger.operators.joins import salted_join
from skyledger.session import materialize

CORPUS_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
}


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<input_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(CORPUS_SCHEMAS[name]).parquet(
        f"{str(input_dir).rstrip('/')}/{name}.parquet"
    )


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Drop null ids and deduplicate by ``doc_id``, keeping the row whose text sorts last.

    The ids are checked first, which avoids shuffling the text in the common case where they are already unique.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull()).withColumn(
        "doc_id", col("doc_id").cast("long")
    )
    if not valid_docs.groupBy("doc_id").count().filter("count > 1").count():
        return valid_docs
    rows = valid_docs.select(struct("*").alias("row"))
    max_row = max_by("row", struct("row.text", to_json("row"))).alias("chosen")
    return rows.groupBy("row.doc_id").agg(max_row).select("chosen.*")


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_cols: Sequence[str], max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` documents as ``doc_id``, ``text`` and ``labels`` (a 0/1 array in ``label_cols`` order).

    Selects the labelled documents with the lowest id hashes. A document counts as labelled if it has a non-null value
    for every label. Conflicting labels resolve to the maximum.
    """
    binary_labels = [
        (F.max(col(name).cast("int")) > 0).cast("int") for name in label_cols
    ]
    complete_labels = (
        labels.groupBy("doc_id")
        .agg(array(*binary_labels).alias("labels"))
        .filter(forall("labels", isnotnull))
    )
    candidates = materialize(
        complete_labels.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    )
    # Prefilter by hash with a safety margin, so the limit sees a few times ``max_rows`` in total rather than per task.
    id_hash = xxhash64("doc_id")
    fraction = (2 * max_rows + 100) / max(candidates.count(), 1)
    sample = materialize(
        candidates.filter(id_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(id_hash, "doc_id")
        .limit(max_rows)
    )
    return deduplicate_by_doc_id(
        docs.select("doc_id", "text").join(broadcast(sample), "doc_id")
    )


def join_hot(
    df: DataFrame, lookup: DataFrame, join_key: str, salt_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregated ``lookup`` on a potentially skewed key.

    The hottest keys are salted. Materializing ``lookup`` first lets adaptive query execution handle any remaining skew.
    """
    return salted_join(df, materialize(lookup), [join_key], [salt_col], how)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_start_offset(
    df: DataFrame, size_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size_col`` over ``order_by``, which must have no ties.

    Running sums are computed within range partitions, and only the partition totals are collected. The partitions are
    checkpointed so that totals and rows stay consistent if an executor is lost.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_part", spark_partition_id())
    )
    totals = dict(partitioned.groupBy("_part").agg(F.sum(size_col)).collect())
    offsets = list(
        accumulate(
            (
                totals.get(partition_id, 0)
                for partition_id in range(max(totals, default=0))
            ),
            initial=0,
        )
    )
    partition_offset = get(
        from_json(lit(json.dumps(offsets)), "array<bigint>"), "_part"
    )
    window = (
        Window.partitionBy("_part")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned.withColumn(
        "start", partition_offset + F.sum(size_col).over(window) - col(size_col)
    ).drop("_part")
