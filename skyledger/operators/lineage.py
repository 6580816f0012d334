"""Data lineage: the source log or document of each raw row, and the outcome of each document's items.

``items`` and ``log`` have ``record_key``, ``date`` and ``extracted_at`` columns; ``items`` also has ``payload_id``
and ``item_index``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count_if,
    isnotnull,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from skyledger.operators.joins import salted_join
from skyledger.operators.keys import first_per_key
from skyledger.schemas import PAYLOAD_KEY
from skyledger.session import materialize

ROW_KEY = ["kind", "record_key"]


def build_row_lineage(
    items: DataFrame, log: DataFrame, allow_revisions: bool
) -> DataFrame:
    """Select one row per key from ``items`` and ``log``, flagging keys already in the log with ``was_logged``.

    With ``allow_revisions``, the latest fetch is selected and ties go to the log. Otherwise the log takes precedence,
    then the earliest fetch. Ties between items go to the lowest ``payload_id``, then the lowest ``item_index``.
    Rows selected from the log have a null ``payload_id``.
    """
    fetch_order = "-extracted_at" if allow_revisions else "extracted_at"
    missing_columns = set(items.columns) - set(log.columns)
    aligned_log = log.withColumns(
        {name: lit(None).cast(items.schema[name].dataType) for name in missing_columns}
    )

    def deduplicate(rows: DataFrame, alias: str) -> DataFrame:
        deduplicated = first_per_key(
            rows, ["record_key"], [fetch_order, "payload_id", "item_index"]
        )
        return deduplicated.select("record_key", struct(*items.columns).alias(alias))

    is_revision = (
        col("item.extracted_at") > col("logged.extracted_at")
    ) & allow_revisions
    selected_row = when(isnull("logged") | is_revision, col("item")).otherwise(
        col("logged")
    )
    joined = deduplicate(items, "item").join(
        deduplicate(aligned_log, "logged"), "record_key", "full"
    )
    return joined.withColumn("winner", selected_row).select(
        "winner.*", isnotnull("logged").alias("was_logged")
    )


def summarize_document_lineage(
    documents: DataFrame, items: DataFrame, row_lineage: DataFrame
) -> DataFrame:
    """Return ``documents`` with counts of their items that were added, replaced a logged row or were dropped.

    ``lost_to`` lists the other documents that were selected for the same keys. All three inputs have a ``kind``.
    """
    key_counts = materialize(items.groupBy(*ROW_KEY, "payload_id").count())
    sources = row_lineage.filter("payload_id IS NOT NULL").selectExpr(
        *ROW_KEY, "payload_id AS winner", "was_logged"
    )
    is_selected = col("winner") == col("payload_id")
    document_stats = (
        salted_join(key_counts, sources, ROW_KEY, spread_by=["payload_id"], how="left")
        .groupBy(*PAYLOAD_KEY)
        .agg(
            count_if(is_selected & ~col("was_logged")).alias("added_rows"),
            count_if(is_selected & col("was_logged")).alias("replaced_rows"),
            (F.sum("count") - count_if(is_selected)).alias("dropped_rows"),
            sort_array(collect_set(when(~is_selected, col("winner")))).alias("lost_to"),
        )
    )
    count_columns = ["added_rows", "replaced_rows", "dropped_rows"]
    summary = documents.join(document_stats, list(PAYLOAD_KEY), "left").fillna(
        0, count_columns
    )
    return summary.withColumn("lost_to", coalesce("lost_to", array()))
