"""Hourly fetcher health metrics, stored in ``live.fetch_health``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.logic import any_of
from skyledger.functions.time import HOUR, floor_time, seconds_between
from skyledger.operators.daily import is_late
from skyledger.operators.quality import get_row_rules
from skyledger.schemas import FETCH_HEALTH
from skyledger.session import cached
from skyledger.sources.days import Days
from skyledger.sources.store import Store
from skyledger.streaming.runner import start_stream


def stream_fetch_health(
    store: Store, fetches: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Track total, late and invalid row counts and the maximum lag per provider and UTC hour.

    Each batch's metrics are merged into the stored aggregates, so out-of-order rows are counted and the stream is
    stateless. Each aggregate records the last merged batch ID, so replaying a batch has no effect.
    """
    table = store.table(FETCH_HEALTH)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            _aggregate_hourly_metrics(batch_df).withColumn("batch_id", lit(batch_id))
        ) as metrics_df:
            if days := Days.found_in(metrics_df, to_date("hour")):
                table.rewrite(
                    days, lambda existing_df: _merge_metrics(existing_df, metrics_df)
                )

    return start_stream(store, "fetch_health", fetches, process_batch, every)


def _aggregate_hourly_metrics(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy(
        floor_time(col("extracted_at"), HOUR).alias("hour"), "source"
    ).agg(
        count("*").alias("row_count"),
        count_if(is_late()).alias("late_rows"),
        count_if(any_of(get_row_rules().values())).alias("faulty_rows"),
        F.max(seconds_between(col("dt"), col("extracted_at"))).alias("max_lag"),
    )


def _merge_metrics(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    df = existing_df.withColumn("stored_batch", col("batch_id")).unionByName(
        incoming_df, allowMissingColumns=True
    )
    df = df.withColumn(
        "last_folded", F.max("stored_batch").over(Window.partitionBy(*FETCH_HEALTH.key))
    )
    deduped_df = df.filter(
        "stored_batch IS NOT NULL OR last_folded IS NULL OR batch_id > last_folded"
    )
    sums = [
        F.sum(name).alias(name) for name in ("row_count", "late_rows", "faulty_rows")
    ]
    return deduped_df.groupBy(*FETCH_HEALTH.key).agg(
        *sums, *[F.max(name).alias(name) for name in ("max_lag", "batch_id")]
    )
