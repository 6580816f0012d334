"""Helpers for starting streaming queries on a store and replaying historical logs through them."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.numbers import total
from skyledger.functions.time import epoch_micros
from skyledger.session import collect_aggregates, run_concurrently
from skyledger.sources.folders import Folder
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store


def start_stream(
    store: Store,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, resuming from the named stream's checkpoint.

    ``every`` is the trigger interval, such as ``"5 minutes"``. If omitted, the query processes all available data and
    stops. Folders written through ``store`` and superseded by earlier batches are deleted when the next batch starts,
    so readers have the interval between batches to finish.
    """

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        store.reclaim()
        process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.stream_checkpoint(name)
    )
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.foreachBatch(run_batch).start()


def with_delivery_index(
    df: DataFrame, arrival_col: str, num_deliveries: int
) -> DataFrame:
    """Add a zero-based ``delivery`` column that splits rows into roughly equal buckets by arrival time."""
    micros = epoch_micros(col(arrival_col))
    quantiles = [i / num_deliveries for i in range(1, num_deliveries)]
    bounds = (
        quantiles
        and collect_aggregates(df, cuts=percentile_approx(micros, quantiles, 100))[
            "cuts"
        ]
    )
    return df.withColumn(
        "delivery",
        total([lit(0), *[(micros >= bound).cast("int") for bound in bounds or []]]),
    )


def replay(
    source: Inputs,
    arrival_cols: Mapping[str, str],
    landing: Inputs,
    start_query: Callable[[], StreamingQuery],
    num_deliveries: int = 3,
) -> None:
    """Replay stored tables through a stream in their original arrival order, for example to run a backfill.

    ``arrival_cols`` maps ``source`` table names to their arrival timestamp columns. ``landing`` must be a new location.
    After each delivery into it, ``start_query`` resumes the stream from its checkpoint and it runs until caught up.
    """
    landing_dir = Folder(landing.spark, landing.folder)

    def stage_table(name: str) -> None:
        df = with_delivery_index(source.table(name), arrival_cols[name], num_deliveries)
        df.write.partitionBy("delivery").parquet(f"{landing_dir.path}/waiting/{name}")
        Folder(landing.spark, landing.path(name)).create()

    run_concurrently(
        source.spark, *[partial(stage_table, name) for name in arrival_cols]
    )
    for delivery in range(num_deliveries):
        for name in arrival_cols:
            if landing_dir.exists(
                staging_path := f"waiting/{name}/delivery={delivery}"
            ):
                landing_dir.move(staging_path, f"{name}.parquet/delivery-{delivery}")
        start_query().awaitTermination()
