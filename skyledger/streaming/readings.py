"""Streaming upserts of readings and incremental updates to downstream tables."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, min_by, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.logic import all_not_null
from skyledger.functions.time import EPOCH, timestamp_lit, utc_now
from skyledger.operators import joins
from skyledger.operators.daily import aggregate_daily_weather, with_city_day
from skyledger.plans.analytics_layer import refresh_analytics
from skyledger.schemas import CITY, CITY_DAY, LATEST_CONDITIONS
from skyledger.session import cached, materialize
from skyledger.sources.days import Days
from skyledger.sources.store import Store
from skyledger.sources.table import ChangeSet
from skyledger.streaming.runner import start_stream

# Applies a change in the readings to a downstream table, as of a given time. Must be idempotent.
ChangeListener = Callable[[Store, ChangeSet, datetime], None]


def stream_readings(
    store: Store,
    readings: DataFrame,
    listeners: Sequence[ChangeListener] = (),
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert streamed readings, keeping the earliest fetch of each, and notify ``listeners`` of changes.

    No keys are held in streaming state, so state does not grow with history.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with store.readings.upserting(batch_df) as change:
            notify_listeners(listeners, store, change, clock())

    store.initialize()
    return start_stream(store, "readings", readings, process_batch, every)


def notify_listeners(
    listeners: Sequence[ChangeListener],
    store: Store,
    change: ChangeSet,
    as_of: datetime,
) -> None:
    """Call each listener in order, unless the change set is empty."""
    if change.days:
        for listener in listeners:
            listener(store, change, as_of)


def update_daily(store: Store, change: ChangeSet, as_of: datetime) -> None:
    """Recompute the daily aggregates of city-days with added or removed readings, regardless of their age.

    City-days are matched by hash, so a collision only causes an extra recomputation. If there are few enough, one
    broadcast both selects their readings and drops their existing rows. Otherwise, aggregation runs before the join.
    """
    readings = with_city_day(change.after.read(change.days))
    key_hash = xxhash64(*CITY_DAY)
    changed_keys, key_match = with_city_day(change.rows).select(
        key_hash.alias("touched")
    ), key_hash == col("touched")
    size = change.size
    if size > joins.MAX_BROADCAST_KEYS:
        changed_keys = materialize(changed_keys.distinct())
        size = changed_keys.count()
    if size <= joins.MAX_BROADCAST_KEYS:
        changed_keys = broadcast(changed_keys)
        updated_df = aggregate_daily_weather(
            readings.join(changed_keys, key_match, "left_semi"), as_of
        )
    else:
        updated_df = (
            aggregate_daily_weather(readings, as_of)
            .join(changed_keys, key_match)
            .drop("touched")
        )
    store.daily.rewrite(
        change.days,
        lambda df: df.join(changed_keys, key_match, "left_anti").unionByName(
            updated_df
        ),
    )


def update_analytics(store: Store, change: ChangeSet, as_of: datetime) -> None:
    """Update the daily table, and refresh trends and patterns from it."""
    update_daily(store, change, as_of)
    refresh_analytics(store, as_of)


def stream_latest_conditions(
    store: Store, readings: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading for each city in ``live.latest_conditions``.

    State is bounded at one row per city, so no watermark is needed. Each batch rewrites only its cities' buckets.
    """
    reading = struct(
        *[name for name in LATEST_CONDITIONS.column_names if name not in CITY]
    )
    latest_first = struct(timestamp_lit(EPOCH) - col("dt"), "id", "extracted_at")
    latest_df = readings.groupBy(*CITY).agg(
        min_by(reading, latest_first).alias("reading")
    )
    table = store.table(LATEST_CONDITIONS)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        with cached(
            batch_df.filter(all_not_null(*CITY)).select(*CITY, "reading.*")
        ) as changed_df:
            table.put(
                changed_df, Days.found_in(changed_df, expr(LATEST_CONDITIONS.day))
            )

    return start_stream(
        store,
        "latest_conditions",
        latest_df,
        process_batch,
        every,
        output_mode="update",
    )
