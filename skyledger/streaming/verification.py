"""Join streaming forecasts with streaming readings to maintain ``live.forecast_verification``."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.time import utc_now
from skyledger.operators.forecast_skill import (
    filter_issued_in_advance,
    time_bucket,
    compute_temperature_errors,
    explode_time_buckets,
)
from skyledger.operators.joins import prefilter_by_keys
from skyledger.operators.keys import union_batches
from skyledger.schemas import ADVANCE_FORECASTS, CITY, VERIFICATION
from skyledger.session import cached, run_concurrently
from skyledger.sources.days import Days
from skyledger.sources.store import Store
from skyledger.sources.table import ChangeSet
from skyledger.streaming.readings import ChangeListener, notify_listeners
from skyledger.streaming.runner import start_stream


def stream_verification(
    store: Store,
    forecasts: DataFrame,
    readings: DataFrame,
    listeners: Sequence[ChangeListener] = (),
    clock: Callable[[], datetime] = utc_now,
    every: str | None = None,
) -> StreamingQuery:
    """Track the temperature error of the latest forecast issued before each slot, regardless of arrival order.

    This stream also upserts the readings, so it replaces ``stream_readings`` and accepts the same listeners.
    """
    advance_forecasts = store.table(ADVANCE_FORECASTS)
    is_forecast = col("forecast_id").isNotNull()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        upserts = [
            advance_forecasts.upserting(
                filter_issued_in_advance(batch_df.filter(is_forecast))
            ),
            store.readings.upserting(batch_df.filter(~is_forecast)),
        ]
        with ExitStack() as stack:
            tasks = [partial(stack.enter_context, upsert) for upsert in upserts]
            forecast_changes, reading_changes = run_concurrently(store.spark, *tasks)
            _update_verification(store, forecast_changes, reading_changes)
            notify_listeners(listeners, store, reading_changes, clock())

    store.initialize()
    return start_stream(
        store,
        "verification",
        union_batches([forecasts, readings]),
        process_batch,
        every,
    )


def _update_verification(
    store: Store, forecast_changes: ChangeSet, reading_changes: ChangeSet
) -> None:
    """Recompute errors for forecasts that were reissued or are close in time to an added or removed reading."""
    reading_keys = reading_changes.rows.select(
        *CITY, time_bucket(col("dt")).alias("period")
    )
    candidates = explode_time_buckets(
        forecast_changes.after.read(reading_changes.days.with_neighbours())
    )
    matched_forecasts = prefilter_by_keys(candidates, reading_keys, [*CITY, "period"])
    affected_keys = (
        union_batches([forecast_changes.rows, matched_forecasts])
        .select("forecast_id", "forecast_time")
        .distinct()
    )
    with cached(affected_keys):
        days = Days.found_in(affected_keys, to_date("forecast_time"))
        if not days:
            return
        forecasts = forecast_changes.after.read(days).join(
            affected_keys, "forecast_id", "left_semi"
        )
        errors = compute_temperature_errors(
            forecasts, reading_changes.after.read(days.with_neighbours())
        )
        updates = errors.select(VERIFICATION.column_names)
        store.table(VERIFICATION).rewrite(
            days,
            lambda existing: existing.join(
                affected_keys, "forecast_id", "left_anti"
            ).unionByName(updates),
        )
