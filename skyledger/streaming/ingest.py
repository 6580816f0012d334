"""Streaming ingestion of landed documents into the raw layer."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.operators.documents import flatten_current
from skyledger.plans import loads
from skyledger.sources.store import Store
from skyledger.streaming.runner import start_stream


def stream_documents(
    store: Store, payloads: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Flatten a stream of current, forecast and climate payloads into the raw tables, quarantining invalid ones.

    The result does not depend on arrival order or batch boundaries.
    """
    store.initialize()
    loaders = {
        "current": _upsert_readings,
        "forecast": loads.upsert_forecasts,
        "climate": loads.upsert_records,
    }

    def process_batch(batch_df: DataFrame, _: int) -> None:
        loads.load_documents(store, batch_df, loaders)

    return start_stream(store, "documents", payloads, process_batch, every)


def _upsert_readings(store: Store, parsed: DataFrame) -> None:
    """Upsert readings, keeping the earliest fetch of each even if it arrives out of order."""
    store.readings.upsert(flatten_current(parsed))
