"""Queries that replay the input tables through the streaming jobs and return their sink tables.

Rows are replayed in several batches, in arrival order. The stream stops after each batch and resumes
from its checkpoint for the next.
"""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.text import build_composite_key
from skyledger.functions.time import epoch_seconds
from skyledger.operators.keys import union_batches
from skyledger.queries.common import AS_OF, create_store
from skyledger.schemas import ALERTS, FETCH_HEALTH, LATEST_CONDITIONS, VERIFICATION
from skyledger.sources.inputs import PAYLOAD_KINDS, Inputs
from skyledger.sources.store import Store
from skyledger.sources.table import Table
from skyledger.streaming import fetch_health, readings
from skyledger.streaming.alerts import update_alerts
from skyledger.streaming.ingest import stream_documents
from skyledger.streaming.runner import replay
from skyledger.streaming.verification import stream_verification

READING_ARRIVALS = {"weather_current": "extracted_at"}


def stream_ingest(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Stream all landed payloads into empty raw tables and return each stored row's key, value and lineage."""
    arrivals = {f"{kind}_payloads": "landed_at" for kind in PAYLOAD_KINDS}
    store = _replay(
        spark,
        data_dir,
        store_root,
        arrivals,
        lambda store, inbox: stream_documents(store, inbox.payload_stream()),
    )

    def select_records(
        kind: str, table: Table, key: Column, value_column: str
    ) -> DataFrame:
        columns = [
            lit(kind).alias("kind"),
            key.alias("record_key"),
            col(value_column).alias("value"),
        ]
        return table.read().select(*columns, "extracted_at", "payload_id")

    return union_batches(
        [
            select_records(
                "current",
                store.readings,
                build_composite_key(col("id"), epoch_seconds(col("dt"))),
                "temperature",
            ),
            select_records(
                "forecast", store.forecasts, col("forecast_id"), "temperature"
            ),
            select_records("climate", store.records, col("record_id"), "value"),
        ]
    )


def stream_dedup_observations(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Deduplicate a stream containing redelivered and refetched readings, and return the stored rows."""
    stored_readings = _replay_readings(
        spark, data_dir, store_root, AS_OF
    ).readings.read()
    return stored_readings.select(
        "id",
        "dt",
        "city_name",
        "country_code",
        "temperature",
        "weather_main",
        "extracted_at",
    )


def stream_daily_weather(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """Return daily summaries maintained from a stream of readings, handling late and duplicate rows."""
    daily = _replay_readings(
        spark, data_dir, store_root, as_of, readings.update_daily
    ).daily.read()
    return daily.drop(
        "latitude",
        "longitude",
        "total_precipitation",
        "data_quality_score",
        "created_at",
    )


def stream_refresh_analytics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """Update the daily, trends and patterns tables from a stream of readings, and return the temperature trends."""
    store = _replay_readings(
        spark, data_dir, store_root, as_of, readings.update_analytics
    )
    return store.trends.read().drop("created_at")


def stream_weather_alerts(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Return one alert per episode of heat, cold, gale or thunder at a site, extended as new readings arrive."""
    return (
        _replay_readings(spark, data_dir, store_root, AS_OF, update_alerts)
        .table(ALERTS)
        .read()
    )


def stream_latest_conditions(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Return the latest reading for each city, as maintained by the streaming job."""

    def start_query(store: Store, inbox: Inputs) -> StreamingQuery:
        return readings.stream_latest_conditions(store, inbox.stream("weather_current"))

    return (
        _replay(spark, data_dir, store_root, READING_ARRIVALS, start_query)
        .table(LATEST_CONDITIONS)
        .read()
    )


def stream_forecast_verification(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Compute each forecast slot's temperature error from concurrent streams of forecasts and readings."""

    def start_query(store: Store, inbox: Inputs) -> StreamingQuery:
        return stream_verification(
            store, inbox.stream("weather_forecast"), inbox.stream("weather_current")
        )

    arrivals = {**READING_ARRIVALS, "weather_forecast": "extracted_at"}
    return (
        _replay(spark, data_dir, store_root, arrivals, start_query)
        .table(VERIFICATION)
        .read()
    )


def stream_fetch_health(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Count total, late and invalid rows per provider and hour."""

    def start_query(store: Store, inbox: Inputs) -> StreamingQuery:
        return fetch_health.stream_fetch_health(store, inbox.stream("weather_current"))

    return (
        _replay(spark, data_dir, store_root, READING_ARRIVALS, start_query)
        .table(FETCH_HEALTH)
        .read()
        .drop("batch_id")
    )


def _replay_readings(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None,
    as_of: datetime,
    *followers: readings.ChangeListener,
) -> Store:
    def start_query(store: Store, inbox: Inputs) -> StreamingQuery:
        return readings.stream_readings(
            store, inbox.stream("weather_current"), followers, clock=lambda: as_of
        )

    return _replay(spark, data_dir, store_root, READING_ARRIVALS, start_query)


def _replay(
    spark: SparkSession,
    data_dir: str,
    store_root: str | None,
    arrivals: Mapping[str, str],
    start: Callable[[Store, Inputs], StreamingQuery],
) -> Store:
    store = create_store(spark, store_root)
    inbox = Inputs(spark, f"{store.root.path}/inbox")
    replay(Inputs(spark, data_dir), arrivals, inbox, lambda: start(store, inbox))
    store.reclaim()
    return store
