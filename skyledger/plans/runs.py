"""Scheduler entry points: the hourly run, the daily run and the full rebuild.

Each takes the store and ``as_of``, the logical run time in UTC, and never reads the system clock.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from skyledger.functions.logic import all_of
from skyledger.functions.time import days_before, timestamp_lit
from skyledger.operators import documents
from skyledger.operators.keys import union_batches
from skyledger.operators.stations import DEFAULT_RANGE_DAYS, SUMMARY_DATATYPES
from skyledger.plans import loads
from skyledger.plans.analytics_layer import refresh_analytics
from skyledger.plans.clean_layer import build_daily, roll_up_today
from skyledger.plans.serving import refresh_newest_readings
from skyledger.schemas import PAYLOAD_KEY, PROCESSED_PAYLOADS, SUMMARIZED_PAYLOADS
from skyledger.session import cached, run_concurrently
from skyledger.sources.days import Days
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store
from skyledger.sources.table import Table

INGESTION_JOB = "weather_ingestion"
DEFAULT_LOCATION = "FIPS:UK"


def run_weather_ingestion(store: Store, payloads: DataFrame, as_of: datetime) -> None:
    """Run the hourly job: archive and load new current-weather and forecast documents, then roll up today's weather.

    A payload is new if it landed by ``as_of`` and is not in ``ops.processed_payloads``. It is recorded there only after
    loading, so an interrupted load is retried. A completed run is skipped, since a rerun would recompute its day.
    """
    if store.has_finished(INGESTION_JOB, as_of):
        return
    store.initialize()
    loaders = {"current": loads.add_readings, "forecast": loads.upsert_forecasts}
    processed_table = store.table(PROCESSED_PAYLOADS)
    landed = payloads.filter(
        col("kind").isin(*loaders) & (col("landed_at") <= timestamp_lit(as_of))
    )
    with cached(_filter_unprocessed(landed, processed_table)) as new_payloads:
        run_concurrently(
            store.spark,
            partial(store.archive.add, new_payloads),
            partial(loads.load_documents, store, new_payloads, loaders),
        )
        downstream_tasks = partial(roll_up_today, store, as_of), partial(
            refresh_newest_readings, store
        )
        run_concurrently(
            store.spark,
            *downstream_tasks,
            partial(processed_table.append, new_payloads, "skip")
        )
    store.mark_finished(INGESTION_JOB, as_of)


def run_climate_analysis(
    store: Store,
    payloads: DataFrame,
    as_of: datetime,
    location_id: str = DEFAULT_LOCATION,
) -> None:
    """Run the daily job: archive new station documents, load the last 30 days for one location and refresh analytics.

    A document is new until a run for this location completes with ``as_of`` at or after its landing time, as tracked
    in ``ops.summarized_payloads``. To backfill older dates from a processed one, use ``loads.load_climate_records``.
    The analytics are derived from the daily table, so they are refreshed even if no station records arrive.
    """
    store.initialize()
    payloads = payloads.filter(col("kind") == "climate")
    lookback = Days.between(
        days_before(as_of, DEFAULT_RANGE_DAYS), days_before(as_of, 0)
    )
    is_in_scope = (
        (col("location_id") == location_id)
        & col("datatype").isin(*SUMMARY_DATATYPES)
        & lookback.contains("date")
    )

    def upsert_summaries(store: Store, parsed: DataFrame) -> None:
        store.records.upsert(
            documents.flatten_climate(parsed).filter(is_in_scope),
            tiebreak=loads.ITEM_ORDER,
        )

    summarized_table = store.table(SUMMARIZED_PAYLOADS)
    with cached(
        _filter_unprocessed(
            payloads, summarized_table, col("location_id") == location_id
        )
    ) as new_payloads:
        run_concurrently(
            store.spark,
            partial(store.archive.add, new_payloads),
            partial(
                loads.load_documents, store, new_payloads, {"climate": upsert_summaries}
            ),
            partial(refresh_analytics, store, as_of),
        )
        completed_payloads = new_payloads.filter(
            col("landed_at") <= timestamp_lit(as_of)
        )
        summarized_table.append(
            completed_payloads.withColumn("location_id", lit(location_id)), "skip"
        )


def rebuild_all_layers(store: Store, inputs: Inputs, as_of: datetime) -> None:
    """Rebuild the raw layer from the fetch logs and all landed documents, then rebuild each downstream layer."""
    store.initialize()

    def rebuild_readings(store: Store, parsed: DataFrame) -> None:
        landed = documents.flatten_current(parsed).withColumn("is_landed", lit(True))
        _rebuild_raw_table(
            store.readings,
            inputs.table("weather_current"),
            landed,
            "is_landed",
            *store.readings.spec.precedence
        )
        build_derived_tables(store, as_of)

    def rebuild_forecasts(store: Store, parsed: DataFrame) -> None:
        order_by = (*store.forecasts.spec.precedence, *loads.ITEM_ORDER)
        _rebuild_raw_table(
            store.forecasts,
            inputs.table("weather_forecast"),
            documents.flatten_forecast(parsed),
            *order_by
        )

    def rebuild_records(store: Store, parsed: DataFrame) -> None:
        order_by = (*store.records.spec.precedence, *loads.ITEM_ORDER)
        _rebuild_raw_table(
            store.records,
            inputs.table("climate_data"),
            documents.flatten_climate(parsed),
            *order_by
        )

    loaders = {
        "current": rebuild_readings,
        "forecast": rebuild_forecasts,
        "climate": rebuild_records,
    }
    loads.load_documents(store, inputs.payloads(), loaders)


def build_derived_tables(store: Store, as_of: datetime) -> None:
    """Build the daily aggregates, trends, patterns and latest reading per city from the stored readings."""

    def build_layers() -> None:
        build_daily(store, store.readings.read(), as_of)
        refresh_analytics(store, as_of)

    run_concurrently(store.spark, build_layers, partial(refresh_newest_readings, store))


def _filter_unprocessed(
    payloads: DataFrame, processed_table: Table, *conditions: Column
) -> DataFrame:
    """Return the payloads that have no entry in ``processed_table`` matching ``conditions``.

    The earliest unprocessed landing time is found from the keys alone, so older payload bodies are never shuffled.
    """
    processed = processed_table.read(
        Days.found_in(payloads, to_date("landed_at"))
    ).filter(all_of(conditions))
    new_payloads = payloads.join(processed, list(PAYLOAD_KEY), "left_anti")
    min_landed_at = new_payloads.agg(F.min("landed_at")).first()[0]
    return (
        new_payloads.filter(col("landed_at") >= timestamp_lit(min_landed_at))
        if min_landed_at
        else new_payloads.limit(0)
    )


def _rebuild_raw_table(
    table: Table, fetch_log: DataFrame, landed: DataFrame, *order_by: str
) -> None:
    """Overwrite a raw table in a single write. Document-only columns are null for fetch log rows and sort first."""
    table.rebuild(union_batches([fetch_log, landed]), order_by)
