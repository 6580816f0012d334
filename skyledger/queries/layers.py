"""Queries that build, refresh, inspect and apply retention to the layers of a store."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans import analytics_layer, clean_layer, loads, reports, runs
from skyledger.queries.common import (
    AFTER_LANDING,
    AS_OF,
    aggregate_daily_from_log,
    create_store,
)
from skyledger.schemas import CITY_DAY, TREND_BACKFILL
from skyledger.session import run_concurrently
from skyledger.sources.catalog import query_layers
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store

INGESTION_TIMES = (
    datetime(2025, 3, 12, 18),
    datetime(2025, 3, 12, 23, 59),
    datetime(2025, 3, 13, 23, 59),
)
REFRESH_TIMES = (datetime(2025, 1, 15, 2), datetime(2025, 3, 12, 2))

COUNTRY_OVERVIEW = """
    SELECT country_code,
           count(DISTINCT city_name) AS city_count,
           count(*) AS day_count,
           sum(record_count) AS reading_count,
           avg(avg_temperature) AS avg_temperature
    FROM clean.weather_daily
    WHERE date >= :since
    GROUP BY country_code
"""


def initialize_layers(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Initialize the layers, append the readings, reinitialize, and return the six tables' row and column counts."""
    store = create_store(spark, store_root)
    store.initialize()
    store.readings.append(
        Inputs(spark, data_dir).table("weather_current"), on_conflict="skip"
    )
    store.initialize()
    return reports.get_table_shapes(store)


def daily_weather(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """Build the clean layer from the full history and return one summary per city and UTC day."""
    return _create_store_with_daily(spark, data_dir, store_root, as_of).daily.read()


def weather_ingestion_run(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = INGESTION_TIMES,
    store_root: str | None = None,
) -> DataFrame:
    """Load the fetch logs, run the hourly job at each of ``run_times``, and return the resulting daily rows."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, store_root)
    loads.load_fetch_logs(inputs, store.readings, store.forecasts)
    for as_of in run_times:
        runs.run_weather_ingestion(store, inputs.payloads("current", "forecast"), as_of)
    value_columns = (
        "avg_temperature",
        "min_temperature",
        "max_temperature",
        "record_count",
        "created_at",
    )
    return store.daily.read().select(*CITY_DAY, *value_columns)


def climate_analysis_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AFTER_LANDING,
    location_id: str = runs.DEFAULT_LOCATION,
    store_root: str | None = None,
) -> DataFrame:
    """Load the fetch logs, run the daily job, and return control totals for its output tables."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, store_root)
    run_concurrently(
        spark,
        lambda: loads.load_fetch_logs(inputs, store.records),
        lambda: clean_layer.build_daily(store, inputs.readings(), as_of),
    )
    runs.run_climate_analysis(store, inputs.payloads("climate"), as_of, location_id)
    return reports.compute_climate_run_totals(store)


def rebuild_all_layers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AFTER_LANDING,
    store_root: str | None = None,
) -> DataFrame:
    """Rebuild all three layers from fetch logs and payloads, and return each table's row and distinct place counts."""
    store = create_store(spark, store_root)
    runs.rebuild_all_layers(store, Inputs(spark, data_dir), as_of)
    return reports.get_table_coverage(store)


def expire_daily_weather(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """Apply the two-year retention policy to the daily table and return retained and archived row counts by month."""
    store = _create_store_with_daily(spark, data_dir, store_root, as_of)
    clean_layer.expire_daily(store, as_of)
    return reports.summarize_retention_by_month(store)


def refresh_temperature_trends(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = REFRESH_TIMES,
    store_root: str | None = None,
) -> DataFrame:
    """Upsert trends for the trailing 90 days at each of ``run_times`` and return the trends table."""
    store = _create_store_with_daily(spark, data_dir, store_root)
    for as_of in run_times:
        analytics_layer.refresh_trends(store, as_of)
    return store.trends.read()


def refresh_weather_patterns(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = REFRESH_TIMES,
    store_root: str | None = None,
) -> DataFrame:
    """Overwrite the patterns table with a full refresh at each of ``run_times`` and return the result."""
    store = _create_store_with_daily(spark, data_dir, store_root)
    for as_of in run_times:
        analytics_layer.refresh_patterns(store, as_of)
    return store.patterns.read()


def backfill_monthly_trends(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Backfill and return whole-month trends for the full history, separating same-named cities by country."""
    store = create_store(spark, store_root)
    analytics_layer.backfill_trends(store, aggregate_daily_from_log(spark, data_dir))
    return store.table(TREND_BACKFILL).read()


def layer_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str | None = None,
    parameters: Mapping[str, object] | None = None,
    store_root: str | None = None,
) -> DataFrame:
    """Answer SQL over ``raw.weather_current`` and ``clean.weather_daily``; by default, this year by country."""
    store = create_store(spark, store_root)
    loads.load_fetch_logs(Inputs(spark, data_dir), store.readings)
    clean_layer.build_daily(store, store.readings.read(), AS_OF)
    if statement is None:
        statement = COUNTRY_OVERVIEW
        parameters = parameters or {"since": date(AS_OF.year, 1, 1)}
    return query_layers(store, statement, parameters)


def layer_catalog(
    spark: SparkSession,
    data_dir: str,
    layer: str = "raw",
    store_root: str | None = None,
) -> DataFrame:
    """Load the three fetch logs and profile every column in ``layer``, including row and null counts."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, store_root)
    store.initialize()
    loads.load_fetch_logs(inputs, store.readings, store.forecasts, store.records)
    return reports.describe_layer(store, layer)


def _create_store_with_daily(
    spark: SparkSession, data_dir: str, store_root: str | None, as_of: datetime = AS_OF
) -> Store:
    store = create_store(spark, store_root)
    clean_layer.build_daily(store, Inputs(spark, data_dir).readings(), as_of)
    return store
