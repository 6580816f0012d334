"""Queries that monitor layer health and input data quality."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import monitoring, quality, screening, site_series
from skyledger.operators.monthly import temperature_trends
from skyledger.plans.loads import load_fetch_logs
from skyledger.plans.quality_run import run_data_quality
from skyledger.queries.common import AS_OF, aggregate_daily_from_log, create_store
from skyledger.schemas import DAY_VERDICTS, FAILED_READINGS, READING_KEY
from skyledger.sources.inputs import Inputs


def layer_status(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the row count and status of the raw, clean and analytics layers."""
    daily = aggregate_daily_from_log(spark, data_dir)
    return monitoring.layer_status(
        _read_distinct_reading_keys(spark, data_dir),
        daily,
        temperature_trends(daily, as_of),
    )


def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record timestamp and row count of the current, daily and forecast tables."""
    slots = Inputs(spark, data_dir).slots()
    return monitoring.data_freshness(
        _read_distinct_reading_keys(spark, data_dir),
        aggregate_daily_from_log(spark, data_dir),
        slots,
    )


def ingest_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quantiles of the lag between observation and fetch, per country and month."""
    return monitoring.compute_ingest_lag_quantiles(Inputs(spark, data_dir).readings())


def approx_reporting_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate site and reading counts per country and month, with totals."""
    return monitoring.estimate_reporting_sites(
        Inputs(spark, data_dir).table("weather_current")
    )


def observation_quality_checks(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Return the validation report for all fetched readings; write failing rows to ``ops.failed_readings``."""
    fetch_log = Inputs(spark, data_dir).table("weather_current")
    create_store(spark, store_root).table(FAILED_READINGS).replace(
        quality.get_failed_readings(fetch_log)
    )
    return quality.build_quality_report(fetch_log)


def data_quality_run(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    thresholds: screening.Thresholds = screening.Thresholds(),
    store_root: str | None = None,
) -> DataFrame:
    """Build the clean layer from readings that pass the quality checks, and report rejections per city and month."""
    store = create_store(spark, store_root)
    load_fetch_logs(Inputs(spark, data_dir), store.readings)
    run_data_quality(store, as_of, thresholds)
    return screening.summarize_monthly_quality(
        store.table(DAY_VERDICTS).read(), store.trends.read()
    )


def daily_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of valid readings per city and day."""
    return quality.daily_quality_scores(Inputs(spark, data_dir).readings())


def site_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inconsistent spellings of a site's name or country, which would show up as separate cities."""
    return quality.site_name_variants(Inputs(spark, data_dir).readings())


def payload_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-field completeness of the providers' payloads."""
    return quality.compute_field_completeness(Inputs(spark, data_dir).payloads())


def station_record_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize coverage, quality flags and revisions for each station's time series."""
    return quality.station_record_quality(Inputs(spark, data_dir).table("climate_data"))


def polling_gaps(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Find reporting gaps longer than twelve hours per site, including ongoing outages."""
    return site_series.polling_gaps(
        Inputs(spark, data_dir).table("weather_current"), as_of
    )


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of six or more consecutive readings with the same temperature at a site."""
    return site_series.detect_stuck_sensor_runs(Inputs(spark, data_dir).readings())


def _read_distinct_reading_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reading keys, which suffice for counting and avoid choosing among duplicate fetches."""
    return (
        Inputs(spark, data_dir).table("weather_current").select(*READING_KEY).distinct()
    )
