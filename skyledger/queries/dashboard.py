"""Queries for the weather dashboard datasets."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.time import days_before
from skyledger.operators import dashboard, filters
from skyledger.operators.cities import requested_names
from skyledger.operators.monthly import (
    TREND_DAYS,
    temperature_trends,
    weather_patterns,
    with_baseline,
)
from skyledger.plans import loads, reports, runs
from skyledger.plans.serving import Dashboard
from skyledger.queries.common import AS_OF, aggregate_daily_from_log, create_store
from skyledger.schemas import CITY_DAY
from skyledger.sources.inputs import Inputs

LAST_CLOSED_DAY = days_before(AS_OF, 1)


def latest_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each city, with the overall last-updated timestamp."""
    log_df = Inputs(spark, data_dir).table("weather_current")
    return dashboard.get_latest_observations_from_log(log_df).withColumn(
        "last_updated", dashboard.last_updated(log_df)
    )


def current_condition_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail columns and display labels for each city's current conditions."""
    return dashboard.build_condition_cards(
        dashboard.get_latest_observations_from_log(
            Inputs(spark, data_dir).table("weather_current")
        )
    )


def observations_on_day(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all readings for the current, incomplete day, which are the input to the hourly rollup."""
    return filters.filter_observations_by_date(
        Inputs(spark, data_dir).readings(), days_before(as_of, 0)
    )


def daily_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Return the daily summaries for the last 7, 14, 30, 60 or 90 days, newest first."""
    return dashboard.daily_history(
        aggregate_daily_from_log(spark, data_dir), as_of, days
    )


def slice_city_date(
    spark: SparkSession,
    data_dir: str,
    city: str | None = None,
    day: date | None = LAST_CLOSED_DAY,
) -> DataFrame:
    """Return the full daily summaries filtered by date, city or both. Defaults to yesterday for all cities."""
    return filters.filter_city_date(
        aggregate_daily_from_log(spark, data_dir), city, day
    )


def city_picker(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """List the cities available for comparison, ranked by most recent data, with the top three preselected."""
    return dashboard.city_picker(_recent_days(spark, data_dir, as_of, days))


def city_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Compute recent temperature, humidity and wind statistics for the cities that users track."""
    return dashboard.city_summary(_get_tracked_city_days(spark, data_dir, as_of, days))


def condition_distribution(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Count recent days by tracked city and weather condition."""
    return dashboard.condition_distribution(
        _get_tracked_city_days(spark, data_dir, as_of, days)
    )


def temperature_band(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, days: int = 30
) -> DataFrame:
    """Return the polygon vertices of each city's recent daily min-max temperature band."""
    return dashboard.temperature_band(_recent_days(spark, data_dir, as_of, days))


def upcoming_forecast(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, limit: int = 200
) -> DataFrame:
    """Return the first ``limit`` future forecast slots, ordered by city and time."""
    return dashboard.upcoming_forecast(Inputs(spark, data_dir).slots(), as_of, limit)


def forecast_days(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the detailed forecast for each city's next five forecast dates."""
    return dashboard.forecast_days(Inputs(spark, data_dir).slots(), as_of)


def forecast_outlook(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate upcoming forecasts by city and day, including expected rain and snow totals."""
    return dashboard.forecast_outlook(Inputs(spark, data_dir).slots(), as_of)


def distinct_cities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """List the distinct cities with an upcoming forecast, ordered by name."""
    return dashboard.distinct_cities(
        filters.filter_future_slots(Inputs(spark, data_dir).slots(), as_of)
    )


def city_baseline(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily temperatures in the trend window, with the 90-day mean each is compared against."""
    recent_df = _recent_days(spark, data_dir, as_of, TREND_DAYS)
    return with_baseline(recent_df).select(*CITY_DAY, "avg_temperature", "baseline")


def trend_history(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the monthly temperature trends for all cities, newest month first."""
    return dashboard.trend_history(
        temperature_trends(aggregate_daily_from_log(spark, data_dir), as_of)
    )


def variance_ranking(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each city's latest trend metrics, ranked by temperature variance."""
    return dashboard.variance_ranking(
        temperature_trends(aggregate_daily_from_log(spark, data_dir), as_of)
    )


def pattern_listing(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the weather condition frequencies for all cities, ordered by city and calendar month."""
    return dashboard.pattern_listing(
        weather_patterns(aggregate_daily_from_log(spark, data_dir), as_of)
    )


def pattern_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Pivot day counts into one row per city and condition, with one column per calendar month."""
    return dashboard.pattern_heatmap(
        weather_patterns(aggregate_daily_from_log(spark, data_dir), as_of)
    )


def dashboard_from_store(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    days: int = 30,
    store_root: str | None = None,
) -> DataFrame:
    """Build a store from the logs, serve the dashboard from it, and aggregate its main datasets by city."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, store_root)
    loads.load_fetch_logs(inputs, store.readings, store.forecasts)
    runs.build_derived_tables(store, as_of)
    return reports.compute_dashboard_totals(Dashboard(store, as_of, days))


def _recent_days(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> DataFrame:
    return filters.filter_trailing_days(
        aggregate_daily_from_log(spark, data_dir), as_of, days
    )


def _get_tracked_city_days(
    spark: SparkSession, data_dir: str, as_of: datetime, days: int
) -> DataFrame:
    tracked_cities_df = requested_names(Inputs(spark, data_dir).table("city_requests"))
    return filters.filter_cities(
        _recent_days(spark, data_dir, as_of, days), tracked_cities_df
    )
