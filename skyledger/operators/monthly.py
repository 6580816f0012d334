"""Monthly analytics over the daily table: temperature trends and weather patterns."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, month, var_samp

from skyledger.functions.numbers import TOLERANCE
from skyledger.functions.time import (
    date_lit,
    days_before,
    timestamp_lit,
    year_and_month,
)
from skyledger.operators.filters import filter_trailing_days
from skyledger.schemas import CITY, TRENDS

TREND_DAYS = 90
PATTERN_DAYS = 365


def with_baseline(daily: DataFrame, keys: Sequence[str] = ("city_name",)) -> DataFrame:
    """Add ``baseline``, the mean ``avg_temperature`` over all input rows with the same ``keys``.

    The window is safe from skew: a city has one row per day and country, regardless of its reading volume.
    """
    return daily.withColumn(
        "baseline", avg("avg_temperature").over(Window.partitionBy(*keys))
    )


def monthly_trends(daily: DataFrame, baseline_keys: Sequence[str] = CITY) -> DataFrame:
    """Compute temperature statistics per city and month, including counts of days above and below the baseline."""
    anomaly = col("avg_temperature") - col("baseline")
    return (
        with_baseline(daily, baseline_keys)
        .groupBy(*CITY, *year_and_month())
        .agg(
            count("*").cast("int").alias("day_count"),
            F.max("baseline").alias("baseline"),
            avg("avg_temperature").alias("avg_temperature"),
            F.min("min_temperature").alias("min_temperature"),
            F.max("max_temperature").alias("max_temperature"),
            var_samp("avg_temperature").alias("temperature_variance"),
            count_if(anomaly > TOLERANCE).cast("int").alias("days_above_avg"),
            count_if(anomaly < -TOLERANCE).cast("int").alias("days_below_avg"),
        )
    )


def get_trend_start_date(as_of: datetime, whole_months: bool = False) -> date:
    """Return the start date of a trend refresh: 90 days back, or the first of that month if ``whole_months``."""
    start = days_before(as_of, TREND_DAYS)
    return start.replace(day=1) if whole_months else start


def temperature_trends(
    daily: DataFrame,
    as_of: datetime,
    whole_months: bool = False,
    baseline_keys: Sequence[str] = ("city_name",),
) -> DataFrame:
    """Build the rows for ``analytics.temperature_trends`` from the last 90 days.

    By default the oldest month is partial, and same-named cities in different countries share a baseline. Use
    ``whole_months`` to include the full month and ``baseline_keys=CITY`` to separate the baselines.
    """
    recent = daily.filter(
        col("date") >= date_lit(get_trend_start_date(as_of, whole_months))
    )
    return (
        monthly_trends(recent, baseline_keys)
        .withColumn("created_at", timestamp_lit(as_of))
        .select(TRENDS.column_names)
    )


def weather_patterns(daily: DataFrame, as_of: datetime) -> DataFrame:
    """Count days per city, calendar month and condition over the last 365 days for ``analytics.weather_patterns``.

    The same month in different years is aggregated together, and days with a null condition form their own group.
    """
    return (
        filter_trailing_days(daily, as_of, PATTERN_DAYS)
        .groupBy(*CITY, month("date").alias("month"), "weather_condition")
        .agg(
            count("*").cast("int").alias("frequency"),
            avg("avg_temperature").alias("avg_temperature"),
            avg("total_precipitation").alias("avg_precipitation"),
            timestamp_lit(as_of).alias("created_at"),
        )
    )
