"""Daily rollup of readings to one row per city and UTC date.

Cities are keyed by exact name and country, so sites that share both are aggregated together. Readings with a null
name or country are excluded.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    min_by,
    mode,
    struct,
    to_date,
    when,
)

from skyledger.functions.logic import all_not_null
from skyledger.functions.numbers import nearest_int
from skyledger.functions.time import timestamp_lit
from skyledger.operators.joins import prefilter_by_keys
from skyledger.schemas import CITY, CITY_DAY


def with_city_day(readings: DataFrame) -> DataFrame:
    """Drop readings with a null in the city key and add the UTC ``date``."""
    return readings.filter(all_not_null(*CITY)).withColumn("date", to_date("dt"))


def group_by_city_day(readings: DataFrame) -> GroupedData:
    """Group readings by date and city. Partial aggregation before the shuffle limits skew from high-volume cities."""
    return with_city_day(readings).groupBy(*CITY_DAY)


def earliest_value(value: Column, condition: Column) -> Column:
    """Return an aggregate for ``value`` of the earliest reading matching ``condition``, with ties to the lowest site id."""
    return min_by(value, when(condition, struct("dt", "id")))


def dominant_condition() -> Column:
    """Return an aggregate for the mode of non-null ``weather_main``. Ties go to the value that sorts first."""
    return mode("weather_main", deterministic=True)


def aggregate_daily_weather(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Rows for ``clean.weather_daily``. Every figure skips nulls, and implausible values count.

    Readings carry no precipitation and are not scored here, so those two columns are constants. See
    ``places.city_daily_precipitation`` and ``quality.daily_quality_scores`` for measured values.
    """
    return group_by_city_day(readings).agg(
        earliest_value(col("latitude"), col("latitude").isNotNull()).alias("latitude"),
        earliest_value(col("longitude"), col("longitude").isNotNull()).alias(
            "longitude"
        ),
        avg("temperature").alias("avg_temperature"),
        F.min("temp_min").alias("min_temperature"),
        F.max("temp_max").alias("max_temperature"),
        nearest_int(avg("humidity")).alias("avg_humidity"),
        nearest_int(avg("pressure")).alias("avg_pressure"),
        lit(0.0).alias("total_precipitation"),
        avg("wind_speed").alias("avg_wind_speed"),
        dominant_condition().alias("weather_condition"),
        lit(1.0).alias("data_quality_score"),
        count("*").cast("int").alias("record_count"),
        timestamp_lit(as_of).alias("created_at"),
    )


def aggregate_daily_temperatures(readings: DataFrame) -> DataFrame:
    """Compute ``avg_temperature`` for each city and date with at least one non-null temperature."""
    non_null_readings = readings.filter(col("temperature").isNotNull())
    return group_by_city_day(non_null_readings).agg(
        avg("temperature").alias("avg_temperature")
    )


def is_late() -> Column:
    """Return a predicate for late-arriving readings, extracted on a later date than they were observed."""
    return to_date("extracted_at") > to_date("dt")


def aggregate_selected_city_days(
    readings: DataFrame, city_days: DataFrame, as_of: datetime
) -> DataFrame:
    """Join ``aggregate_daily_weather`` output to the distinct ``city_days``. Aggregating first avoids a skewed join."""
    summaries = aggregate_daily_weather(
        prefilter_by_keys(with_city_day(readings), city_days, CITY_DAY), as_of
    )
    return summaries.join(city_days, list(CITY_DAY))
