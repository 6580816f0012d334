"""Weather dashboard datasets, computed for all cities at once.

Inputs follow the layer table schemas. To match the dashboard, cities are keyed by name alone unless a ``keys``
argument overrides it.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    concat,
    count,
    desc,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    to_date,
    when,
)

from skyledger.functions.logic import all_not_null
from skyledger.functions.numbers import nearest_int, round_half_even
from skyledger.functions.text import format_measure, title_case
from skyledger.functions.time import clock_text
from skyledger.operators.filters import filter_future_slots, filter_trailing_days
from skyledger.operators.joins import broadcast_or_salted_join, prefilter_by_keys
from skyledger.operators.keys import deduplicate_readings, first_per_key
from skyledger.operators.ranking import with_global_row_number
from skyledger.schemas import CITY, READING_KEY
from skyledger.session import materialize

CITY_NAME_KEY = ("city_name",)
HISTORY_RANGES = (7, 14, 30, 60, 90)
LATEST_READING_ORDER = ("-dt", "-extracted_at", "id")
CONDITION_COLUMNS = (
    "temperature",
    "feels_like",
    "humidity",
    "pressure",
    "wind_speed",
    "weather_main",
    "weather_description",
)
TEMPERATURE_METRICS = ("avg_temperature", "min_temperature", "max_temperature")
TREND_METRICS = (
    "year",
    "month",
    *TEMPERATURE_METRICS,
    "temperature_variance",
    "days_above_avg",
    "days_below_avg",
)


def latest_observations(
    readings: DataFrame, keys: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Return the latest reading per city, regardless of age. Nulls are not filled from older readings."""
    return first_per_key(readings, keys, LATEST_READING_ORDER).select(
        "city_name", "country_code", *CONDITION_COLUMNS, "dt"
    )


def prefilter_latest_readings(
    readings: DataFrame, keys: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Return a superset of each city's latest readings, using only keys and timestamps to avoid sorting the history."""
    latest_timestamps = readings.groupBy(*keys).agg(F.max("dt").alias("dt"))
    return prefilter_by_keys(readings, latest_timestamps, [*keys, "dt"])


def get_latest_observations_from_log(
    fetch_log: DataFrame, keys: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Return ``latest_observations`` from a fetch log, selecting keys on a narrow projection before reading full rows."""
    reading_keys = deduplicate_readings(
        fetch_log.select(*keys, *READING_KEY, "extracted_at")
    )
    latest_keys = first_per_key(reading_keys, keys, LATEST_READING_ORDER)
    return latest_observations(
        deduplicate_readings(prefilter_by_keys(fetch_log, latest_keys, READING_KEY)),
        keys,
    )


def last_updated(readings: DataFrame) -> Column:
    """Return the latest reading timestamp as a scalar subquery."""
    return readings.agg(F.max("dt")).scalar()


def build_current_detail(latest_readings: DataFrame) -> DataFrame:
    """Build the detail table from ``latest_observations`` output, with units in the column names."""
    column_mapping = {
        "city_name": "city",
        "temperature": "temp_c",
        "feels_like": "feels_like_c",
        "humidity": "humidity_pct",
        "pressure": "pressure_hpa",
        "wind_speed": "wind_ms",
        "weather_description": "conditions",
    }
    return latest_readings.select(*column_mapping).withColumnsRenamed(column_mapping)


def build_condition_cards(latest_readings: DataFrame) -> DataFrame:
    """Build the detail table with display labels for each city's card. Null values produce null labels."""
    return build_current_detail(latest_readings).withColumns(
        {
            "temperature_label": format_measure(col("temp_c"), "°C"),
            "feels_like_label": format_measure(
                col("feels_like_c"), "°C", prefix="Feels like "
            ),
            "humidity_label": concat(col("humidity_pct").cast("string"), lit("%")),
            "wind_label": format_measure(col("wind_ms"), " m/s"),
            "caption": title_case(col("conditions")),
        }
    )


def daily_history(daily: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Return daily summaries for a lookback period in ``HISTORY_RANGES``, ordered by date descending, then city."""
    if days not in HISTORY_RANGES:
        raise ValueError(f"days must be one of {HISTORY_RANGES}, not {days}")
    metrics = (
        *TEMPERATURE_METRICS,
        "avg_humidity",
        "avg_pressure",
        "avg_wind_speed",
        "weather_condition",
    )
    return (
        filter_trailing_days(daily, as_of, days)
        .select("date", "city_name", *metrics)
        .orderBy(desc("date"), "city_name")
    )


def distinct_cities(df: DataFrame) -> DataFrame:
    """Return the sorted, distinct, non-null city names for a city selector."""
    return df.select("city_name").dropna().distinct().orderBy("city_name")


def city_picker(daily: DataFrame, default_count: int = 3) -> DataFrame:
    """Rank cities for comparison by most recent data, then name, and flag the first ``default_count`` as defaults."""
    cities = daily.groupBy("city_name").agg(F.max("date").alias("latest_date"))
    ranked = with_global_row_number(cities, desc("latest_date"), "city_name")
    return ranked.withColumn("is_default", col("position") <= default_count)


def city_summary(daily: DataFrame, keys: Sequence[str] = CITY_NAME_KEY) -> DataFrame:
    """Compute summary statistics of each city's daily means, rounded to two decimals."""
    metrics = {
        "avg_temp": avg("avg_temperature"),
        "min_temp": F.min("avg_temperature"),
        "max_temp": F.max("avg_temperature"),
        "avg_humidity": avg("avg_humidity"),
        "avg_wind": avg("avg_wind_speed"),
    }
    return daily.groupBy(*keys).agg(
        *[round_half_even(metric, 2).alias(name) for name, metric in metrics.items()]
    )


def condition_distribution(
    daily: DataFrame, keys: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Count days per city and non-null weather condition."""
    days_with_condition = daily.filter(col("weather_condition").isNotNull())
    return days_with_condition.groupBy(*keys, "weather_condition").agg(
        count("*").alias("day_count")
    )


def temperature_band(daily: DataFrame) -> DataFrame:
    """Return the polygon vertices of each city's temperature band: maxima newest first, then minima oldest first."""
    city_window = Window.partitionBy("city_name")
    numbered = daily.withColumns(
        {
            "step": row_number().over(city_window.orderBy(desc("date"), "country_code"))
            - 1,
            "steps": count("*").over(city_window).cast("int"),
        }
    )

    def build_vertex(position: Column, edge: str) -> Column:
        temperature = col(f"{edge}_temperature").alias("temperature")
        return struct(
            position.alias("position"), "date", lit(edge).alias("edge"), temperature
        )

    vertices = array(
        build_vertex(col("step"), "max"),
        build_vertex(2 * col("steps") - 1 - col("step"), "min"),
    )
    return numbered.select("city_name", inline(vertices))


def upcoming_forecast(slots: DataFrame, as_of: datetime, limit: int = 200) -> DataFrame:
    """Return the first ``limit`` future slots across all cities, ordered by city and time."""
    sort_keys = (asc_nulls_last("city_name"), "forecast_time", "forecast_id")
    upcoming_slots = filter_future_slots(slots, as_of).orderBy(*sort_keys).limit(limit)
    probability = col("pop").alias("precipitation_probability")
    return upcoming_slots.select(
        "city_name",
        "forecast_time",
        "temperature",
        "weather_main",
        "weather_description",
        probability,
        "wind_speed",
    )


def forecast_days(slots: DataFrame, as_of: datetime, days: int = 5) -> DataFrame:
    """Return each city's slots for its next ``days`` forecast dates, with time of day and rain probability in percent.

    Dates are ranked separately from slots to bound the window size, since any number of sites may share a name.
    """
    future_slots = filter_future_slots(slots, as_of).filter(
        col("city_name").isNotNull()
    )
    future_slots = future_slots.withColumn("date", to_date("forecast_time"))
    day_number = row_number().over(Window.partitionBy("city_name").orderBy("date"))
    dates = (
        future_slots.select("city_name", "date")
        .distinct()
        .withColumn("day_number", day_number)
    )
    dates = materialize(dates.filter(col("day_number") <= days))
    return broadcast_or_salted_join(
        future_slots, dates, ["city_name", "date"], spread_by=["forecast_id"]
    ).select(
        "forecast_id",
        "city_name",
        "date",
        "day_number",
        clock_text(col("forecast_time")).alias("clock_time"),
        "temperature",
        "weather_description",
        nearest_int(when(col("pop").between(0, 1), col("pop") * 100)).alias(
            "rain_percent"
        ),
    )


def forecast_outlook(slots: DataFrame, as_of: datetime) -> DataFrame:
    """Aggregate future slots per city and date: temperature range, expected rain and snow, and maximum wind speed.

    Minima and maxima cover all sites in a city. Rain and snow are averaged per slot to avoid double counting sites.
    """
    city_slots = (
        filter_future_slots(slots, as_of)
        .filter(all_not_null(*CITY))
        .groupBy(*CITY, "forecast_time")
        .agg(
            F.min("temp_min").alias("temp_min"),
            *[F.max(name).alias(name) for name in ("temp_max", "pop", "wind_speed")],
            *[avg(name).alias(name) for name in ("rain_3h", "snow_3h")],
        )
    )
    return city_slots.groupBy(to_date("forecast_time").alias("date"), *CITY).agg(
        count("*").cast("int").alias("slot_count"),
        F.min("temp_min").alias("min_temperature"),
        F.max("temp_max").alias("max_temperature"),
        F.sum("rain_3h").alias("total_rain"),
        F.sum("snow_3h").alias("total_snow"),
        F.max("pop").alias("max_precipitation_probability"),
        F.max("wind_speed").alias("max_wind_speed"),
    )


def trend_history(trends: DataFrame) -> DataFrame:
    """Return the monthly trends of all cities, latest month first."""
    return trends.select("city_name", *TREND_METRICS).orderBy(
        desc("year"), desc("month"), "city_name"
    )


def get_latest_trend(
    trends: DataFrame, keys: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Return the latest non-null value of each trend metric per city.

    A month with only one day has a null variance, so an earlier month's variance is returned.
    """
    sort_key = struct("year", "month", "country_code")
    latest_values = [
        max_by(name, when(col(name).isNotNull(), sort_key)).alias(name)
        for name in TREND_METRICS
    ]
    return trends.groupBy(*keys).agg(*latest_values)


def variance_ranking(
    trends: DataFrame, keys: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Rank ``get_latest_trend`` rows by descending variance, rounded to nine decimals, breaking ties by ``keys``."""
    ranked = with_global_row_number(
        get_latest_trend(trends, keys),
        F.round("temperature_variance", 9).desc_nulls_last(),
        *keys,
    )
    return ranked.select("position", *keys, *TREND_METRICS)


def pattern_listing(patterns: DataFrame) -> DataFrame:
    """Return weather condition frequencies, ordered by city and calendar month."""
    columns = ("weather_condition", "frequency", "avg_temperature", "avg_precipitation")
    return patterns.select("city_name", "month", *columns).orderBy("city_name", "month")


def pattern_heatmap(
    patterns: DataFrame, keys: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Pivot day counts per city and condition into columns ``month_1`` to ``month_12``.

    Cities that share a key are averaged, and missing months are filled with 0.
    """
    month_columns = [
        coalesce(avg(when(col("month") == month, col("frequency"))), lit(0.0)).alias(
            f"month_{month}"
        )
        for month in range(1, 13)
    ]
    return (
        patterns.filter(col("weather_condition").isNotNull())
        .groupBy(*keys, "weather_condition")
        .agg(*month_columns)
    )
