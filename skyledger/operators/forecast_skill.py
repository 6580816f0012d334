"""Forecast verification metrics and revision statistics."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    bool_or,
    col,
    count,
    count_if,
    date_part,
    explode,
    floor,
    greatest,
    lag,
    least,
    lit,
    sqrt,
    struct,
    to_date,
    try_divide,
)

from skyledger.functions.logic import all_not_null
from skyledger.functions.measures import null_if_out_of_range
from skyledger.functions.time import floor_time
from skyledger.operators.joins import broadcast_or_salted_join, salted_join
from skyledger.schemas import CITY
from skyledger.session import materialize

# A reading matches a slot if it was observed in [forecast_time - MATCH_WINDOW, forecast_time + MATCH_WINDOW).
MATCH_WINDOW = timedelta(minutes=30)
WET_CONDITIONS = ("Drizzle", "Rain", "Snow", "Thunderstorm")
CITY_SLOT_KEY = [*CITY, "forecast_time"]


def filter_issued_in_advance(forecasts: DataFrame) -> DataFrame:
    """Return the forecasts issued at or before their ``forecast_time``."""
    return forecasts.filter(col("extracted_at") <= col("forecast_time"))


def lead_day() -> Column:
    """Return the lead time from ``extracted_at`` to ``forecast_time`` in whole 24-hour periods."""
    return date_part(lit("day"), col("forecast_time") - col("extracted_at")).alias(
        "lead_day"
    )


def time_bucket(timestamp: Column) -> Column:
    """Return the time bucket used as a join key for slots and readings. A match window spans at most two buckets."""
    return floor_time(timestamp + lit(MATCH_WINDOW), 2 * MATCH_WINDOW)


def explode_time_buckets(slots: DataFrame) -> DataFrame:
    """Explode each slot into one row per ``period`` its match window overlaps: one if on the hour, otherwise two."""
    slot_time = col("forecast_time")
    tolerance = lit(MATCH_WINDOW)
    first_bucket = time_bucket(slot_time - tolerance)
    last_bucket = time_bucket(slot_time + tolerance - lit(timedelta.resolution))
    return slots.withColumn(
        "period", explode(array_distinct(array(first_bucket, last_bucket)))
    )


def aggregate_observed_weather(slots: DataFrame, readings: DataFrame) -> DataFrame:
    """Aggregate the readings matching each distinct city and forecast time in ``slots``, omitting unmatched slots.

    ``reading_count`` and ``observed_temperature`` use only in-range temperatures. ``was_wet`` is null if no reading
    has a condition. Both sides are reduced to one row per city and timestamp before the join to avoid fan-out across
    forecast revisions, sites and readings. The join is salted to handle skewed time buckets.
    """
    slot_buckets = explode_time_buckets(
        slots.filter(all_not_null(*CITY)).select(CITY_SLOT_KEY).distinct()
    )
    temperature = null_if_out_of_range("temperature")
    observations = readings.groupBy(*CITY, "dt").agg(
        count(temperature).alias("reading_count"),
        F.sum(temperature).alias("degrees"),
        bool_or(col("weather_main").isin(*WET_CONDITIONS)).alias("was_wet"),
    )
    offset = col("dt") - col("forecast_time")
    observations = materialize(
        observations.withColumn("period", time_bucket(col("dt")))
    )
    return (
        salted_join(observations, slot_buckets, [*CITY, "period"], spread_by=["dt"])
        .filter((offset >= lit(-MATCH_WINDOW)) & (offset < lit(MATCH_WINDOW)))
        .groupBy(*CITY_SLOT_KEY)
        .agg(
            F.sum("reading_count").alias("reading_count"),
            try_divide(F.sum("degrees"), F.sum("reading_count")).alias(
                "observed_temperature"
            ),
            bool_or("was_wet").alias("was_wet"),
        )
    )


def filter_to_forecast_range(readings: DataFrame, slots: DataFrame) -> DataFrame:
    """Filter readings to the time range of ``slots``, padded by ``MATCH_WINDOW``.

    This prunes most of the history, since forecasts span days while readings span years.
    """
    min_time, max_time = (
        slots.agg(agg_fn("forecast_time")).scalar() for agg_fn in (F.min, F.max)
    )
    return readings.filter(
        col("dt").between(min_time - lit(MATCH_WINDOW), max_time + lit(MATCH_WINDOW))
    )


def with_observed_weather(slots: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join ``slots`` to ``aggregate_observed_weather`` output. The added columns are null for unmatched slots."""
    observed = materialize(aggregate_observed_weather(slots, readings))
    return broadcast_or_salted_join(
        slots,
        observed,
        CITY_SLOT_KEY,
        spread_by=["forecast_id", "extracted_at"],
        how="left",
    )


def compute_temperature_errors(slots: DataFrame, readings: DataFrame) -> DataFrame:
    """Return slots with both a forecast and an observed temperature, adding ``error`` (forecast minus observed)."""
    joined = with_observed_weather(
        slots.filter(col("temperature").isNotNull()), readings
    )
    error = col("temperature") - col("observed_temperature")
    matched = (
        joined.filter(col("reading_count") > 0)
        .withColumn("error", error)
        .drop("was_wet")
    )
    return matched.withColumnRenamed("temperature", "forecast_temperature")


def compute_accuracy_by_lead_time(
    forecasts: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute temperature bias, mean absolute error and root mean squared error per city and lead day."""
    error = col("error")
    return (
        compute_temperature_errors(filter_issued_in_advance(forecasts), readings)
        .groupBy(*CITY, lead_day())
        .agg(
            count("*").alias("forecast_count"),
            avg(error).alias("bias"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def compute_rain_calibration(forecasts: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the observed precipitation frequency and Brier score per lead day and 10% forecast probability bin."""
    probability = col("pop")
    outcome = col("was_wet").cast("int")
    return (
        with_observed_weather(
            filter_issued_in_advance(forecasts).filter(probability.between(0, 1)),
            readings,
        )
        .filter(col("was_wet").isNotNull())
        .groupBy(
            lead_day(),
            least(floor(probability * 10), lit(9)).cast("int").alias("pop_bin"),
        )
        .agg(
            count("*").alias("forecast_count"),
            avg(probability).alias("mean_pop"),
            avg(outcome).alias("wet_share"),
            avg((probability - outcome) * (probability - outcome)).alias("brier_score"),
        )
    )


def summarize_forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Return the first and last temperature, largest temperature change and condition change count per reissued slot.

    Revisions are aggregated in two stages, within each issue date and then across dates, so that a slot with many
    revisions is not sorted by a single task.
    """
    revision = struct("extracted_at", "temperature", "weather_main")
    segments = forecasts.filter(col("temperature").isNotNull()).select(
        "forecast_id",
        to_date("extracted_at").alias("issue_day"),
        revision.alias("first"),
        revision.alias("last"),
        lit(1).alias("issue_count"),
        lit(0.0).alias("largest_step"),
        lit(0).alias("condition_changes"),
    )
    slot_summaries = _merge_issue_segments(
        _merge_issue_segments(segments, "forecast_id", "issue_day"), "forecast_id"
    )
    return slot_summaries.filter(col("issue_count") > 1).select(
        "forecast_id",
        "issue_count",
        col("first.temperature").alias("first_temperature"),
        col("last.temperature").alias("last_temperature"),
        "largest_step",
        "condition_changes",
    )


def _merge_issue_segments(segments: DataFrame, *keys: str) -> DataFrame:
    """Merge consecutive revision segments into one per key, including changes across segment boundaries."""
    first = col("first")
    previous = col("previous")
    temperature_change = F.abs(first["temperature"] - previous["temperature"])
    condition_changed = first["weather_main"] != previous["weather_main"]
    return (
        segments.withColumn(
            "previous",
            lag("last").over(Window.partitionBy(*keys).orderBy("first.extracted_at")),
        )
        .groupBy(*keys)
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("issue_count").alias("issue_count"),
            F.max(greatest("largest_step", temperature_change)).alias("largest_step"),
            (F.sum("condition_changes") + count_if(condition_changed)).alias(
                "condition_changes"
            ),
        )
    )
