"""Estimate a provider's systematic temperature bias and remove it from later forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    hour,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from skyledger.functions.time import DAY, timestamp_lit, seconds_between
from skyledger.models.linear import fit_linear
from skyledger.operators.forecast_skill import (
    MATCH_WINDOW,
    filter_issued_in_advance,
    with_observed_weather,
)
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.schemas import CITY
from skyledger.session import materialize

# Pseudo-count that shrinks local biases towards zero, so that small samples have little effect.
PRIOR_FORECASTS = 8


def correct_forecasts(
    issues: DataFrame, readings: DataFrame, cutoff: datetime, max_error: float = 40
) -> DataFrame:
    """Return the raw, observed and bias-corrected temperature for each issue's forecast slots from ``cutoff`` onwards.

    The error is modelled as a linear function of lead time, plus a per-city bias, plus a bias per city and hour of
    day. Training uses only slots whose matching readings all precede the cutoff. Errors above ``max_error`` degrees
    Celsius are treated as bad data (e.g. a value in Kelvin) and excluded from training.
    """
    time = col("forecast_time")
    slots = with_observed_weather(
        filter_issued_in_advance(issues).filter(col("temperature").isNotNull()),
        readings,
    )
    slots = materialize(
        slots.select(
            "forecast_id",
            "extracted_at",
            time,
            *CITY,
            col("temperature").alias("raw_temperature"),
            "observed_temperature",
            hour(time).alias("hour"),
            (seconds_between(col("extracted_at"), time) / DAY.total_seconds()).alias(
                "lead_days"
            ),
        )
    )
    error = col("raw_temperature") - col("observed_temperature")
    train_df = slots.filter(
        (time <= timestamp_lit(cutoff - MATCH_WINDOW)) & (F.abs(error) <= max_error)
    )
    global_bias = fit_linear(train_df, ["lead_days"], error).value()
    local_biases = _estimate_city_biases(
        train_df.withColumn("residual", error - global_bias)
    )

    local_bias = coalesce(
        try_element_at("hourly_bias", col("hour")), "city_bias", lit(0.0)
    )
    corrected = (col("raw_temperature") - global_bias - local_bias).alias(
        "corrected_temperature"
    )
    holdout_df = broadcast_or_salted_join(
        slots.filter(time >= timestamp_lit(cutoff)),
        local_biases,
        CITY,
        ["forecast_id", "lead_days"],
        "left",
    )
    return holdout_df.select(
        "forecast_id",
        "extracted_at",
        time,
        "raw_temperature",
        "observed_temperature",
        corrected,
    )


def _estimate_city_biases(train_df: DataFrame) -> DataFrame:
    """Estimate each city's ``city_bias`` and its ``hourly_bias`` map, keyed by the hours that have observations."""
    hourly = train_df.groupBy(*CITY, "hour").agg(
        F.sum("residual").alias("residual"), F.count("*").alias("size")
    )
    residual = col("residual")
    count = col("size")
    window = Window.partitionBy(*CITY)
    hourly = hourly.withColumn(
        "city_bias",
        F.sum(residual).over(window) / (F.sum(count).over(window) + PRIOR_FORECASTS),
    )
    hourly_bias = (residual + PRIOR_FORECASTS * col("city_bias")) / (
        count + PRIOR_FORECASTS
    )
    return materialize(
        hourly.groupBy(*CITY).agg(
            F.max("city_bias").alias("city_bias"),
            map_from_entries(collect_list(struct("hour", hourly_bias))).alias(
                "hourly_bias"
            ),
        )
    )
