"""Next-day models for a city's mean temperature and a station's wet-day probability.

Both are trained on dates before a cutoff and predict dates from the cutoff onwards. Features use only earlier days,
so the results are a backtest without look-ahead bias.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    count,
    greatest,
    hour,
    lit,
    log1p,
    max_by,
    min_by,
    minute,
    struct,
    unix_date,
)

from skyledger.functions.measures import is_plausible
from skyledger.functions.time import date_lit
from skyledger.models.linear import fit_linear, fit_logistic
from skyledger.operators.city_series import city_date_window
from skyledger.operators.climate import WET_DAY_MM, pivot_station_days
from skyledger.operators.daily import group_by_city_day
from skyledger.schemas import CITY_DAY
from skyledger.session import materialize

# The local solar hour at which temperature usually peaks.
WARMEST_HOUR = 15
# Pseudo-count that smooths a station's wet-day fraction towards a prior of 0.5.
PRIOR_DAYS = 4


def predict_next_day_temperatures(readings: DataFrame, cutoff: date) -> DataFrame:
    """Return the actual and predicted mean temperature per city and day from ``cutoff`` onwards.

    Only days with data for the previous day are predicted. A linear model predicts the day-over-day change from the
    previous day's difference from the 2, 3, 7 and 30-day rolling means, its first and last readings, and the timing
    of its readings in the diurnal cycle.
    """
    temperature = col("temperature")
    diurnal_factor = _diurnal_factor()
    daily = group_by_city_day(readings.filter(is_plausible("temperature"))).agg(
        avg(temperature).alias("actual_temperature"),
        (min_by(temperature, struct("dt", "id")) - avg(temperature)).alias("opening"),
        (max_by(temperature, struct("dt", "id")) - avg(temperature)).alias("closing"),
        avg(diurnal_factor).alias("warmth"),
        min_by(diurnal_factor, struct("dt", "id")).alias("opening_warmth"),
        max_by(diurnal_factor, struct("dt", "id")).alias("closing_warmth"),
    )
    actual = col("actual_temperature")
    lag_window = city_date_window(-1, -1)
    previous = F.max(actual).over(lag_window)
    intraday_cols = ("opening", "closing", "warmth", "opening_warmth", "closing_warmth")
    features = {
        **{name: F.max(name).over(lag_window) for name in intraday_cols},
        **{
            f"mean_{span}d": avg(actual).over(city_date_window(-span, -1)) - previous
            for span in (2, 3, 7, 30)
        },
    }
    dataset = daily.withColumns({"previous_temperature": previous, **features})
    dataset = materialize(dataset.filter(col("previous_temperature").isNotNull()))

    is_train, previous = col("date") < date_lit(cutoff), col("previous_temperature")
    change = fit_linear(
        dataset.filter(is_train), list(features), actual - previous, intercept=False
    ).value()
    return dataset.filter(~is_train).select(
        *CITY_DAY, previous, actual, (previous + change).alias("predicted_temperature")
    )


def predict_next_day_rain(records: DataFrame, cutoff: date) -> DataFrame:
    """Return the observed wet-day flag and predicted probability per station and day from ``cutoff`` onwards.

    Only days with data for the previous day are predicted. A logistic model uses the previous day's precipitation
    and the station's wet-day fraction over the last 7 days, the last 30 days and its full history.
    """
    window = Window.partitionBy("station_id").orderBy(unix_date("date"))
    lag_window = window.rangeBetween(-1, -1)
    history = window.rowsBetween(Window.unboundedPreceding, -1)
    wet = col("is_wet").cast("double")
    features = {
        "wet_yesterday": F.max(wet).over(lag_window),
        "rain_yesterday": log1p(greatest(F.max("prcp").over(lag_window), lit(0.0))),
        "wet_share_7d": avg(wet).over(window.rangeBetween(-7, -1)),
        "wet_share_30d": avg(wet).over(window.rangeBetween(-30, -1)),
        "wet_share_ever": (F.sum(wet).over(history) + PRIOR_DAYS / 2)
        / (count(wet).over(history) + PRIOR_DAYS),
    }
    daily = (
        pivot_station_days(records, "PRCP")
        .withColumn("is_wet", col("prcp") >= WET_DAY_MM)
        .withColumns(features)
    )
    dataset = materialize(
        daily.filter("wet_yesterday IS NOT NULL").select(
            "station_id", "date", "is_wet", *features
        )
    )

    is_train = col("date") < date_lit(cutoff)
    probability = fit_logistic(
        dataset.filter(is_train), list(features), col("is_wet")
    ).probability()
    return dataset.filter(~is_train).select(
        "station_id", "date", "is_wet", probability.alias("wet_probability")
    )


def _diurnal_factor() -> Column:
    """Return a cosine factor: 1 at the warmest local solar hour, -1 twelve hours later, or 0 if longitude is null."""
    solar_hour = hour("dt") + minute("dt") / 60 + col("longitude") / 15
    return coalesce(cos((solar_hour - WARMEST_HOUR) * (math.tau / 24)), lit(0.0))
