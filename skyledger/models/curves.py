"""Per-city and per-station time series models, fitted in parallel by grouped aggregation."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    explode,
    greatest,
    lit,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    unix_date,
    var_pop,
)

from skyledger.functions.numbers import TOLERANCE
from skyledger.functions.time import DAY, date_lit
from skyledger.operators.climate import pivot_station_days
from skyledger.schemas import CITY

SMOOTHING_WEIGHTS = [tenths / 10 for tenths in range(1, 10)]
DAYS_PER_YEAR = 365.25


def forecast_exponential_smoothing(temperatures: DataFrame) -> DataFrame:
    """Forecast each city's next daily temperature by exponential smoothing, using the alpha with the lowest MSE.

    Each city's full series is collected into an array, which holds at most one value per calendar day. Ties are
    broken by the smallest alpha.
    """
    city_series = temperatures.groupBy(*CITY).agg(
        count("*").cast("int").alias("day_count"),
        F.max("date").alias("last_date"),
        sort_array(collect_list(struct("date", "avg_temperature")))[
            "avg_temperature"
        ].alias("series"),
    )
    fits = transform(
        lit(SMOOTHING_WEIGHTS), lambda alpha: _smooth_series(col("series"), alpha)
    )
    fitted = city_series.filter(col("day_count") > 1).withColumn("fits", fits)
    best_fit = F.filter(
        "fits", lambda fit: fit["mse"] <= array_min("fits.mse") + TOLERANCE
    )[0]
    return fitted.withColumn("best", best_fit).select(
        *CITY,
        "day_count",
        "last_date",
        "best.alpha",
        sqrt("best.mse").alias("rmse"),
        col("best.level").alias("forecast_temperature"),
    )


def predict_seasonal_maxima(
    records: DataFrame, start_date: date, days: int = 30, min_records: int = 365
) -> DataFrame:
    """Predict each station's daily maximum for ``days`` days from ``start_date``, using a single annual harmonic.

    The harmonic is a least-squares fit to the station's earlier maxima, solved in closed form from the covariances.
    """
    angle = unix_date("date") * (math.tau / DAYS_PER_YEAR)
    sine = sin(angle)
    cosine = cos(angle)
    y = col("tmax")
    var_s = var_pop(sine)
    var_c = var_pop(cosine)
    cov_sc = covar_pop(sine, cosine)
    cov_sy = covar_pop(sine, y)
    cov_cy = covar_pop(cosine, y)
    det = var_s * var_c - cov_sc * cov_sc
    b = try_divide(cov_sy * var_c - cov_cy * cov_sc, det)
    c = try_divide(cov_cy * var_s - cov_sy * cov_sc, det)
    station_fits = (
        pivot_station_days(records, "TMAX")
        .filter(col("date") < date_lit(start_date))
        .groupBy("station_id")
        .agg(
            (avg(y) - b * avg(sine) - c * avg(cosine)).alias("a"),
            b.alias("b"),
            c.alias("c"),
            count("*").cast("int").alias("record_count"),
            sqrt(greatest(var_pop(y) - b * cov_sy - c * cov_cy, lit(0.0))).alias(
                "rmse"
            ),
        )
        .filter(col("record_count") >= min_records)
    )
    dates = sequence(date_lit(start_date), date_lit(start_date + (days - 1) * DAY))
    predicted = col("a") + col("b") * sine + col("c") * cosine
    return station_fits.withColumn("date", explode(dates)).select(
        "station_id", "date", predicted.alias("predicted_tmax"), "record_count", "rmse"
    )


def _smooth_series(series: Column, alpha: Column) -> Column:
    """Smooth a series with ``alpha`` and return its final ``level`` and one-step-ahead ``mse``."""

    def merge(acc: Column, value: Column) -> Column:
        error = value - acc["level"]
        return struct(
            (acc["level"] + alpha * error).alias("level"),
            (acc["sse"] + error * error).alias("sse"),
        )

    def finish(acc: Column) -> Column:
        mse = acc["sse"] / (size(series) - 1)
        return struct(
            alpha.alias("alpha"), acc["level"].alias("level"), mse.alias("mse")
        )

    return aggregate(
        series, struct(series[0].alias("level"), lit(0.0).alias("sse")), merge, finish
    )
