"""Queries that fit a model to the input tables and return its predictions, clusters or scores."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.measures import is_plausible
from skyledger.functions.time import days_before
from skyledger.models import anomalies, bias_correction, curves, next_day, zones
from skyledger.operators.daily import aggregate_daily_temperatures
from skyledger.queries.common import AS_OF, read_issues_and_readings
from skyledger.sources.inputs import Inputs


def smoothed_temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next daily temperature by exponential smoothing, tuning the smoothing factor per city."""
    valid_readings = (
        Inputs(spark, data_dir).readings().filter(is_plausible("temperature"))
    )
    return curves.forecast_exponential_smoothing(
        aggregate_daily_temperatures(valid_readings)
    )


def seasonal_temperature_model(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Predict each station's daily maximum for the next 30 days from its annual temperature curve."""
    return curves.predict_seasonal_maxima(
        Inputs(spark, data_dir).table("climate_data"), days_before(as_of, 0)
    )


def next_day_temperature_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 2, 20)
) -> DataFrame:
    """Predict each city's next-day mean temperature with a model trained on data before ``cutoff``."""
    return next_day.predict_next_day_temperatures(
        Inputs(spark, data_dir).readings(), cutoff
    )


def next_day_rain_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 7, 1)
) -> DataFrame:
    """Predict each station's next-day rain probability with a model trained on data before ``cutoff``."""
    return next_day.predict_next_day_rain(
        Inputs(spark, data_dir).table("climate_data"), cutoff
    )


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 10)
) -> DataFrame:
    """Bias-correct forecasts from ``cutoff`` onward using the provider's forecast errors before that time."""
    return bias_correction.correct_forecasts(
        *read_issues_and_readings(spark, data_dir), cutoff
    )


def climate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into up to six climate zones with similar temperature profiles."""
    return zones.assign_climate_zones(
        zones.compute_station_climates(Inputs(spark, data_dir).table("climate_data"))
    )


def learned_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each reading given its site, season, time of day and surroundings."""
    return anomalies.score_readings(Inputs(spark, data_dir).readings())
