"""Time-series and spatial queries over readings and forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.measures import is_plausible
from skyledger.operators import (
    air_quality,
    city_series,
    forecast_skill,
    maps,
    places,
    similarity,
    site_series,
    storms,
)
from skyledger.operators.daily import aggregate_daily_temperatures
from skyledger.queries.common import AS_OF, read_issues_and_readings
from skyledger.sources.inputs import Inputs


def hourly_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each site's irregular readings to an hourly series, interpolating short gaps."""
    return site_series.interpolate_hourly_temperatures(
        Inputs(spark, data_dir).readings()
    )


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily temperature with its trailing 7-day and 30-day moving averages."""
    return city_series.compute_moving_averages(
        aggregate_daily_temperatures(Inputs(spark, data_dir).readings())
    )


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose temperature is an outlier relative to the city's preceding 30 days."""
    return city_series.temperature_anomalies(
        aggregate_daily_temperatures(Inputs(spark, data_dir).readings())
    )


def degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly heating, cooling and growing degree days per city, for energy demand and crop planning."""
    plausible_readings = (
        Inputs(spark, data_dir).readings().filter(is_plausible("temperature"))
    )
    return city_series.degree_days(aggregate_daily_temperatures(plausible_readings))


def temperature_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature percentiles per city and calendar month."""
    return city_series.compute_temperature_percentiles(
        Inputs(spark, data_dir).readings()
    )


def weather_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between temperature, humidity, pressure and wind speed per city."""
    return city_series.weather_correlations(Inputs(spark, data_dir).readings())


def wind_rose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate wind frequency and speed by city and direction."""
    return city_series.wind_rose(Inputs(spark, data_dir).readings())


def diurnal_temperature_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's average diurnal temperature cycle by local hour."""
    return city_series.compute_diurnal_cycle(Inputs(spark, data_dir).readings())


def similar_cities(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """For each city, find the five cities with the most similar temperatures over the last week."""
    return similarity.find_similar_cities(
        aggregate_daily_temperatures(Inputs(spark, data_dir).readings()), as_of
    )


def forecast_accuracy_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute temperature forecast error metrics by city and lead time in days."""
    return forecast_skill.compute_accuracy_by_lead_time(
        *read_issues_and_readings(spark, data_dir)
    )


def rain_probability_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare forecast precipitation probabilities with observed frequencies."""
    return forecast_skill.compute_rain_calibration(
        *read_issues_and_readings(spark, data_dir)
    )


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the changes between successive forecasts for each time slot."""
    return forecast_skill.summarize_forecast_revisions(Inputs(spark, data_dir).issues())


def air_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily air quality per site, joined with the daily average wind speed."""
    inputs = Inputs(spark, data_dir)
    return air_quality.air_quality_daily(
        inputs.table("air_payloads"), inputs.readings()
    )


def weather_map_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily weather into grid cells of 1, 5 and 15 degrees."""
    return maps.weather_map_cells(Inputs(spark, data_dir).readings())


def interpolated_temperature_grid(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Interpolate current temperatures onto a half-degree grid for the map overlay."""
    return maps.interpolated_temperature_grid(Inputs(spark, data_dir).readings(), as_of)


def city_daily_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily precipitation from the nearest station that reported that day."""
    inputs = Inputs(spark, data_dir)
    records = inputs.table("climate_data")
    inventory = inputs.table("station_inventory")
    return places.city_daily_precipitation(inputs.readings(), records, inventory)


def storm_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster severe weather readings into storm systems by spatial and temporal adjacency."""
    return storms.detect_storm_systems(Inputs(spark, data_dir).readings())
