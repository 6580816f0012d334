"""Queries for climate statistics and change indicators from the station records."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import climate, station_network
from skyledger.queries.common import AS_OF, create_store
from skyledger.schemas import COMPLETED_SERIES
from skyledger.sources.inputs import Inputs


def station_daily_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the station records to one row per station and day for climate analysis."""
    return climate.station_daily_wide(_read_station_log(spark, data_dir))


def monthly_precipitation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total precipitation, wet-day count, the wettest day and snowfall per station and month."""
    return climate.monthly_precipitation(_read_station_log(spark, data_dir))


def climate_normal_departures(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return monthly departures from each station's climate normal, based on the years before the ``as_of`` year."""
    return climate.compute_normal_departures(
        _read_station_log(spark, data_dir), last_normal_year=as_of.year - 1
    )


def warming_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's seasonally adjusted temperature trend per decade."""
    return climate.warming_trends(_read_station_log(spark, data_dir))


def annual_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frost days, summer days, tropical nights, heavy rain and drought length per station and year."""
    return climate.compute_annual_indices(_read_station_log(spark, data_dir))


def heat_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods of at least three consecutive days that are unusually hot for their station."""
    return climate.detect_heat_waves(_read_station_log(spark, data_dir))


def rainfall_return_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10-year and 50-year return levels of daily rainfall for each station."""
    return climate.rainfall_return_levels(_read_station_log(spark, data_dir))


def broken_temperature_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily record highs and lows per station and year, alongside the count expected in a stable climate."""
    return climate.count_record_breaking_days(_read_station_log(spark, data_dir))


def fill_station_gaps(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Impute missing temperatures from neighbouring stations, write the full series and return the imputed rows."""
    table = create_store(spark, store_root).table(COMPLETED_SERIES)
    table.replace(
        station_network.impute_station_series(*_read_log_and_inventory(spark, data_dir))
    )
    estimates = table.read().filter("is_estimated")
    return estimates.selectExpr(
        "station_id", "datatype", "date", "neighbour_count", "value AS estimated_value"
    )


def global_temperature_anomalies(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return area-weighted monthly temperature anomalies, per hemisphere and globally."""
    return station_network.compute_global_anomalies(
        *_read_log_and_inventory(spark, data_dir), last_normal_year=as_of.year - 1
    )


def soil_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's monthly evaporation demand, runoff and irrigation requirement."""
    return station_network.soil_water_balance(*_read_log_and_inventory(spark, data_dir))


def _read_log_and_inventory(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return _read_station_log(spark, data_dir), Inputs(spark, data_dir).table(
        "station_inventory"
    )


def _read_station_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("climate_data")
