"""Queries for batch lookups by city name, coordinates or station, and for browsing the station catalog."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators import cities, places, stations
from skyledger.operators.stations import DAILY_DATASET
from skyledger.plans.runs import DEFAULT_LOCATION
from skyledger.queries.common import AS_OF, create_store
from skyledger.schemas import CITIES_WITHOUT_FORECAST, CITIES_WITHOUT_READING
from skyledger.sources.inputs import Inputs


def tracked_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one provider request for each city in the users' lists."""
    return cities.build_city_requests(Inputs(spark, data_dir).table("city_requests"))


def current_for_cities(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Return the latest reading per requested city; write unmatched names to ``ops.cities_without_reading``."""
    inputs = Inputs(spark, data_dir)
    result = cities.lookup_current_weather(
        inputs.table("city_requests"), inputs.readings()
    )
    create_store(spark, store_root).table(CITIES_WITHOUT_READING).replace(
        result.unmatched
    )
    return result.matched


def forecast_for_cities(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Return the latest forecast issue per requested city; write unmatched names to ``ops.cities_without_forecast``."""
    inputs = Inputs(spark, data_dir)
    result = cities.lookup_latest_forecasts(
        inputs.table("city_requests"), inputs.table("weather_forecast")
    )
    create_store(spark, store_root).table(CITIES_WITHOUT_FORECAST).replace(
        result.unmatched
    )
    return result.matched


def geocode_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coordinates of the gazetteer entries matching each requested city name."""
    inputs = Inputs(spark, data_dir)
    return cities.geocode_cities(
        inputs.table("city_requests"), inputs.table("gazetteer")
    )


def weather_at_coordinates(
    spark: SparkSession, data_dir: str, max_km: float = places.MAX_KM
) -> DataFrame:
    """Return current conditions from the site nearest to each requested point."""
    inputs = Inputs(spark, data_dir)
    return places.get_weather_at_coordinates(
        inputs.table("point_requests"), inputs.readings(), max_km
    )


def weather_at_point_and_time(
    spark: SparkSession, data_dir: str, max_km: float = places.MAX_KM
) -> DataFrame:
    """Return the weather at each point as of its requested time, e.g. for an insurance claim or a delivery stop."""
    inputs = Inputs(spark, data_dir)
    return places.get_weather_at_point_and_time(
        inputs.table("point_requests"), inputs.readings(), max_km
    )


def air_pollution_at_coordinates(
    spark: SparkSession, data_dir: str, max_km: float = places.MAX_KM
) -> DataFrame:
    """Return the latest air-quality payload from the site nearest to each requested point."""
    inputs = Inputs(spark, data_dir)
    return places.air_pollution_at_coordinates(
        inputs.table("point_requests"), inputs.table("air_payloads"), max_km
    )


def select_climate_data(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all station records that match each request."""
    return stations.select_climate_data(*_read_climate_tables(spark, data_dir), as_of)


def daily_summaries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the daily summaries for each requested location, one batch per datatype."""
    return stations.select_daily_summaries(
        *_read_climate_tables(spark, data_dir), as_of
    )


def list_datasets(spark: SparkSession, data_dir: str, limit: int = 1000) -> DataFrame:
    """List the datasets in the station catalog."""
    return stations.list_datasets(_read_inventory(spark, data_dir), limit)


def list_data_categories(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str = DAILY_DATASET,
    limit: int = 1000,
) -> DataFrame:
    """List a dataset's data categories and their datatypes."""
    return stations.list_data_categories(
        _read_inventory(spark, data_dir), dataset_id, limit
    )


def list_stations(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str = DAILY_DATASET,
    location_id: str | None = DEFAULT_LOCATION,
    limit: int = 100,
) -> DataFrame:
    """List a dataset's stations in one location, or in all locations if ``location_id`` is ``None``."""
    return stations.list_stations(
        _read_inventory(spark, data_dir), dataset_id, location_id, limit
    )


def list_locations(
    spark: SparkSession,
    data_dir: str,
    dataset_id: str = DAILY_DATASET,
    limit: int = 1000,
) -> DataFrame:
    """List the locations in which a dataset has stations."""
    return stations.list_locations(_read_inventory(spark, data_dir), dataset_id, limit)


def _read_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).table("station_inventory")


def _read_climate_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        Inputs(spark, data_dir).table(name)
        for name in ("climate_requests", "climate_data", "station_inventory")
    ]
