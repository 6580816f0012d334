"""Shared defaults and helpers for the query modules."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.daily import aggregate_daily_weather
from skyledger.operators.forecast_skill import filter_to_forecast_range
from skyledger.session import new_scratch_path
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store

# Default as-of timestamps: the end of the fetch logs, and the daily run after the last document has landed.
AS_OF = datetime(2025, 3, 12, 12)
AFTER_LANDING = datetime(2025, 3, 14, 2)


def create_store(spark: SparkSession, root: str | None) -> Store:
    """Create an empty store at ``root`` or a new scratch path. Raise ``FileExistsError`` if the path is not empty."""
    store = Store(spark, root or new_scratch_path(spark, "store"))
    if store.root.names():
        raise FileExistsError(f"{store.root.path} is not empty")
    return store


def aggregate_daily_from_log(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Aggregate logged readings by day without materializing, so queries compute only the days and columns they use."""
    return aggregate_daily_weather(Inputs(spark, data_dir).readings(), as_of)


def read_issues_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return all logged forecast issues and the readings within the forecast time range."""
    inputs = Inputs(spark, data_dir)
    return inputs.issues(), filter_to_forecast_range(
        inputs.readings(), inputs.table("weather_forecast")
    )
