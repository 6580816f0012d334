"""Time and city filters, written as simple comparisons to allow predicate pushdown."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.time import DAY, date_lit, days_before, timestamp_lit


def filter_observations_by_date(readings: DataFrame, day: date) -> DataFrame:
    """Return the readings observed on the given UTC date."""
    return readings.filter(
        (col("dt") >= timestamp_lit(day)) & (col("dt") < timestamp_lit(day + DAY))
    )


def filter_trailing_days(daily: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Return the rows dated on or after ``as_of`` minus ``days`` days. There is no upper bound."""
    return daily.filter(col("date") >= date_lit(days_before(as_of, days)))


def filter_future_slots(slots: DataFrame, as_of: datetime) -> DataFrame:
    """Return the forecast slots at or after ``as_of``."""
    return slots.filter(col("forecast_time") >= timestamp_lit(as_of))


def filter_cities(df: DataFrame, cities: DataFrame | Collection[str]) -> DataFrame:
    """Filter to ``cities``, a small collection of names or a DataFrame with ``city_name``. If empty, no rows match."""
    if isinstance(cities, DataFrame):
        # Avoid a semi-join: Catalyst would push it below the rollup and shuffle a skewed city's readings to one task.
        return df.join(cities.select("city_name").distinct(), "city_name").select(
            df.columns
        )
    return df.filter(col("city_name").isin(list(cities)))


def filter_city_date(
    df: DataFrame, city: str | None = None, day: date | None = None
) -> DataFrame:
    """Filter by city, date or both. An argument of ``None`` skips that filter."""
    if city is not None:
        df = df.filter(col("city_name") == city)
    return df if day is None else df.filter(col("date") == date_lit(day))
