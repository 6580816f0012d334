"""Building, repairing and expiring ``clean.weather_daily``."""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.time import DAY, date_lit, days_before
from skyledger.operators.daily import (
    group_by_city_day,
    aggregate_selected_city_days,
    aggregate_daily_weather,
)
from skyledger.schemas import CITY_DAY, EXPIRED_DAILY
from skyledger.session import materialize
from skyledger.sources.days import Days
from skyledger.sources.store import Store

RETENTION_YEARS = 2


def build_daily(store: Store, readings: DataFrame, as_of: datetime) -> None:
    """Overwrite the entire daily table with the daily aggregates of ``readings``."""
    store.daily.replace(aggregate_daily_weather(readings, as_of))


def roll_up_today(store: Store, as_of: datetime) -> None:
    """Aggregate the stored readings for the ``as_of`` date and upsert the result. Other dates are not read."""
    today = Days.of([days_before(as_of, 0)])
    store.daily.put(aggregate_daily_weather(store.readings.read(today), as_of), today)


def recompute_late_days(
    store: Store, as_of: datetime, days: Days | None = None
) -> DataFrame:
    """Recompute only the city-days that received readings after their last rollup.

    Stale days are detected by comparing reading counts, which catches both late fetches and late loads. ``days``
    limits the dates checked. Returns each recomputed day's count and mean temperature before and after.
    """
    readings = store.readings.read(days)
    existing = store.daily.read(days).select(
        *CITY_DAY,
        col("record_count").alias("count_before"),
        col("avg_temperature").alias("avg_before"),
    )
    counts = (
        group_by_city_day(readings)
        .count()
        .join(existing, list(CITY_DAY), "left")
        .fillna({"count_before": 0})
    )
    stale_days = materialize(counts.filter("count > count_before"))
    recomputed = materialize(aggregate_selected_city_days(readings, stale_days, as_of))
    store.daily.put(recomputed, Days.found_in(recomputed, col("date")))
    return recomputed.select(
        *CITY_DAY,
        col("count_before").cast("long"),
        col("record_count").cast("long").alias("count_after"),
        "avg_before",
        col("avg_temperature").alias("avg_after"),
    )


def get_retention_cutoff(as_of: datetime, years: int = RETENTION_YEARS) -> date:
    """Return the oldest date retained in the clean layer. A leap day maps to 28 February."""
    today = days_before(as_of, 0)
    return date(
        today.year - years,
        today.month,
        28 if (today.month, today.day) == (2, 29) else today.day,
    )


def expire_daily(store: Store, as_of: datetime, years: int = RETENTION_YEARS) -> None:
    """Move rows older than the retention cutoff to ``expired.weather_daily``.

    Rows are archived before they are deleted from the daily table, so an interrupted run loses no data.
    """
    cutoff = get_retention_cutoff(as_of, years)
    expired_days = Days.between(last=cutoff - DAY)
    expired = store.daily.read(expired_days)
    if expired.isEmpty():
        return
    store.table(EXPIRED_DAILY).upsert(expired)
    store.daily.rewrite(
        expired_days, lambda existing: existing.filter(col("date") >= date_lit(cutoff))
    )
