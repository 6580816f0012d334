"""Refreshing the analytics tables from ``clean.weather_daily``."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.time import days_before, timestamp_lit
from skyledger.operators.keys import upsert_rows
from skyledger.operators.monthly import (
    PATTERN_DAYS,
    monthly_trends,
    temperature_trends,
    get_trend_start_date,
    weather_patterns,
)
from skyledger.schemas import CITY_MONTH, TREND_BACKFILL
from skyledger.session import run_concurrently
from skyledger.sources.days import Days
from skyledger.sources.store import Store


def refresh_trends(store: Store, as_of: datetime, whole_months: bool = False) -> None:
    """Upsert the trends for the last 90 days.

    Other months are preserved unless an earlier run with the same ``as_of`` wrote them. The oldest month is usually
    partial and overwrites the complete aggregates from earlier runs; set ``whole_months`` to avoid this.
    """
    start = get_trend_start_date(as_of, whole_months)
    updates = temperature_trends(
        store.daily.read(Days.between(start)), as_of, whole_months
    )
    is_from_other_run = col("created_at") != timestamp_lit(as_of)
    months = Days.between(start.replace(day=1))
    store.trends.rewrite(
        months,
        lambda existing: upsert_rows(
            updates, existing.filter(is_from_other_run), CITY_MONTH
        ),
    )


def refresh_patterns(store: Store, as_of: datetime) -> None:
    """Overwrite the patterns table using the last 365 days of data."""
    daily = store.daily.read(Days.between(days_before(as_of, PATTERN_DAYS)))
    store.patterns.replace(weather_patterns(daily, as_of))


def refresh_analytics(store: Store, as_of: datetime) -> None:
    """Refresh trends and patterns."""
    run_concurrently(
        store.spark,
        partial(refresh_trends, store, as_of),
        partial(refresh_patterns, store, as_of),
    )


def backfill_trends(store: Store, daily: DataFrame) -> None:
    """Overwrite ``analytics.monthly_trends`` from all of ``daily``, using a baseline per city and country."""
    store.table(TREND_BACKFILL).replace(monthly_trends(daily))
