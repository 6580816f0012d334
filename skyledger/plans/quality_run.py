"""Build the clean layer and trends from only the readings and days that pass the data quality checks."""

from datetime import datetime
from functools import partial

from skyledger.functions.time import timestamp_lit
from skyledger.operators.daily import aggregate_daily_weather
from skyledger.operators.monthly import monthly_trends
from skyledger.operators.screening import (
    Thresholds,
    evaluate_daily_quality,
    validate_readings,
)
from skyledger.schemas import CITY_DAY, DAY_VERDICTS, REJECTED_READINGS
from skyledger.session import materialize, run_concurrently
from skyledger.sources.store import Store


def run_data_quality(
    store: Store, as_of: datetime, thresholds: Thresholds = Thresholds()
) -> None:
    """Check ``raw.weather_current``, which stays as it is, and replace everything that follows from the checks.

    Rejected readings go to ``ops.rejected_readings`` and the verdict on every day to ``ops.day_verdicts``. The daily
    table gets the published days, scored by their share of accepted readings, and the trends are rebuilt from those
    over all history. Every write replaces its table, so a stopped run is simply repeated.
    """
    validated = materialize(
        validate_readings(store.readings.read().drop("raw_json"), thresholds)
    )
    quality_table = store.table(DAY_VERDICTS)
    run_concurrently(
        store.spark,
        partial(
            store.table(REJECTED_READINGS).replace,
            validated.filter("reason IS NOT NULL"),
        ),
        partial(quality_table.replace, evaluate_daily_quality(validated, thresholds)),
    )
    published_days = (
        quality_table.snapshot()
        .rows()
        .filter("is_published")
        .select(*CITY_DAY, "data_quality_score")
    )
    daily_aggregates = aggregate_daily_weather(
        validated.filter("reason IS NULL"), as_of
    ).drop("data_quality_score")
    store.daily.replace(daily_aggregates.join(published_days, list(CITY_DAY)))
    store.trends.replace(
        monthly_trends(store.daily.snapshot().rows()).withColumn(
            "created_at", timestamp_lit(as_of)
        )
    )
