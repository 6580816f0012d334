"""Weather alerts: episodes of heat, cold, gale or thunder at a site."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    lag,
    lit,
    when,
)

from skyledger.functions.logic import any_of
from skyledger.functions.measures import is_plausible
from skyledger.functions.time import floor_time
from skyledger.operators.ranking import number_runs

HEAT_THRESHOLD = 32
COLD_THRESHOLD = -15
# Force 8 on the Beaufort scale, in m/s.
GALE_THRESHOLD = 17.2
# Maximum gap between consecutive triggers in the same episode.
EPISODE_GAP = timedelta(hours=3)
ALERT_KEYS = ["id", "alert_type"]


def alert_conditions() -> dict[str, Column]:
    """Return the trigger condition for each alert type. Implausible temperatures never trigger an alert."""
    return {
        "heat": is_plausible("temperature") & (col("temperature") >= HEAT_THRESHOLD),
        "cold": is_plausible("temperature") & (col("temperature") <= COLD_THRESHOLD),
        "gale": col("wind_speed") >= GALE_THRESHOLD,
        "thunder": col("weather_main") == "Thunderstorm",
    }


def find_alert_triggers(readings: DataFrame) -> DataFrame:
    """Return one row with the reading's ``id`` and ``dt`` for each ``alert_type`` it triggers."""
    conditions = alert_conditions()
    alert_types = array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
    return readings.filter(any_of(conditions.values())).select(
        "id", explode(alert_types).alias("alert_type"), "dt"
    )


def build_alert_episodes(triggers: DataFrame) -> DataFrame:
    """Sessionize triggers into episodes with a start time, end time and reading count.

    All triggers in an ``EPISODE_GAP``-wide time bucket belong to the same episode, so pre-aggregated buckets are
    merged instead of individual readings.
    """
    buckets = triggers.groupBy(*ALERT_KEYS, floor_time(col("dt"), EPISODE_GAP)).agg(
        F.min("dt").alias("started_at"),
        F.max("dt").alias("ended_at"),
        count("*").alias("reading_count"),
    )
    window = Window.partitionBy(*ALERT_KEYS).orderBy("started_at")
    is_same_episode = col("started_at") - lag("ended_at").over(window) <= lit(
        EPISODE_GAP
    )
    episodes = number_runs(buckets, window, is_same_episode).groupBy(*ALERT_KEYS, "run")
    return episodes.agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("reading_count").alias("reading_count"),
    ).drop("run")
