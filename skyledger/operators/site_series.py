"""Per-site time series operations: gap detection, stuck sensor detection and resampling.

Readings can be heavily skewed towards one site, so no operator sorts a site's full history in one task. Each first
aggregates the readings into time buckets, then applies window functions to the few remaining rows per bucket.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    explode,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    to_date,
    when,
)

from skyledger.functions.measures import is_plausible
from skyledger.functions.time import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_lit,
    seconds_between,
)
from skyledger.operators.keys import union_batches
from skyledger.operators.ranking import number_runs


def polling_gaps(
    log: DataFrame, as_of: datetime, gap_threshold: timedelta = timedelta(hours=12)
) -> DataFrame:
    """Find each site's gaps longer than ``gap_threshold`` up to ``as_of``. A trailing gap is flagged ``is_open``.

    No such gap fits inside a time bucket of ``gap_threshold``, so only each bucket's first and last reading are needed.
    """
    buckets = (
        log.filter(col("dt") <= timestamp_lit(as_of))
        .groupBy("id", floor_time(col("dt"), gap_threshold))
        .agg(F.min("dt").alias("first"), F.max("dt").alias("gap_start"))
    )
    next_dt = lead("first").over(Window.partitionBy("id").orderBy("first"))
    gaps = buckets.withColumns(
        {
            "gap_end": coalesce(next_dt, timestamp_lit(as_of)),
            "is_open": next_dt.isNull(),
        }
    )
    start, end = col("gap_start"), col("gap_end")
    hours = seconds_between(start, end) / HOUR.total_seconds()
    return gaps.filter(end - start > lit(gap_threshold)).select(
        "id", start, end, hours.alias("gap_hours"), "is_open"
    )


def detect_stuck_sensor_runs(readings: DataFrame, min_readings: int = 6) -> DataFrame:
    """Find each site's runs of at least ``min_readings`` consecutive readings with the same temperature.

    Runs are merged hierarchically: per minute, per day, then over the full history. The time buckets bound the
    number of rows sorted per task, regardless of how often a site reports.
    """
    runs = readings.selectExpr(
        "id",
        "dt AS started_at",
        "dt AS ended_at",
        "1L AS reading_count",
        "temperature",
        "true AS opens_period",
        "CAST(NULL AS TIMESTAMP_NTZ) AS alone_at",
    )
    for period in (
        floor_time(col("started_at"), MINUTE),
        to_date("started_at"),
        lit("all time"),
    ):
        runs = _merge_adjacent_runs(runs, period).filter(
            isnull("alone_at") | (col("reading_count") >= min_readings)
        )
    is_stuck = col("temperature").isNotNull() & (col("reading_count") >= min_readings)
    return runs.filter(is_stuck).drop("opens_period", "alone_at")


def with_neighbours(
    readings: DataFrame, value: str, period: timedelta = 10 * MINUTE
) -> DataFrame:
    """Add ``before`` and ``after``: the ``dt`` and ``value`` of the site's previous and next reading, or null.

    Readings are sorted only within a ``period``. Each period is padded with the nearest reading on either side.
    """
    bucketed = readings.withColumns(
        {"_period": floor_time(col("dt"), period), "_own": struct("dt", value)}
    )
    bounds = bucketed.groupBy("id", "_period").agg(
        struct(F.min("dt").alias("dt"), min_by(value, "dt").alias(value)).alias(
            "first"
        ),
        struct(F.max("dt").alias("dt"), max_by(value, "dt").alias(value)).alias("last"),
    )
    site_window = Window.partitionBy("id").orderBy("_period")
    bounds = bounds.withColumn(
        "around",
        array_compact(
            array(lag("last").over(site_window), lead("first").over(site_window))
        ),
    )
    padding_rows = bounds.select("id", "_period", explode("around").alias("_own"))
    period_window = Window.partitionBy("id", "_period").orderBy("_own.dt")
    padded = union_batches([bucketed, padding_rows]).withColumns(
        {
            "before": lag("_own").over(period_window),
            "after": lead("_own").over(period_window),
        }
    )
    return padded.filter(col("dt").isNotNull()).drop("_period", "_own")


def interpolate_hourly_temperatures(
    readings: DataFrame, max_gap: timedelta = timedelta(hours=9)
) -> DataFrame:
    """Resample each site's plausible temperatures hourly, interpolating linearly across gaps of up to ``max_gap``.

    Only the first and last reading in an hour can be adjacent to an hour boundary, so the others are dropped early.
    """
    hourly_bounds = (
        readings.filter(is_plausible("temperature"))
        .groupBy("id", floor_time(col("dt"), HOUR).alias("own_hour"))
        .agg(
            struct(
                F.min("dt").alias("dt"), min_by("temperature", "dt").alias("value")
            ).alias("after"),
            struct(
                F.max("dt").alias("dt"), max_by("temperature", "dt").alias("value")
            ).alias("closing"),
        )
    )
    window = Window.partitionBy("id").orderBy("own_hour")
    intervals = hourly_bounds.withColumns(
        {
            "before": lag("closing").over(window),
            "hour_before": lag("own_hour").over(window),
        }
    )
    before = col("before")
    after = col("after")
    hour = col("hour")
    step = lit(HOUR)
    output_hours = when(
        after["dt"] - before["dt"] <= lit(max_gap),
        sequence(col("hour_before") + step, col("own_hour"), step),
    ).when(after["dt"] == col("own_hour"), array("own_hour"))
    is_observed = hour == after["dt"]
    weight = seconds_between(before["dt"], hour) / seconds_between(
        before["dt"], after["dt"]
    )
    interpolated = before["value"] + (after["value"] - before["value"]) * weight
    temperature = when(is_observed, after["value"]).otherwise(interpolated)
    return intervals.withColumn("hour", explode(output_hours)).select(
        "id", "hour", temperature.alias("temperature"), is_observed.alias("is_observed")
    )


def _merge_adjacent_runs(runs: DataFrame, period: Column) -> DataFrame:
    """Merge adjacent runs with the same temperature within each period, using null-safe equality.

    A merged run that is neither first nor last in its period is complete. Its ``alone_at`` is set to its start time,
    which excludes it from later merges.
    """
    key = ("id", "alone_at", "period")
    window = Window.partitionBy(*key).orderBy("started_at")
    flagged = runs.withColumn("period", period).withColumns(
        {
            "is_first": lag("id").over(window).isNull(),
            "is_last": lead("id").over(window).isNull(),
        }
    )
    continues_run = col("opens_period") & col("temperature").eqNullSafe(
        lag("temperature").over(window)
    )
    is_complete = ~bool_or(col("is_first") | col("is_last"))
    grouped = number_runs(flagged, window, continues_run).groupBy(*key, "run")
    return (
        grouped.agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("reading_count").alias("reading_count"),
            F.max("temperature").alias("temperature"),
            bool_or("is_first").alias("opens_period"),
            when(is_complete, F.min("started_at")).alias("completed_at"),
        )
        .withColumn("alone_at", coalesce("alone_at", "completed_at"))
        .drop("period", "run", "completed_at")
    )
