"""Validate readings and daily data quality for the clean layer."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, signum, when

from skyledger.functions.time import year_and_month
from skyledger.operators.daily import group_by_city_day
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.operators.site_series import with_neighbours
from skyledger.schemas import CITY, CITY_MONTH, READING_KEY

REJECTION_REASONS = ("missing", "range", "time", "spike")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the data quality checks.

    Attributes:
        lowest, highest: Inclusive bounds of the valid temperature range.
        spike: A reading more than this many degrees above both neighbours, or below both, is a spike.
        spike_reach: Maximum time between a reading and each neighbour for spike detection.
        max_rejected_share: Maximum fraction of rejected readings for a day to be published.
    """

    lowest: float = -90
    highest: float = 60
    spike: float = 12
    spike_reach: timedelta = timedelta(hours=12)
    max_rejected_share: float = 0.5


def validate_readings(
    readings: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Add a ``reason`` column with the first applicable entry of ``REJECTION_REASONS``, or null for valid readings.

    Checks for a missing temperature, an out-of-range temperature, a timestamp after the fetch time, and a spike. Spike
    detection compares against the site's adjacent readings that pass the first three checks, including other spikes.
    """
    temperature = col("temperature")
    row_level_reason = (
        when(temperature.isNull(), "missing")
        .when(~temperature.between(thresholds.lowest, thresholds.highest), "range")
        .when(col("dt") > col("extracted_at"), "time")
    )

    def get_spike_direction(neighbour: Column) -> Column:
        is_within_window = F.abs(col("dt") - neighbour["dt"]) <= lit(
            thresholds.spike_reach
        )
        delta = F.round(temperature - neighbour["temperature"], 9)
        return when(is_within_window & (F.abs(delta) > thresholds.spike), signum(delta))

    series = with_neighbours(
        readings.filter(row_level_reason.isNull()).select(*READING_KEY, temperature),
        "temperature",
    )
    spikes = series.filter(
        get_spike_direction(col("before")) == get_spike_direction(col("after"))
    )
    spikes = spikes.select(*READING_KEY, lit("spike").alias("reason"))
    flagged = broadcast_or_salted_join(
        readings, spikes, READING_KEY, spread_by=["extracted_at"], how="left"
    )
    return flagged.select(
        *readings.columns, coalesce(row_level_reason, "reason").alias("reason")
    )


def evaluate_daily_quality(
    validated: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute rejection counts by reason, the acceptance rate and the ``is_published`` flag per city and day."""
    total_count = count("*")
    rejected_count = count("reason")
    return group_by_city_day(validated).agg(
        total_count.alias("reading_count"),
        *[
            count_if(col("reason") == reason).alias(f"{reason}_count")
            for reason in REJECTION_REASONS
        ],
        ((total_count - rejected_count) / total_count).alias("data_quality_score"),
        (
            (rejected_count <= total_count * thresholds.max_rejected_share)
            & (rejected_count < total_count)
        ).alias("is_published"),
    )


def summarize_monthly_quality(daily_quality: DataFrame, trends: DataFrame) -> DataFrame:
    """Aggregate ``evaluate_daily_quality`` output by city and month and join the mean temperature of published days."""
    count_cols = [f"{name}_count" for name in ("reading", *REJECTION_REASONS)]
    monthly_quality = daily_quality.groupBy(*CITY, *year_and_month()).agg(
        *[F.sum(name).alias(name) for name in count_cols],
        count_if("is_published").cast("int").alias("published_days"),
        count_if(~col("is_published")).cast("int").alias("withheld_days"),
    )
    return monthly_quality.join(
        trends.select(*CITY_MONTH, "avg_temperature"), list(CITY_MONTH), "left"
    )
