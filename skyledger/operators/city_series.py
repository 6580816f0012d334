"""Time-series weather statistics per city.

Window functions run over daily or monthly aggregates, so partition size is bounded by the date range rather than
by a city's reading count.
"""

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    floor,
    greatest,
    hour,
    inline,
    lit,
    month,
    stddev_pop,
    stddev_samp,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from skyledger.functions.logic import all_not_null
from skyledger.functions.measures import (
    VALID_RANGES,
    is_plausible,
    null_if_out_of_range,
)
from skyledger.functions.numbers import approximate_quantiles, clamp
from skyledger.functions.time import year_and_month
from skyledger.schemas import CITY, CITY_DAY

# Base temperatures for degree days, as daily means in °C.
COMFORT_BASE = 18
GROWING_BASE = 10

# The baseline standard deviation, in °C, must exceed this to compute a z-score.
MIN_STDDEV = 1e-6

COMPASS_POINTS = ["N", "NE", "E", "SE", "S", "SW", "W", "NW"]
# Force 0 on the Beaufort scale, in m/s.
CALM_THRESHOLD = 0.3


def city_date_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-city range window between two calendar-day offsets. Missing dates do not widen the frame."""
    return (
        Window.partitionBy(*CITY)
        .orderBy(unix_date("date"))
        .rangeBetween(start_offset, end_offset)
    )


def compute_moving_averages(temperatures: DataFrame) -> DataFrame:
    """Add trailing 7-day and 30-day moving averages and the day-over-day change to daily temperatures."""
    temperature = col("avg_temperature")
    rolling_columns = {}
    for days in (7, 30):
        trailing_window = city_date_window(1 - days, 0)
        rolling_columns[f"avg_{days}d"] = avg(temperature).over(trailing_window)
        rolling_columns[f"days_{days}d"] = (
            count(temperature).over(trailing_window).cast("int")
        )
    day_change = temperature - F.max(temperature).over(city_date_window(-1, -1))
    return temperatures.withColumns({**rolling_columns, "day_change": day_change})


def temperature_anomalies(
    temperatures: DataFrame,
    history_days: int = 30,
    min_history: int = 10,
    threshold: float = 3.0,
) -> DataFrame:
    """Return days whose absolute z-score against the city's preceding ``history_days`` exceeds ``threshold``."""
    temperature = col("avg_temperature")
    history_window = city_date_window(-history_days, -1)
    with_baseline = temperatures.withColumns(
        {
            "baseline": avg(temperature).over(history_window),
            "deviation": stddev_samp(temperature).over(history_window),
            "history_size": count(temperature).over(history_window),
        }
    )
    has_valid_baseline = (col("history_size") >= min_history) & (
        col("deviation") > MIN_STDDEV
    )
    z_score = when(
        has_valid_baseline, (temperature - col("baseline")) / col("deviation")
    )
    scored = with_baseline.select(
        *CITY_DAY, temperature, "baseline", "deviation", z_score.alias("z_score")
    )
    return scored.filter(F.abs("z_score") > threshold)


def degree_days(temperatures: DataFrame) -> DataFrame:
    """Compute monthly heating, cooling and growing degree days per city, plus year-to-date growing degree days."""
    temperature = col("avg_temperature")

    def sum_positive(difference: Column) -> Column:
        return F.sum(greatest(difference, lit(0.0)))

    monthly_totals = temperatures.groupBy(*CITY, *year_and_month()).agg(
        count("*").cast("int").alias("day_count"),
        sum_positive(COMFORT_BASE - temperature).alias("heating_degree_days"),
        sum_positive(temperature - COMFORT_BASE).alias("cooling_degree_days"),
        sum_positive(temperature - GROWING_BASE).alias("growing_degree_days"),
    )
    ytd_window = Window.partitionBy(*CITY, "year").orderBy("month")
    return monthly_totals.withColumn(
        "growing_year_to_date", F.sum("growing_degree_days").over(ytd_window)
    )


def compute_temperature_percentiles(readings: DataFrame) -> DataFrame:
    """Compute the approximate 5th, 50th and 95th temperature percentiles per city and calendar month."""
    return (
        readings.filter(all_not_null("temperature", *CITY))
        .groupBy(*CITY, month("dt").alias("month"))
        .agg(
            count("*").alias("reading_count"),
            *approximate_quantiles(col("temperature"), (5, 50, 95)),
        )
    )


def weather_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each pair of measures per city, using readings where both are in range.

    All pairs are aggregated in a single pass and then exploded into rows.
    """

    def build_correlation_struct(measure_a: str, measure_b: str) -> Column:
        both_not_null = all_not_null(measure_a, measure_b)
        a = when(both_not_null, col(measure_a))
        b = when(both_not_null, col(measure_b))
        both_vary = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
        correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
        return struct(
            lit(measure_a).alias("measure_a"),
            lit(measure_b).alias("measure_b"),
            count(a).alias("pair_count"),
            when(both_vary, correlation).alias("correlation"),
        )

    measures = sorted(VALID_RANGES)
    cleaned = readings.filter(all_not_null(*CITY)).withColumns(
        {name: null_if_out_of_range(name) for name in measures}
    )
    city_stats = cleaned.groupBy(*CITY).agg(
        array(
            *[build_correlation_struct(a, b) for a, b in combinations(measures, 2)]
        ).alias("pairs")
    )
    return city_stats.select(*CITY, inline("pairs")).withColumn(
        "correlation", clamp(col("correlation"), -1.0, 1.0)
    )


def wind_rose(readings: DataFrame) -> DataFrame:
    """Compute wind frequency and speed per city and compass direction. Calm readings are grouped separately."""
    speed = col("wind_speed")
    degrees = col("wind_deg")
    sector = floor(degrees / (360 / len(COMPASS_POINTS)) + 0.5) % len(COMPASS_POINTS)
    direction = when(speed < CALM_THRESHOLD, "calm").when(
        degrees.between(0, 360), lit(COMPASS_POINTS)[sector]
    )
    direction_stats = (
        readings.withColumn("direction", direction)
        .filter(all_not_null(*CITY, "direction") & is_plausible("wind_speed"))
        .groupBy(*CITY, "direction")
        .agg(
            count("*").alias("reading_count"),
            avg(speed).alias("avg_wind_speed"),
            F.max(speed).alias("max_wind_speed"),
        )
    )
    city_total = F.sum("reading_count").over(Window.partitionBy(*CITY))
    return direction_stats.withColumn("share", col("reading_count") / city_total)


def compute_diurnal_cycle(readings: DataFrame, min_hours: int = 4) -> DataFrame:
    """Compute the average departure from the daily mean temperature per city and local hour.

    Subtracting each local day's mean removes seasonal and day-to-day variation. Days with in-range temperatures in
    fewer than ``min_hours`` hours are too sparse for a reliable mean and are excluded.
    """
    local_time = col("dt") + col("timezone").cast("interval second")
    hourly = (
        readings.filter(all_not_null(*CITY, "timezone") & is_plausible("temperature"))
        .groupBy(
            *CITY,
            to_date(local_time).alias("date"),
            hour(local_time).alias("local_hour"),
        )
        .agg(avg("temperature").alias("temperature"))
    )
    day_window = Window.partitionBy(*CITY_DAY)
    departure = col("temperature") - avg("temperature").over(day_window)
    departures = hourly.withColumn(
        "departure", when(count("*").over(day_window) >= min_hours, departure)
    )
    return (
        departures.filter(col("departure").isNotNull())
        .groupBy(*CITY, "local_hour")
        .agg(count("*").alias("day_count"), avg("departure").alias("avg_departure"))
    )
