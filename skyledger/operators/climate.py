"""Climate statistics from daily station records.

``records`` may be the stored table or the fetch log, including duplicates and revisions. Every operator starts from
``pivot_station_days``, which deduplicates to one row per station and date and so bounds every window partition.
Null values are treated as missing, and quality flags are not applied.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    dayofmonth,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    when,
    year,
)

from skyledger.functions.time import year_and_month
from skyledger.operators.stations import SUMMARY_DATATYPES

# Standard climate index thresholds, in mm and °C.
WET_DAY_MM = 1
HEAVY_RAIN_MM = 10
FROST_THRESHOLD = 0
TROPICAL_NIGHT_THRESHOLD = 20
SUMMER_DAY_THRESHOLD = 25

# Minimum record counts for a representative month or year.
MONTH_MIN_RECORDS = 20
YEAR_MIN_RECORDS = 300

# Gumbel method-of-moments constants: sqrt(6) / pi and the Euler-Mascheroni constant.
GUMBEL_SCALE = 0.7797
EULER_GAMMA = 0.5772

SERIES_KEY = ("station_id", "datatype")


def pivot_station_days(records: DataFrame, *datatypes: str) -> DataFrame:
    """Pivot to one row per station and date, with the latest revision of each datatype in a lowercase column.

    Rows whose values are all null are dropped. Deduplication and pivoting share a single hash aggregation, with
    partial aggregation before the shuffle.
    """
    latest_values = [
        max_by("value", when(col("datatype") == datatype, col("extracted_at"))).alias(
            datatype.lower()
        )
        for datatype in datatypes
    ]
    daily = (
        records.filter(col("datatype").isin(*datatypes))
        .groupBy("station_id", "date")
        .agg(*latest_values)
    )
    return daily.filter(coalesce(*map(str.lower, datatypes)).isNotNull())


def station_daily_wide(records: DataFrame) -> DataFrame:
    """Return daily summaries with the temperature mean and range, both null unless ``tmin <= tmax``."""
    tmax, tmin = col("tmax"), col("tmin")
    return pivot_station_days(records, *SUMMARY_DATATYPES).withColumns(
        {
            "tmean": when(tmin <= tmax, (tmax + tmin) / 2),
            "daily_range": when(tmin <= tmax, tmax - tmin),
        }
    )


def monthly_precipitation(records: DataFrame) -> DataFrame:
    """Compute the total, wet days, wettest day and snowfall for each station and month with precipitation data."""
    prcp = col("prcp")
    wettest_sort_key = when(prcp.isNotNull(), struct(-prcp, "date"))
    monthly_groups = pivot_station_days(records, "PRCP", "SNOW").groupBy(
        "station_id", *year_and_month()
    )
    return monthly_groups.agg(
        count(prcp).cast("int").alias("day_count"),
        F.sum(prcp).alias("total_precipitation"),
        _count_days(prcp >= WET_DAY_MM).alias("wet_days"),
        F.max(prcp).alias("max_daily"),
        min_by("date", wettest_sort_key).alias("wettest_date"),
        F.sum("snow").alias("total_snow"),
    ).filter(col("day_count") > 0)


def monthly_means(records: DataFrame, *datatypes: str) -> DataFrame:
    """Compute ``monthly_mean`` per station and datatype for months with at least ``MONTH_MIN_RECORDS`` values."""
    mean_columns = [
        when(count(datatype.lower()) >= MONTH_MIN_RECORDS, avg(datatype.lower())).alias(
            datatype
        )
        for datatype in datatypes
    ]
    monthly = (
        pivot_station_days(records, *datatypes)
        .groupBy("station_id", *year_and_month())
        .agg(*mean_columns)
    )
    unpivoted = monthly.unpivot(
        ["station_id", "year", "month"], list(datatypes), "datatype", "monthly_mean"
    )
    return unpivoted.filter(col("monthly_mean").isNotNull()).select(
        *SERIES_KEY, "year", "month", "monthly_mean"
    )


def compute_normal_departures(records: DataFrame, last_normal_year: int) -> DataFrame:
    """Compute each monthly mean's departure from its normal, the calendar month's mean over at least two years.

    Years after ``last_normal_year`` get a departure but are excluded from the normal.
    """
    month_window = Window.partitionBy(*SERIES_KEY, "month")
    baseline = when(col("year") <= last_normal_year, col("monthly_mean"))
    year_count = count(baseline).over(month_window)
    normals = monthly_means(records, "TMAX", "TMIN", "PRCP").withColumns(
        {
            "normal_years": year_count.cast("int"),
            "normal": when(year_count >= 2, avg(baseline).over(month_window)),
        }
    )
    return normals.withColumn("departure", col("monthly_mean") - col("normal"))


def warming_trends(records: DataFrame) -> DataFrame:
    """Compute the linear trend of each temperature series in °C per decade.

    The slope is fitted within calendar months and pooled to avoid bias from seasonality and missing months.
    """
    monthly_stats = (
        monthly_means(records, "TMAX", "TMIN")
        .groupBy(*SERIES_KEY, "month")
        .agg(
            count("*").alias("years"),
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            regr_sxy("monthly_mean", "year").alias("sxy"),
            regr_sxx("monthly_mean", "year").alias("sxx"),
        )
    )
    return monthly_stats.groupBy(*SERIES_KEY).agg(
        F.sum("years").cast("int").alias("month_count"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        try_divide(10 * F.sum("sxy"), F.sum("sxx")).alias("trend_per_decade"),
    )


def compute_annual_indices(records: DataFrame) -> DataFrame:
    """Compute annual climate indices per station. An index is null for years with no records of its datatype."""
    year_window = Window.partitionBy("station_id", "year").orderBy("day_number")
    five_day_window = year_window.rangeBetween(-4, 0)
    previous_day_window = year_window.rangeBetween(-1, -1)
    prcp = col("prcp")
    day_number = col("day_number")
    is_dry = prcp < WET_DAY_MM
    spell_start = F.max(when(col("opens_spell"), day_number)).over(year_window)
    daily = (
        pivot_station_days(records, "TMAX", "TMIN", "PRCP")
        .withColumns({"year": year("date"), "day_number": unix_date("date")})
        .withColumn(
            "five_day_rain",
            when(
                count(prcp).over(five_day_window) == 5,
                F.sum(prcp).over(five_day_window),
            ),
        )
        .withColumn(
            "opens_spell", is_dry & (count_if(is_dry).over(previous_day_window) == 0)
        )
        .withColumn(
            "dry_for", when(is_dry, day_number - spell_start + 1).when(~is_dry, 0)
        )
    )
    return daily.groupBy("station_id", "year").agg(
        _count_days(col("tmin") < FROST_THRESHOLD).alias("frost_days"),
        _count_days(col("tmin") > TROPICAL_NIGHT_THRESHOLD).alias("tropical_nights"),
        _count_days(col("tmax") > SUMMER_DAY_THRESHOLD).alias("summer_days"),
        _count_days(prcp >= HEAVY_RAIN_MM).alias("heavy_rain_days"),
        F.max("dry_for").alias("longest_dry_spell"),
        F.max("five_day_rain").alias("max_5day_precipitation"),
    )


def count_record_breaking_days(records: DataFrame) -> DataFrame:
    """Count the days that set a record high or low for their calendar date, per station and year.

    In a stable climate, the n-th year of a date sets a record with probability 1/n. ``expected_highs`` and
    ``expected_lows`` sum those probabilities; more highs and fewer lows than expected indicate warming. A date's
    first year is excluded from both the observed and expected counts.
    """
    calendar_date_window = Window.partitionBy("station_id", "month", "day").orderBy(
        "date"
    )
    prior_years_window = calendar_date_window.rowsBetween(Window.unboundedPreceding, -1)
    tmax, tmin = col("tmax"), col("tmin")

    def record_probability(value: Column) -> Column:
        prior_count = count(value).over(prior_years_window)
        return when(
            value.isNotNull() & (prior_count > 0), 1 / (prior_count + 1)
        ).otherwise(0.0)

    daily = pivot_station_days(records, "TMAX", "TMIN").select(
        "*", *year_and_month(), dayofmonth("date").alias("day")
    )
    flagged = daily.withColumns(
        {
            "is_high": tmax > F.max(tmax).over(prior_years_window),
            "is_low": tmin < F.min(tmin).over(prior_years_window),
            "high_chance": record_probability(tmax),
            "low_chance": record_probability(tmin),
        }
    )
    return flagged.groupBy("station_id", "year").agg(
        count_if("is_high").cast("int").alias("record_highs"),
        F.sum("high_chance").alias("expected_highs"),
        count_if("is_low").cast("int").alias("record_lows"),
        F.sum("low_chance").alias("expected_lows"),
    )


def detect_heat_waves(
    records: DataFrame, percentile: int = 90, min_days: int = 3
) -> DataFrame:
    """Find runs of at least ``min_days`` consecutive days with ``tmax`` above the station's all-time ``percentile``."""
    station_window = Window.partitionBy("station_id")
    rank_window = station_window.orderBy("tmax")
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    reaches_percentile = (
        row_number().over(rank_window) * 100
        >= count("*").over(full_window) * percentile
    )
    daily_maxima = pivot_station_days(records, "TMAX").withColumn(
        "upper", when(reaches_percentile, col("tmax"))
    )
    hot_days = daily_maxima.withColumn(
        "threshold", F.min("upper").over(station_window)
    ).filter("tmax > threshold")
    # Gaps and islands: date minus row number is constant within a run of consecutive dates.
    spell_key = date_sub("date", row_number().over(station_window.orderBy("date")))
    hot_spells = (
        hot_days.withColumn("spell", spell_key)
        .groupBy("station_id", "spell")
        .agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            count("*").cast("int").alias("day_count"),
            F.max("threshold").alias("threshold"),
            F.max("tmax").alias("peak_temperature"),
        )
    )
    return hot_spells.filter(col("day_count") >= min_days).drop("spell")


def rainfall_return_levels(
    records: DataFrame, return_periods: Sequence[int] = (10, 50)
) -> DataFrame:
    """Estimate daily rainfall for each return period, in years, from a Gumbel fit to each station's annual maxima."""
    annual_groups = pivot_station_days(records, "PRCP").groupBy(
        "station_id", year("date")
    )
    annual_maxima = annual_groups.agg(
        F.max("prcp").alias("annual_max"), count("*").alias("record_count")
    )
    mean = avg("annual_max")
    stddev = stddev_samp("annual_max")

    def estimate_return_level(period: int) -> Column:
        factor = GUMBEL_SCALE * (
            EULER_GAMMA + math.log(math.log(period / (period - 1)))
        )
        return (mean - stddev * factor).alias(f"level_{period}y")

    return (
        annual_maxima.filter(col("record_count") >= YEAR_MIN_RECORDS)
        .groupBy("station_id")
        .agg(
            count("*").cast("int").alias("year_count"),
            mean.alias("mean_annual_max"),
            *map(estimate_return_level, return_periods),
        )
    )


def _count_days(condition: Column) -> Column:
    """Return an aggregate that counts days matching ``condition``. It is null if the condition is null on every day."""
    return F.sum(condition.cast("int")).cast("int")
