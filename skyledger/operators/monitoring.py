"""Monitoring metrics for the data layers: volume, freshness and ingestion lag."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    to_date,
    trunc,
    when,
    xxhash64,
)

from skyledger.functions.numbers import approximate_quantiles
from skyledger.functions.time import seconds_between, year_and_month
from skyledger.operators.keys import union_batches

# 2**14 HyperLogLog buckets give distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def layer_status(readings: DataFrame, daily: DataFrame, trends: DataFrame) -> DataFrame:
    """Return the row count of each layer's main table, and whether the layer is ``Active``."""

    def get_status(layer: str, rows: DataFrame, empty_status: str) -> DataFrame:
        return rows.agg(
            lit(layer).alias("layer"),
            count("*").alias("record_count"),
            when(count("*") > 0, "Active").otherwise(empty_status).alias("status"),
        )

    return union_batches(
        [
            get_status("raw", readings, "No data"),
            get_status("clean", daily, "Pending"),
            get_status("analytics", trends, "Pending"),
        ]
    )


def data_freshness(
    readings: DataFrame, daily: DataFrame, slots: DataFrame
) -> DataFrame:
    """Return each table's latest timestamp and row count. The latest forecast slot is normally in the future."""

    def get_freshness(data_type: str, rows: DataFrame, time_column: str) -> DataFrame:
        return rows.agg(
            lit(data_type).alias("data_type"),
            F.max(time_column).cast("timestamp_ntz").alias("latest_record"),
            count("*").alias("record_count"),
        )

    return union_batches(
        [
            get_freshness("Current Weather", readings, "dt"),
            get_freshness("Daily Weather", daily, "date"),
            get_freshness("Weather Forecast", slots, "forecast_time"),
        ]
    )


def compute_ingest_lag_quantiles(readings: DataFrame) -> DataFrame:
    """Compute approximate quantiles of ingestion lag (seconds from observation to fetch) per country and month."""
    lag = seconds_between(col("dt"), col("extracted_at"))
    return readings.groupBy("country_code", *year_and_month("dt")).agg(
        count("*").alias("reading_count"),
        *approximate_quantiles(lag, (50, 95, 99)),
        F.max(lag).alias("max_lag")
    )


def estimate_reporting_sites(log: DataFrame) -> DataFrame:
    """Estimate distinct sites and readings per country and month, with country subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain and merged for the totals.
    """
    monthly_sketches = (
        log.filter(col("country_code").isNotNull())
        .groupBy("country_code", trunc(to_date("dt"), "month").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("id", SKETCH_BITS).alias("site_count"),
            hll_sketch_agg(xxhash64("id", "dt"), SKETCH_BITS).alias("reading_count"),
        )
    )

    def estimate_distinct(sketch_column: str) -> Column:
        return hll_sketch_estimate(hll_union_agg(sketch_column)).alias(sketch_column)

    totals = monthly_sketches.rollup("country_code", "month_start").agg(
        F.sum("row_count").alias("row_count"),
        estimate_distinct("site_count"),
        estimate_distinct("reading_count"),
    )
    return totals.filter(col("row_count") > 0)
