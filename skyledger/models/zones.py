"""Clustering stations into zones of similar temperature climate."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    get,
    lit,
    stddev_pop,
    stddev_samp,
)

from skyledger.functions.logic import all_not_null
from skyledger.functions.numbers import TOLERANCE
from skyledger.operators.climate import pivot_station_days
from skyledger.session import materialize, run_concurrently

FEATURES = ("mean_temperature", "temperature_spread", "mean_range")
# k-means can settle on a poor grouping, so it starts once from each seed and the tightest result is kept.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100


def compute_station_climates(records: DataFrame, min_days: int = 30) -> DataFrame:
    """The level, spread and daily range of temperature at each station with enough days of both extremes."""
    high, low = col("tmax"), col("tmin")
    stations = (
        pivot_station_days(records, "TMAX", "TMIN")
        .filter(all_not_null("tmax", "tmin"))
        .groupBy("station_id")
        .agg(
            avg((high + low) / 2).alias("mean_temperature"),
            stddev_samp((high + low) / 2).alias("temperature_spread"),
            avg(high - low).alias("mean_range"),
            count("*").alias("day_count"),
        )
    )
    return stations.filter(col("day_count") >= min_days).drop("day_count")


def assign_climate_zones(
    climates: DataFrame, zones: int = 6, partitions: int = 8
) -> DataFrame:
    """``station_climates`` with a ``zone`` from k-means on the standardised features. Zone 0 is the coldest.

    The starting centres depend on the order of rows. Stations are therefore laid out by their id alone, in a fixed
    number of ``partitions``, so that the same input gives the same zones on any cluster.
    """
    climates = materialize(climates)
    moments = climates.agg(
        count("*"), *[array(avg(name), stddev_pop(name)) for name in FEATURES]
    ).first()
    station_count, *scales = moments
    if station_count < 2:
        return climates.withColumn("zone", lit(0))
    standardised = [
        F.round((col(name) - mean) / spread, 9) if spread > TOLERANCE else lit(0.0)
        for name, (mean, spread) in zip(FEATURES, scales)
    ]
    laid_out = climates.repartition(partitions, "station_id").sortWithinPartitions(
        "station_id"
    )
    points = materialize(
        laid_out.withColumn("features", array_to_vector(array(*standardised)))
    )

    fits = [
        partial(KMeans(k=zones, seed=seed, maxIter=MAX_ITERATIONS).fit, points)
        for seed in SEEDS
    ]
    models = run_concurrently(climates.sparkSession, *fits)
    best = min(
        models, key=lambda model: round(model.summary.trainingCost / station_count, 9)
    )
    centres = [tuple(centre) for centre in best.clusterCenters()]
    zone_of_cluster = lit([sorted(centres).index(centre) for centre in centres])
    return best.transform(points).select(
        *climates.columns, get(zone_of_cluster, "prediction").alias("zone")
    )
