"""Unsupervised anomaly detection for weather readings.

1. A site's *baseline* (``*_norm``) for each measure is its mean for that calendar month and time of day. A reading's
   *deviation* (``*_departure``) is its value minus the baseline.
2. The *neighbour deviation* (``*_around``) is the mean deviation of the other sites in the same region and period.
3. A joint Gaussian over site and neighbour deviations captures the correlation between a site and its neighbours,
   and between measures. The score is the Mahalanobis distance of a reading's deviations, conditioned on the
   neighbour deviations.

A region-wide temperature drop therefore scores lower than the same drop at a single site, and a combination of values
can be anomalous even when each value is common on its own.
"""

from datetime import timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    hour,
    lit,
    month,
    struct,
    try_divide,
    when,
    xxhash64,
)

from skyledger.functions.geo import has_valid_coordinates, normalize_longitude
from skyledger.functions.logic import all_of
from skyledger.functions.measures import (
    VALID_RANGES,
    is_plausible,
    null_if_out_of_range,
)
from skyledger.functions.numbers import euclidean_norm, total
from skyledger.functions.time import floor_time
from skyledger.models.linear import mean_products
from skyledger.operators.joins import broadcast_or_salted_join
from skyledger.schemas import CITY, READING_KEY
from skyledger.session import materialize

MEASURES = tuple(VALID_RANGES)
PART_OF_DAY_HOURS = 6
REGION_DEGREES = 5
# Pseudo-count that shrinks a baseline with few readings towards the next coarser baseline.
PRIOR_READINGS = 3
# Fallback for sites with no plausible values: the standard atmosphere, with moderate humidity and wind.
DEFAULT_BASELINES = {
    "humidity": 70.0,
    "pressure": 1013.25,
    "temperature": 15.0,
    "wind_speed": 4.0,
}
# Added to every variance so that a constant measure can still be scored.
VARIANCE_FLOOR = 0.01
NEIGHBOURHOOD_KEYS = ["region", "period"]
SITE_PERIOD_KEYS = ["id", *NEIGHBOURHOOD_KEYS]
# Sentinel region for readings without valid coordinates, which have no neighbours.
UNKNOWN_REGION = 0


def score_readings(readings: DataFrame, threshold: float = 6.0) -> DataFrame:
    """Compute each reading's ``anomaly_score`` and set ``is_anomaly`` where it exceeds ``threshold``.

    Typical readings score about 2. ``expected_temperature`` is predicted from the baseline and neighbour deviations,
    and ``leading_measure`` is the measure with the largest absolute standardised residual. Missing values have a
    residual of 0. Implausible values are scored but excluded from training.
    """
    deviations = materialize(_with_deviations(readings))
    coefs, covariance = _fit_conditional_gaussian(deviations)

    neighbour_cols = [col(f"{measure}_around") for measure in MEASURES]
    predicted = {
        measure: _weighted_sum(weights, neighbour_cols)
        for measure, weights in zip(MEASURES, coefs)
    }
    residuals = {
        f"{measure}_surprise": coalesce(
            col(f"{measure}_departure") - predicted[measure], lit(0.0)
        )
        for measure in MEASURES
    }
    columns = [col(name) for name in residuals]
    score = euclidean_norm(
        _weighted_sum(weights, columns)
        for weights in np.linalg.inv(np.linalg.cholesky(covariance))
    )
    abs_z_scores = [
        struct(
            (F.abs(residual) / float(stddev)).alias("size"),
            lit(measure).alias("measure"),
        )
        for measure, residual, stddev in zip(
            MEASURES, columns, np.sqrt(covariance.diagonal())
        )
    ]
    scored = deviations.withColumns(residuals).withColumn("anomaly_score", score)
    return scored.select(
        "id",
        "dt",
        *CITY,
        "temperature",
        (col("temperature_norm") + predicted["temperature"]).alias(
            "expected_temperature"
        ),
        "anomaly_score",
        when(col("anomaly_score") > 0, greatest(*abs_z_scores)["measure"]).alias(
            "leading_measure"
        ),
        (col("anomaly_score") > threshold).alias("is_anomaly"),
    )


def _with_deviations(readings: DataFrame) -> DataFrame:
    """Add site and neighbour deviations to the readings.

    Baselines and neighbour deviations are computed per site and period, so the readings are joined only once.
    """
    cell = [
        floor(angle / REGION_DEGREES)
        for angle in (col("latitude"), normalize_longitude(col("longitude")))
    ]
    binned = readings.select(
        *READING_KEY,
        *CITY,
        *MEASURES,
        when(has_valid_coordinates(), xxhash64(*cell))
        .otherwise(UNKNOWN_REGION)
        .alias("region"),
        floor_time(col("dt"), timedelta(hours=PART_OF_DAY_HOURS)).alias("period"),
        coalesce(
            all_of(is_plausible(measure) for measure in MEASURES), lit(False)
        ).alias("is_example"),
    )
    site_stats = _with_neighbour_deviations(
        materialize(_compute_site_baselines(binned))
    )
    deviations = [
        (col(measure) - col(f"{measure}_norm")).alias(f"{measure}_departure")
        for measure in MEASURES
    ]
    neighbour_cols = [f"{measure}_around" for measure in MEASURES]
    return broadcast_or_salted_join(
        binned, site_stats, SITE_PERIOD_KEYS, spread_by=["dt"]
    ).select(
        *READING_KEY,
        *CITY,
        "temperature",
        "temperature_norm",
        *deviations,
        *neighbour_cols,
        "is_example",
    )


def _compute_site_baselines(binned: DataFrame) -> DataFrame:
    """Compute baselines per site and period, plus the site's contribution to the regional totals as ``own_*``."""
    is_valid_neighbour = col("is_example") & (col("region") != UNKNOWN_REGION)
    period_stats = binned.groupBy(*SITE_PERIOD_KEYS).agg(
        F.max(is_valid_neighbour.cast("int")).alias("own_sites"),
        *[
            coalesce(F.sum(null_if_out_of_range(measure)), lit(0.0)).alias(
                f"{measure}_sum"
            )
            for measure in MEASURES
        ],
        *[
            count(null_if_out_of_range(measure)).alias(f"{measure}_count")
            for measure in MEASURES
        ],
        *[
            avg(when(is_valid_neighbour, col(measure))).alias(measure)
            for measure in MEASURES
        ],
    )
    baselines = {f"{measure}_norm": _norm(measure) for measure in MEASURES}
    deviations = [
        coalesce(col(name) - col(f"{name}_norm"), lit(0.0)).alias(f"own_{name}")
        for name in MEASURES
    ]
    return period_stats.withColumns(baselines).select(
        *SITE_PERIOD_KEYS, *baselines, "own_sites", *deviations
    )


def _norm(measure: str) -> Column:
    """Return the baseline: the time-of-day mean shrunk towards the month mean, itself shrunk towards the site mean."""
    value_sum = F.sum(f"{measure}_sum")
    value_count = F.sum(f"{measure}_count")
    site_window = Window.partitionBy("id")
    baseline = coalesce(
        try_divide(value_sum.over(site_window), value_count.over(site_window)),
        lit(DEFAULT_BASELINES[measure]),
    )
    for time_keys in ([month("period")], [month("period"), hour("period")]):
        window = Window.partitionBy("id", *time_keys)
        baseline = (value_sum.over(window) + PRIOR_READINGS * baseline) / (
            value_count.over(window) + PRIOR_READINGS
        )
    return baseline


def _with_neighbour_deviations(site_baselines: DataFrame) -> DataFrame:
    """Add each measure's mean deviation at the other sites in the same region and period, or 0 if there are none.

    Subtracting a site's contribution from the regional total avoids a pairwise self-join. Each site counts once,
    regardless of how many readings it has.
    """
    region_totals = site_baselines.groupBy(*NEIGHBOURHOOD_KEYS).agg(
        *[F.sum(f"own_{name}").alias(f"all_{name}") for name in ("sites", *MEASURES)]
    )

    def sum_neighbours(name: str) -> Column:
        return col(f"all_{name}") - col(f"own_{name}")

    neighbour_cols = [
        coalesce(
            try_divide(sum_neighbours(measure), sum_neighbours("sites")), lit(0.0)
        ).alias(f"{measure}_around")
        for measure in MEASURES
    ]
    joined = broadcast_or_salted_join(
        site_baselines, region_totals, NEIGHBOURHOOD_KEYS, spread_by=["id"]
    )
    return joined.select(
        *SITE_PERIOD_KEYS, *[f"{measure}_norm" for measure in MEASURES], *neighbour_cols
    )


def _fit_conditional_gaussian(deviations: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients on neighbour deviations and the residual covariance, from a single 8x8 aggregate."""
    columns = [
        col(f"{measure}_{suffix}")
        for suffix in ("departure", "around")
        for measure in MEASURES
    ]
    covariance = mean_products(
        deviations.filter("is_example"), columns
    ) + VARIANCE_FLOOR * np.eye(len(columns))
    site = slice(len(MEASURES))
    neighbour = slice(len(MEASURES), None)
    coefs = np.linalg.solve(
        covariance[neighbour, neighbour], covariance[neighbour, site]
    ).T
    return coefs, covariance[site, site] - coefs @ covariance[neighbour, site]


def _weighted_sum(weights: np.ndarray, columns: list[Column]) -> Column:
    return total(column * float(weight) for weight, column in zip(weights, columns))
