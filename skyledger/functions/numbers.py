"""Numeric helpers for rounding, quantiles and row-wise sums."""

import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import percentile_approx, rint, sqrt, when

# Floating-point sums depend on summation order. Differences below this tolerance are ignored so that
# comparisons and ties are deterministic regardless of partitioning.
TOLERANCE = 1e-9
# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def nearest_int(value: Column) -> Column:
    """Round to the nearest integer, with ties to even. A plain cast would truncate."""
    return rint(value).cast("int")


def round_half_even(value: Column, decimals: int) -> Column:
    """Round to ``decimals`` places, with ties to even. Values within ``TOLERANCE`` of the midpoint count as ties."""
    scale = 10**decimals
    scaled = value * scale
    midpoint = rint(scaled - 0.5) + 0.5
    return (
        rint(
            when(F.abs(scaled - midpoint) <= TOLERANCE * scale, midpoint).otherwise(
                scaled
            )
        )
        / scale
    )


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp the value to ``[low, high]``, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def total(terms: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(operator.add, terms)


def euclidean_norm(components: Iterable[Column]) -> Column:
    """Return the L2 norm of the vector with the given components."""
    return sqrt(total(component * component for component in components))


def approximate_quantiles(value: Column, percentiles: Sequence[int]) -> list[Column]:
    """Build non-interpolated percentile aggregates (``p05``, ``p50``, ...) that share one bounded-size sketch."""
    quantiles = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        quantiles[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
