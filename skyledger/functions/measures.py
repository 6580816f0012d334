"""Range checks for weather measurements."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Inclusive (min, max) bounds for each measure, in %, hPa, °C and m/s respectively.
VALID_RANGES = {
    "humidity": (0, 100),
    "pressure": (850, 1100),
    "temperature": (-90, 60),
    "wind_speed": (0, None),
}


def is_plausible(measure: str) -> Column:
    """Check whether the ``measure`` column is within its valid range. Null input returns null."""
    low, high = VALID_RANGES[measure]
    return col(measure) >= low if high is None else col(measure).between(low, high)


def null_if_out_of_range(measure: str) -> Column:
    """Replace out-of-range values in the ``measure`` column with null."""
    return when(is_plausible(measure), col(measure))
