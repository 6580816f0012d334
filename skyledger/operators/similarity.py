"""Find cities with similar recent temperatures using k-nearest-neighbour search."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    floor,
    get,
    getbit,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from skyledger.functions.numbers import euclidean_norm
from skyledger.functions.time import date_lit, days_before
from skyledger.operators.joins import salted_join
from skyledger.operators.keys import first_per_key
from skyledger.operators.neighbours import NeighbourSearch
from skyledger.schemas import CITY
from skyledger.session import materialize, get_shuffle_partitions

MATCH_ORDER = ("distance", "other_city_name", "other_country_code")
CELL_CAPACITY = 384

# The Z-order curve quantizes temperatures in steps of 1/8 degree, starting at -64 degrees Celsius.
Z_ORDER_BITS = 10
Z_ORDER_STEPS_PER_DEGREE = 8
Z_ORDER_ORIGIN = -64


def find_similar_cities(
    temperatures: DataFrame, as_of: datetime, days: int = 7, k: int = 5
) -> DataFrame:
    """Return the ``k`` nearest matches per city, among cities with temperatures on all ``days`` days before ``as_of``.

    The distance is Euclidean over those days, and the result is exact. Neighbours along a Z-order curve give each
    temperature profile a radius guaranteed to contain enough matches, and a ``NeighbourSearch`` covers that radius.
    Identical profiles are deduplicated before the search.
    """
    cities = materialize(_build_temperature_profiles(temperatures, as_of, days))
    pairs = salted_join(
        cities, _find_nearest_cities(cities, days, k + 1), ["profile"], spread_by=CITY
    )
    pairs = pairs.filter(
        "city_name != other_city_name OR country_code != other_country_code"
    )
    ranked = pairs.withColumn(
        "match_rank", row_number().over(Window.partitionBy(*CITY).orderBy(*MATCH_ORDER))
    )
    return ranked.filter(col("match_rank") <= k).select(
        *CITY, "match_rank", "other_city_name", "other_country_code", "distance"
    )


def _find_nearest_cities(cities: DataFrame, days: int, k: int) -> DataFrame:
    """Return the ``k`` cities nearest to each distinct profile, including cities with that profile."""
    # Ties are broken by name, so only the first k cities of a profile can appear as matches.
    city_struct = struct(*[col(name).alias(f"other_{name}") for name in CITY])
    profiles = materialize(
        first_per_key(cities, ["profile"], CITY, k)
        .groupBy("profile")
        .agg(collect_list(city_struct).alias("members"))
        .withColumn("profile_id", monotonically_increasing_id())
    )

    def build_coordinate_exprs(prefix: str) -> list[str]:
        return [
            *[f"profile[{day}] AS {prefix}_{day}" for day in range(days)],
            "0L AS cell",
        ]

    # Each probe is only a few bytes but needs thousands of distance calculations, so do not size partitions by bytes.
    probes = _with_search_radius(profiles, days, k).selectExpr(
        "profile_id", "reach", *build_coordinate_exprs("probe")
    )
    probes = materialize(
        probes.repartition(get_shuffle_partitions(cities.sparkSession), "profile_id")
    )
    # One split per axis already creates 2**days cells, which is only worthwhile if each contains a few points.
    search = NeighbourSearch(
        days, ["profile_id"], wanted=k, cuts=[0], cell_capacity=CELL_CAPACITY
    )
    candidates = search.candidates(
        probes, profiles.selectExpr("members", *build_coordinate_exprs("point"))
    )
    candidates = candidates.select(
        "profile_id", search.distance().alias("distance"), inline("members")
    )
    nearest = first_per_key(candidates, ["profile_id"], MATCH_ORDER, k)
    return nearest.join(profiles.select("profile_id", "profile"), "profile_id")


def _build_temperature_profiles(
    temperatures: DataFrame, as_of: datetime, days: int
) -> DataFrame:
    """Collect each city's daily temperatures into a ``profile`` array, dropping cities with missing days."""
    dates = [date_lit(days_before(as_of, days_ago)) for days_ago in range(days, 0, -1)]
    profile = array(
        *[F.max(when(col("date") == date, col("avg_temperature"))) for date in dates]
    )
    recent = temperatures.filter(col("date").between(dates[0], dates[-1]))
    cities = recent.groupBy(*CITY).agg(
        profile.alias("profile"), count("avg_temperature").alias("day_count")
    )
    return cities.filter(col("day_count") == days).drop("day_count")


def _with_search_radius(profiles: DataFrame, days: int, k: int) -> DataFrame:
    """Add ``reach``: the search radius containing ``k`` of a profile's Z-order neighbours, including itself."""
    ordered = profiles.withColumn("place", _z_order_key()).repartitionByRange(
        "place", "profile_id"
    )
    neighbour_window = (
        Window.partitionBy("stretch")
        .orderBy("place", "profile_id")
        .rowsBetween(-4 * k, 4 * k)
    )
    ordered = ordered.withColumn("stretch", spark_partition_id())
    ordered = ordered.withColumn(
        "neighbours", collect_list("profile").over(neighbour_window)
    )
    distances = transform(
        "neighbours",
        lambda other: euclidean_norm(
            other[day] - col("profile")[day] for day in range(days)
        ),
    )
    return ordered.withColumn(
        "reach", coalesce(get(sort_array(distances), k - 1), lit(float("inf")))
    )


def _z_order_key() -> Column:
    """Build a Z-order key by interleaving the bits of the quantized daily temperatures, most significant first."""
    buckets = transform(
        "profile",
        lambda value: floor(
            least(
                greatest((value - Z_ORDER_ORIGIN) * Z_ORDER_STEPS_PER_DEGREE, lit(0)),
                lit(2**Z_ORDER_BITS - 1),
            )
        ),
    )
    bit_positions = sequence(lit(Z_ORDER_BITS - 1), lit(0))
    return flatten(
        transform(
            bit_positions,
            lambda bit: transform(buckets, lambda bucket: getbit(bucket, bit)),
        )
    )
