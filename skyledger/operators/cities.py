"""Batch lookups by city name.

A request has a ``request_id``, comma-separated ``cities`` and an optional ``country_code``. To support the optional
country in a plain equi-join, each candidate row is exploded into two scopes: its own country and a wildcard.
Candidates are reduced to the result for each name and scope before being joined to the requests.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    nullif,
    posexplode,
    sequence,
    when,
)

from skyledger.functions.logic import all_not_null
from skyledger.functions.text import split_names
from skyledger.operators.dashboard import CONDITION_COLUMNS, LATEST_READING_ORDER
from skyledger.operators.joins import (
    broadcast_or_salted_join,
    salted_join,
    prefilter_by_keys,
)
from skyledger.operators.keys import first_per_key
from skyledger.operators.ranking import with_global_row_number
from skyledger.schemas import CITY
from skyledger.session import materialize

# Cities to track when a request does not specify a list.
DEFAULT_CITIES = ("London", "Manchester", "Liverpool", "Edinburgh", "Birmingham")
DEFAULT_COUNTRY = "GB"

ANY_COUNTRY = ""
CITY_JOIN_KEYS = ["city_name", "scope"]


class LookupResult(NamedTuple):
    """The matched rows of a lookup, and the requested names that had no match."""

    matched: DataFrame
    unmatched: DataFrame


def build_city_requests(
    requests: DataFrame,
    default_cities: Sequence[str] = DEFAULT_CITIES,
    default_country: str = DEFAULT_COUNTRY,
) -> DataFrame:
    """Build one provider request per listed city, with its ``position`` in the list and the ``location`` to query."""
    has_cities = col("cities").isNotNull()
    country = when(has_cities, nullif("country_code", lit(""))).otherwise(
        default_country
    )
    names = split_names(coalesce("cities", lit(",".join(default_cities))))
    exploded = requests.select(
        "request_id",
        posexplode(names).alias("position", "city_name"),
        country.alias("country_code"),
    )
    return exploded.filter(col("city_name") != "").withColumn(
        "location", concat_ws(",", *CITY)
    )


def requested_names(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per distinct ``city_name``, with its ``scope``."""
    names = array_remove(array_distinct(split_names(col("cities"))), "")
    scoped_requests = requests.withColumn(
        "scope", coalesce("country_code", lit(ANY_COUNTRY))
    )
    return scoped_requests.withColumn("city_name", explode(names)).drop(
        "cities", "country_code"
    )


def lookup_current_weather(requests: DataFrame, readings: DataFrame) -> LookupResult:
    """Return the latest reading for each requested city name."""
    columns = (*CITY, "id", "dt", *CONDITION_COLUMNS)
    latest_per_city = first_per_key(readings, CITY, LATEST_READING_ORDER)
    latest_per_scope = first_per_key(
        _explode_scopes(latest_per_city), CITY_JOIN_KEYS, LATEST_READING_ORDER
    )
    joined = _look_up(
        requested_names(requests),
        materialize(latest_per_scope.select("scope", *columns)),
    )
    return LookupResult(
        joined.filter("is_known").select("request_id", *columns),
        _get_unmatched_requests(joined),
    )


def lookup_latest_forecasts(
    requests: DataFrame, forecast_log: DataFrame
) -> LookupResult:
    """Return all slots of the latest forecast per requested name. Same-name cities tied on issue time are all kept."""
    columns = (
        "city_name",
        "forecast_id",
        "country_code",
        "forecast_time",
        "temperature",
        "weather_main",
        "pop",
    )
    columns += ("wind_speed", "extracted_at")
    max_extracted_at = F.max("extracted_at").alias("extracted_at")
    latest_issues = materialize(
        _explode_scopes(forecast_log).groupBy(*CITY_JOIN_KEYS).agg(max_extracted_at)
    )
    joined = _look_up(requested_names(requests), latest_issues)
    join_keys = [*CITY_JOIN_KEYS, "extracted_at"]
    slots = prefilter_by_keys(
        _explode_scopes(forecast_log.select(*columns)), joined, join_keys
    ).distinct()
    matched = salted_join(
        joined.filter("is_known"), slots, join_keys, spread_by=["request_id"]
    )
    return LookupResult(
        matched.select("request_id", *columns), _get_unmatched_requests(joined)
    )


def geocode_cities(requests: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Return up to ``max_matches`` places (1 if null) for each requested name, ranked by ascending id.

    Places get a global row number ordered by name, scope and id, and each request joins only on the row numbers it
    needs. For very common names, this avoids both a single-task sort and a many-to-many join with the requests.
    """
    places = _explode_scopes(gazetteer.filter(all_not_null("latitude", "longitude")))
    places = with_global_row_number(places, *CITY_JOIN_KEYS, "id")
    row_ranges = places.groupBy(*CITY_JOIN_KEYS).agg(
        F.min("position").alias("first"), count("*").alias("available")
    )
    match_count = least(coalesce("max_matches", lit(1)), col("available")).cast("int")
    ranks = when(match_count > 0, sequence(lit(1), match_count))
    matches = (
        _look_up(requested_names(requests), row_ranges)
        .filter("is_known")
        .withColumn("match_rank", explode(ranks))
    )
    matches = matches.select(
        "request_id",
        "match_rank",
        (col("first") + col("match_rank") - 1).alias("position"),
    )
    return salted_join(matches, places, ["position"], spread_by=["request_id"]).select(
        "request_id",
        "city_name",
        "match_rank",
        "id",
        "country_code",
        "latitude",
        "longitude",
    )


def _explode_scopes(df: DataFrame) -> DataFrame:
    scopes = array(lit(ANY_COUNTRY), nullif("country_code", lit(ANY_COUNTRY)))
    return df.withColumn("scope", explode(scopes)).filter(all_not_null(*CITY_JOIN_KEYS))


def _look_up(requests: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join requests to a lookup table with one row per name and scope, setting ``is_known`` on matches."""
    return broadcast_or_salted_join(
        requests,
        lookup_df.withColumn("is_known", lit(True)),
        CITY_JOIN_KEYS,
        ["request_id"],
        "left",
    )


def _get_unmatched_requests(joined: DataFrame) -> DataFrame:
    country = nullif("scope", lit(ANY_COUNTRY)).alias("country_code")
    return joined.filter("is_known IS NULL").select("request_id", "city_name", country)
