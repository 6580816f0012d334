"""Query the station catalog and process station record requests in bulk."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
)

from skyledger.functions.time import date_lit, days_before, month_index
from skyledger.operators.joins import (
    broadcast_or_salted_join,
    salted_join,
    prefilter_by_keys,
)
from skyledger.operators.keys import first_per_key, get_latest_records
from skyledger.session import materialize

# The daily summaries dataset, the default summary datatypes, and the default length of a request's date range.
DAILY_DATASET = "GHCND"
SUMMARY_DATATYPES = ("TMAX", "TMIN", "PRCP", "SNOW")
DEFAULT_RANGE_DAYS = 30

RECORD_FIELDS = ("station_id", "date", "datatype", "value", "attributes")
STATION_MONTH_KEY = ["station_id", "month"]


def list_datasets(inventory: DataFrame, limit: int = 1000) -> DataFrame:
    """Return the first ``limit`` datasets by ID, with their station counts."""
    return _aggregate_and_limit(inventory, "dataset_id", limit, _station_count())


def list_data_categories(
    inventory: DataFrame, dataset_id: str = DAILY_DATASET, limit: int = 1000
) -> DataFrame:
    """Return the first ``limit`` data categories of a dataset, with their datatypes."""
    return _aggregate_and_limit(
        inventory.filter(col("dataset_id") == dataset_id),
        "category_id",
        limit,
        _collect_datatypes(),
    )


def list_stations(
    inventory: DataFrame,
    dataset_id: str = DAILY_DATASET,
    location_id: str | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return a dataset's first ``limit`` stations with their names and datatypes, optionally filtered by location."""
    filtered = inventory.filter(col("dataset_id") == dataset_id)
    if location_id is not None:
        filtered = filtered.filter(col("location_id") == location_id)
    return _aggregate_and_limit(
        filtered,
        "station_id",
        limit,
        F.min("station_name").alias("station_name"),
        _collect_datatypes(),
    )


def list_locations(
    inventory: DataFrame, dataset_id: str = DAILY_DATASET, limit: int = 1000
) -> DataFrame:
    """Return the first ``limit`` locations of a dataset, with their station counts."""
    return _aggregate_and_limit(
        inventory.filter(col("dataset_id") == dataset_id),
        "location_id",
        limit,
        _station_count(),
    )


def select_climate_data(
    requests: DataFrame,
    log: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    limit: int | None = None,
) -> DataFrame:
    """Return the latest revision of records matching each request's dataset, dates, station, location and datatypes.

    The inventory maps stations to datasets and locations. The dataset defaults to ``DAILY_DATASET``, the end date to
    the date of ``as_of``, and the start date to 30 days before ``as_of``, regardless of the end date. A ``limit``
    keeps only each request's first records, by date.
    """
    requests = requests.withColumn(
        "dataset_id", coalesce("dataset_id", lit(DAILY_DATASET))
    )
    matches_datatype = _has_no_datatype_filter() | array_contains(
        "datatypes", col("datatype")
    )
    records = _join_requests_to_records(requests, log, inventory, as_of).filter(
        matches_datatype
    )
    return _limit_records_per_batch(records, ["request_id"], limit)


def select_daily_summaries(
    requests: DataFrame,
    log: DataFrame,
    inventory: DataFrame,
    as_of: datetime,
    limit: int | None = None,
) -> DataFrame:
    """For each request with a location, return one batch of that location's daily records per requested datatype.

    ``type_index`` is the datatype's index in the list, so listing one twice returns its records twice. A null or empty
    list defaults to ``SUMMARY_DATATYPES``. Dates default as in ``select_climate_data``; ``limit`` applies per batch.
    """
    requests = requests.filter(col("location_id").isNotNull()).withColumns(
        {
            "dataset_id": lit(DAILY_DATASET),
            "station_id": lit(None).cast("string"),
            "datatypes": when(
                _has_no_datatype_filter(), lit(list(SUMMARY_DATATYPES))
            ).otherwise(col("datatypes")),
        }
    )
    records = _join_requests_to_records(requests, log, inventory, as_of)
    batches = records.select("*", posexplode("datatypes").alias("type_index", "wanted"))
    return _limit_records_per_batch(
        batches.filter("wanted = datatype"),
        ["request_id", "type_index", "location_id"],
        limit,
    )


def _limit_records_per_batch(
    records: DataFrame, batch_key: list[str], limit: int | None
) -> DataFrame:
    records = records.select(*batch_key, *RECORD_FIELDS)
    return (
        records
        if limit is None
        else first_per_key(
            records, batch_key, ["date", "station_id", "datatype"], limit
        )
    )


def _join_requests_to_records(
    requests: DataFrame, log: DataFrame, inventory: DataFrame, as_of: datetime
) -> DataFrame:
    """Join requests to records by station and date range.

    The date range is clipped to the station's coverage and exploded into months. This turns the range join into an
    equi-join on station and month, so a request joins only to the months it overlaps.
    """
    log = log.withColumn("month", month_index("date"))
    coverage = log.groupBy("station_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    start = coalesce("start_date", date_lit(days_before(as_of, DEFAULT_RANGE_DAYS)))
    end = coalesce("end_date", date_lit(days_before(as_of, 0)))
    keyed_requests = requests.withColumn(
        "scope", _scope_join_key(col("location_id"), col("station_id"))
    ).drop("station_id")
    ranges = broadcast_or_salted_join(
        _explode_station_scopes(inventory, coverage),
        keyed_requests,
        ["scope"],
        spread_by=["station_id"],
    )
    ranges = ranges.withColumns(
        {
            "start_date": greatest(start, "first_date"),
            "end_date": least(end, "last_date"),
        }
    )
    months = sequence(month_index("start_date"), month_index("end_date"))
    month = explode(when(col("start_date") <= col("end_date"), months)).alias("month")
    request_months = materialize(
        ranges.select(
            "request_id",
            "location_id",
            "datatypes",
            "start_date",
            "end_date",
            "station_id",
            month,
        )
    )
    records = get_latest_records(
        prefilter_by_keys(log, request_months, STATION_MONTH_KEY)
    ).select("month", *RECORD_FIELDS)
    joined = salted_join(
        request_months, records, STATION_MONTH_KEY, spread_by=["request_id"]
    )
    return joined.filter("date BETWEEN start_date AND end_date")


def _scope_join_key(location: Column, station: Column) -> Column:
    """Build a join key from dataset, location and station. Nulls inside a struct compare equal and represent "any"."""
    return struct(
        "dataset_id", location.alias("location_id"), station.alias("station_id")
    )


def _explode_station_scopes(inventory: DataFrame, coverage: DataFrame) -> DataFrame:
    """Return each station's ``coverage`` row once for every scope that includes the station."""
    wildcard = lit(None).cast("string")
    scopes = [
        _scope_join_key(location, station)
        for location in (col("location_id"), wildcard)
        for station in (col("station_id"), wildcard)
    ]
    station_scopes = inventory.select(
        explode(array(*scopes)).alias("scope"), "station_id"
    ).distinct()
    return station_scopes.join(coverage, "station_id")


def _has_no_datatype_filter() -> Column:
    return coalesce(array_size("datatypes"), lit(0)) == 0


def _aggregate_and_limit(
    inventory: DataFrame, key: str, limit: int, *agg_exprs: Column
) -> DataFrame:
    return (
        inventory.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(*agg_exprs)
        .orderBy(key)
        .limit(limit)
    )


def _station_count() -> Column:
    return count_distinct("station_id").alias("station_count")


def _collect_datatypes() -> Column:
    """Collect the sorted, distinct datatypes. Their cardinality is fixed, so the set stays small as stations grow."""
    return sort_array(collect_set("datatype")).alias("datatypes")
