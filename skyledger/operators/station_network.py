"""Spatial analysis of station records: missing-value imputation, global anomalies and soil water balance.

As in ``climate``, records without a value count as missing, and a station has at most one row per calendar day.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    array,
    array_append,
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    dayofyear,
    element_at,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    radians,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    tan,
    when,
)

from skyledger.functions.geo import normalize_longitude
from skyledger.functions.numbers import clamp
from skyledger.functions.time import year_and_month
from skyledger.operators.climate import (
    MONTH_MIN_RECORDS,
    SERIES_KEY,
    pivot_station_days,
)
from skyledger.operators.joins import salted_join
from skyledger.operators.keys import first_per_key, union_batches
from skyledger.operators.neighbours import NeighbourSearch
from skyledger.operators.places import (
    COORDINATE_COLUMNS,
    join_positions_within_radius,
    get_station_positions,
)
from skyledger.session import materialize

CELL_DEGREES = 5
SOIL_CAPACITY_MM = 100.0


def impute_station_series(
    records: DataFrame,
    inventory: DataFrame,
    datatypes: Sequence[str] = ("TMAX", "TMIN"),
    num_neighbours: int = 5,
    max_km: float = 500.0,
    min_overlap_days: int = 30,
) -> DataFrame:
    """Impute ``value`` for missing dates between each series' first and last record, flagging them ``is_estimated``.

    Neighbours are the nearest stations with the same datatype. A neighbour's offset is the mean difference between
    the two series, given at least ``min_overlap_days`` shared dates. The estimate is the mean of value plus offset
    over the ``neighbour_count`` neighbours observed that day, or null if there are none. Only observed values are
    used as inputs, never other estimates.
    """
    daily = pivot_station_days(records, *datatypes).toDF(
        "station_id", "date", *datatypes
    )
    observed = materialize(
        daily.unpivot(
            ["station_id", "date"], list(datatypes), "datatype", "value"
        ).dropna()
    )
    series = materialize(
        observed.groupBy(*SERIES_KEY).agg(
            F.min("date").alias("since"), F.max("date").alias("until")
        )
    )
    pairs = _find_nearest_stations(
        series.join(get_station_positions(inventory), "station_id"),
        num_neighbours,
        max_km,
    )
    neighbour_values = observed.withColumnsRenamed(
        {"station_id": "neighbour", "value": "their_value"}
    )
    pair_values = salted_join(
        materialize(pairs),
        neighbour_values,
        ["neighbour", "datatype"],
        spread_by=["station_id"],
    )
    aligned = pair_values.filter("date BETWEEN since AND until").join(
        observed, [*SERIES_KEY, "date"], "left"
    )

    pair_window = Window.partitionBy(*SERIES_KEY, "neighbour")
    difference = col("value") - col("their_value")
    offset = when(
        count(difference).over(pair_window) >= min_overlap_days,
        avg(difference).over(pair_window),
    )
    estimates = aligned.withColumn("guess", col("their_value") + offset).filter(
        "value IS NULL"
    )
    date_spine = series.select(
        *SERIES_KEY, explode(sequence("since", "until")).alias("date")
    )
    return (
        union_batches(
            [date_spine, observed, estimates.select(*SERIES_KEY, "date", "guess")]
        )
        .groupBy(*SERIES_KEY, "date")
        .agg(
            coalesce(F.max("value"), avg("guess")).alias("value"),
            F.max("value").isNull().alias("is_estimated"),
            count("guess").cast("int").alias("neighbour_count"),
        )
    )


def compute_global_anomalies(
    records: DataFrame, inventory: DataFrame, last_normal_year: int
) -> DataFrame:
    """Compute monthly temperature anomalies for the "north", "south" and "global" regions.

    A station's anomaly is its departure from its own normal for that calendar month, which requires two years of data.
    Stations are averaged within grid cells and cells are weighted by area, so dense clusters are not overrepresented.
    """
    monthly = (
        pivot_station_days(records, "TMAX", "TMIN")
        .dropna()
        .groupBy("station_id", *year_and_month())
        .agg(
            avg((col("tmax") + col("tmin")) / 2).alias("mean"),
            count("*").alias("day_count"),
        )
        .filter(col("day_count") >= MONTH_MIN_RECORDS)
    )
    baseline = when(col("year") <= last_normal_year, col("mean"))
    month_window = Window.partitionBy("station_id", "month")
    normal = when(
        count(baseline).over(month_window) >= 2, avg(baseline).over(month_window)
    )
    south_edge = least(
        floor(col("latitude") / CELL_DEGREES) * CELL_DEGREES, lit(90 - CELL_DEGREES)
    )
    cells = (
        monthly.withColumn("anomaly", col("mean") - normal)
        .dropna()
        .join(get_station_positions(inventory), "station_id")
        .groupBy(
            south_edge.alias("south"),
            floor(normalize_longitude(col("longitude")) / CELL_DEGREES),
            "year",
            "month",
        )
        .agg(avg("anomaly").alias("anomaly"), count("*").alias("station_count"))
    )
    regions = array(when(col("south") >= 0, "north").otherwise("south"), lit("global"))
    area_weight = cos(radians(col("south") + CELL_DEGREES / 2))
    return (
        cells.withColumn("region", explode(regions))
        .groupBy("region", "year", "month")
        .agg(
            F.sum("station_count").alias("station_count"),
            count("*").alias("cell_count"),
            (F.sum(area_weight * col("anomaly")) / F.sum(area_weight)).alias("anomaly"),
        )
    )


def soil_water_balance(
    records: DataFrame, inventory: DataFrame, capacity: float = SOIL_CAPACITY_MM
) -> DataFrame:
    """Compute evaporative demand, runoff, irrigation and remaining soil water in mm, per station and month.

    The soil starts at ``capacity``. Each day with PRCP, TMAX and TMIN adds precipitation and subtracts demand. Any
    excess over ``capacity`` is runoff, and any deficit is irrigation. State carries over missing days and year ends.
    """
    latitudes = inventory.filter(col("latitude").between(-90, 90)).groupBy("station_id")
    daily = pivot_station_days(records, "PRCP", "TMAX", "TMIN").filter(
        "prcp IS NOT NULL AND tmin <= tmax"
    )
    daily = daily.join(latitudes.agg(F.min("latitude").alias("latitude")), "station_id")
    day_struct = struct("date", "prcp", _reference_evapotranspiration().alias("demand"))
    monthly = daily.groupBy("station_id", *year_and_month()).agg(
        sort_array(collect_list(day_struct)).alias("days")
    )
    month_struct = struct("year", "month", "days")
    history = monthly.groupBy("station_id").agg(
        sort_array(collect_list(month_struct)).alias("months")
    )

    def build_balance(
        demand: Column, runoff: Column, irrigation: Column, soil: Column
    ) -> Column:
        amounts = {
            "demand_mm": demand,
            "runoff_mm": runoff,
            "irrigation_mm": irrigation,
            "soil_mm": soil,
        }
        return struct(
            *[
                lit(amount).cast("double").alias(name)
                for name, amount in amounts.items()
            ]
        )

    def accumulate_day(acc: Column, day: Column) -> Column:
        level = acc.soil_mm + day.prcp - day.demand
        runoff = greatest(level - capacity, lit(0.0))
        irrigation = greatest(-level, lit(0.0))
        totals = (
            acc.demand_mm + day.demand,
            acc.runoff_mm + runoff,
            acc.irrigation_mm + irrigation,
        )
        return build_balance(*totals, clamp(level, 0.0, capacity))

    def accumulate_month(acc: Column, month: Column) -> Column:
        opening_balance = build_balance(0, 0, 0, element_at(acc, -1).soil_mm)
        return array_append(acc, aggregate(month.days, opening_balance, accumulate_day))

    balances = F.slice(
        aggregate("months", array(build_balance(0, 0, 0, capacity)), accumulate_month),
        2,
        size("months"),
    )
    exploded = history.select(
        "station_id", inline(arrays_zip("months", balances.alias("balances")))
    )
    day_count = size("months.days").alias("day_count")
    return exploded.select(
        "station_id", "months.year", "months.month", day_count, "balances.*"
    )


def _reference_evapotranspiration() -> Column:
    """Compute Hargreaves evapotranspiration in mm per day, with extraterrestrial radiation as in FAO Paper 56."""
    latitude = radians("latitude")
    day_angle = 2 * math.pi * dayofyear("date") / 365
    declination = 0.409 * sin(day_angle - 1.39)
    sunset_angle = acos(clamp(-tan(latitude) * tan(declination), -1.0, 1.0))
    exposure = sunset_angle * sin(latitude) * sin(declination) + cos(latitude) * cos(
        declination
    ) * sin(sunset_angle)
    radiation = 15.335 * (1 + 0.033 * cos(day_angle)) * exposure
    tmax, tmin = col("tmax"), col("tmin")
    return greatest(
        0.0023 * radiation * ((tmax + tmin) / 2 + 17.8) * sqrt(tmax - tmin), lit(0.0)
    )


def _find_nearest_stations(series: DataFrame, k: int, max_km: float) -> DataFrame:
    """Return one row per series and ``neighbour``. Distances are rounded to millimetres; ties go to the smaller ID."""
    series = materialize(series)
    candidates = series.select(
        "datatype", col("station_id").alias("neighbour"), *COORDINATE_COLUMNS
    )
    candidates = first_per_key(
        candidates, ["datatype", *COORDINATE_COLUMNS], ["neighbour"], k + 1
    )
    pairs = join_positions_within_radius(
        series,
        candidates,
        NeighbourSearch(3, SERIES_KEY, ["datatype"], wanted=k + 1),
        max_km,
    )
    pairs = pairs.filter("station_id != neighbour").withColumn(
        "distance_km", F.round("distance_km", 6)
    )
    return first_per_key(pairs, SERIES_KEY, ["distance_km", "neighbour"], k).drop(
        *COORDINATE_COLUMNS, "distance_km"
    )
