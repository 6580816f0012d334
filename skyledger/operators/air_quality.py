"""Daily air quality aggregates from the provider's air pollution payloads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    from_json,
    lit,
    posexplode_outer,
    to_date,
    to_json,
    transform,
)

from skyledger.functions.json_fields import (
    STRICT_JSON_OPTIONS,
    build_json_schema,
    build_struct_sql,
)
from skyledger.functions.json_values import (
    allow_duplicate_keys,
    get_array_elements,
    parse_object,
)
from skyledger.operators.keys import first_per_key
from skyledger.operators.layouts import AIR_QUALITY_FIELDS
from skyledger.session import materialize


def with_air_items(air_payloads: DataFrame) -> DataFrame:
    """Parse the body's list into an ``items`` array of ``dt``, ``aqi`` and ``pm2_5``. Invalid values become null."""
    allow_duplicate_keys(air_payloads.sparkSession)
    items = get_array_elements(parse_object(col("body")), "list")
    parsed = transform(
        items,
        lambda item: from_json(
            to_json(item), build_json_schema(AIR_QUALITY_FIELDS), STRICT_JSON_OPTIONS
        ),
    )
    typed = expr(
        f"transform(items, item -> {build_struct_sql(AIR_QUALITY_FIELDS, 'item')})"
    )
    return air_payloads.withColumn("items", parsed).withColumn("items", typed)


def get_latest_air_samples(air_payloads: DataFrame) -> DataFrame:
    """Return the most recently fetched sample per site and timestamp, skipping items with no timestamp or AQI."""
    # An inner explode would make Catalyst infer a non-empty array filter that parses each body a second time.
    exploded = posexplode_outer("items").alias("item_index", "item")
    samples = (
        with_air_items(air_payloads)
        .select("id", "extracted_at", "payload_id", exploded)
        .select("*", "item.*")
    )
    valid_samples = samples.filter("dt IS NOT NULL AND aqi IS NOT NULL")
    latest_samples = first_per_key(
        valid_samples, ["id", "dt"], ["-extracted_at", "-payload_id", "item_index"]
    )
    return latest_samples.select("id", "dt", "aqi", "pm2_5")


def air_quality_daily(air_payloads: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the maximum AQI, mean PM2.5 and mean wind speed (which affects dispersion) per site and day."""
    date = to_date("dt")
    daily_air = materialize(
        get_latest_air_samples(air_payloads)
        .groupBy("id", date.alias("date"))
        .agg(
            count("*").alias("sample_count"),
            F.max("aqi").alias("max_aqi"),
            avg("pm2_5").alias("avg_pm2_5"),
        )
    )
    min_date, max_date = daily_air.agg(F.min("date"), F.max("date")).first()
    readings_in_range = readings.filter(date.between(lit(min_date), lit(max_date)))
    daily_wind = readings_in_range.groupBy("id", date.alias("date")).agg(
        avg("wind_speed").alias("avg_wind_speed")
    )
    return daily_air.join(daily_wind, ["id", "date"], "left")
