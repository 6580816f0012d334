"""Data quality checks for readings, provider documents and station records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    avg,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    datediff,
    flatten,
    inline,
    is_variant_null,
    lit,
    max_by,
    split_part,
    struct,
    transform,
    when,
)

from skyledger.functions.json_values import members
from skyledger.functions.logic import all_of, all_not_null, any_of
from skyledger.functions.measures import VALID_RANGES, is_plausible
from skyledger.operators.daily import group_by_city_day
from skyledger.operators.documents import parse_json_objects
from skyledger.operators.joins import (
    broadcast_or_salted_join,
    salted_join,
    prefilter_by_keys,
)
from skyledger.operators.keys import first_per_key
from skyledger.schemas import CITY, READING_KEY, STATION_VALUE_KEY
from skyledger.session import materialize

DUPLICATE_KEY_RULE = "repeated_key"
# A rule passes if at most one row in this many fails it.
ROWS_PER_TOLERATED_FAILURE = 100


def get_row_rules() -> dict[str, Column]:
    """Return the failure condition for each row-level rule. Nulls fail only the first three rules."""
    return {
        "missing_city": ~all_not_null(*CITY),
        "missing_temperature": col("temperature").isNull(),
        "missing_condition": col("weather_main").isNull(),
        "temperature_range": ~is_plausible("temperature"),
        "humidity_range": ~is_plausible("humidity"),
        "pressure_range": ~is_plausible("pressure"),
        "negative_wind": ~is_plausible("wind_speed"),
        "min_above_max": col("temp_min") > col("temp_max"),
        "observed_after_fetch": col("dt") > col("extracted_at"),
    }


def build_quality_report(log: DataFrame) -> DataFrame:
    """Count failed rows per rule. A rule passes if at most 1% of all fetched rows fail it."""
    rules = get_row_rules()
    key_counts = log.groupBy(*READING_KEY).agg(
        count("*").alias("total_rows"),
        *[count_if(condition).alias(rule) for rule, condition in rules.items()]
    )
    rule_names = [*rules, DUPLICATE_KEY_RULE]
    key_counts = key_counts.withColumn(DUPLICATE_KEY_RULE, col("total_rows") - 1)
    totals = key_counts.agg(
        *[
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("total_rows", *rule_names)
        ]
    )
    passed = col("failed_rows") * ROWS_PER_TOLERATED_FAILURE <= col("total_rows")
    report = totals.unpivot("total_rows", rule_names, "rule", "failed_rows")
    return report.select("rule", "total_rows", "failed_rows", passed.alias("passed"))


def get_failed_readings(log: DataFrame) -> DataFrame:
    """Return the fetched rows that fail any rule, with the failed rule names in ``rules``.

    Every fetch of a duplicate key is included. Exact duplicates are returned once, with their count in ``copies``.
    """
    duplicate_keys = materialize(
        log.groupBy(*READING_KEY)
        .agg((count("*") > 1).alias(DUPLICATE_KEY_RULE))
        .filter(DUPLICATE_KEY_RULE)
    )
    fails_row_rule = coalesce(any_of(get_row_rules().values()), lit(False))
    candidates = log.filter(fails_row_rule).union(
        prefilter_by_keys(log.filter(~fails_row_rule), duplicate_keys, READING_KEY)
    )
    distinct_rows = candidates.groupBy(*log.columns).agg(count("*").alias("copies"))
    flagged = broadcast_or_salted_join(
        distinct_rows,
        duplicate_keys,
        READING_KEY,
        spread_by=["extracted_at"],
        how="left",
    )
    rules = {**get_row_rules(), DUPLICATE_KEY_RULE: col(DUPLICATE_KEY_RULE)}
    failed_rules = array_compact(
        array(*[when(condition, rule) for rule, condition in rules.items()])
    )
    return flagged.filter(any_of(rules.values())).select(
        *distinct_rows.columns, failed_rules.alias("rules")
    )


def is_sound() -> Column:
    """Return a predicate for valid readings: all measures are present, plausible and consistent."""
    return (
        all_of(is_plausible(measure) for measure in VALID_RANGES)
        & (col("temp_min") <= col("temp_max"))
        & col("weather_main").isNotNull()
        & (col("dt") <= col("extracted_at"))
    )


def daily_quality_scores(readings: DataFrame) -> DataFrame:
    """Compute the fraction of valid readings and their mean temperature per city and day."""
    return group_by_city_day(readings.withColumn("is_sound", is_sound())).agg(
        count("*").alias("record_count"),
        count_if("is_sound").alias("sound_count"),
        (count_if("is_sound") / count("*")).alias("data_quality_score"),
        avg(when(col("is_sound"), col("temperature"))).alias("sound_avg_temperature"),
    )


def site_name_variants(readings: DataFrame) -> DataFrame:
    """Return each site's alternative spellings alongside its canonical name.

    Cities are identified by exact string match, so each variant is treated as a separate city. The canonical name
    is the most frequent one, with ties broken in ascending sort order.
    """
    name_counts = (
        readings.filter(all_not_null(*CITY))
        .groupBy("id", *CITY)
        .agg(
            count("*").alias("reading_count"),
            F.min("dt").alias("first_seen"),
            F.max("dt").alias("last_seen"),
        )
    )
    name_counts = materialize(name_counts)
    canonical = first_per_key(name_counts, ["id"], ["-reading_count", *CITY]).select(
        "id", *CITY
    )
    joined = salted_join(
        name_counts,
        canonical.toDF("id", "usual_city_name", "usual_country_code"),
        ["id"],
        spread_by=CITY,
    )
    return joined.filter(
        "city_name != usual_city_name OR country_code != usual_country_code"
    )


def compute_field_completeness(payloads: DataFrame) -> DataFrame:
    """Compute the fraction of JSON objects with a non-null value, per ``kind`` and field.

    Covers top-level keys and keys nested one level deep, named ``parent.key``. No schema is assumed,
    so fields added by a provider are also reported.
    """

    def build_field_entry(name: Column, value: Column) -> Column:
        return struct(name.alias("field"), (~is_variant_null(value)).alias("is_filled"))

    def flatten_field(parent: Column) -> Column:
        children = transform(
            members(parent.value),
            lambda child: build_field_entry(
                concat_ws(".", parent.key, child.key), child.value
            ),
        )
        return array_append(
            coalesce(children, array()), build_field_entry(parent.key, parent.value)
        )

    # Add a sentinel with a null field name to each document to count documents in the same pass.
    sentinel = struct(
        lit(None).cast("string").alias("field"), lit(True).alias("is_filled")
    )
    fields = array_append(
        array_distinct(flatten(transform(members(col("json")), flatten_field))),
        sentinel,
    )
    counts = (
        parse_json_objects(payloads)
        .select("kind", inline(fields))
        .groupBy("kind", "field")
    )
    counts = materialize(counts.agg(count_if("is_filled").alias("filled_count")))
    # There is one total per kind, so they can be broadcast.
    totals = counts.filter("field IS NULL").select(
        "kind", col("filled_count").alias("document_count")
    )
    fill_rate = (col("filled_count") / col("document_count")).alias("filled_share")
    field_counts = counts.filter("field IS NOT NULL").join(broadcast(totals), "kind")
    return field_counts.select(
        "kind", "field", "document_count", "filled_count", fill_rate
    )


def station_record_quality(log: DataFrame) -> DataFrame:
    """Compute coverage and counts of quality-flagged and revised days per station and datatype."""
    is_flagged = split_part("attributes", lit(","), lit(2)) != ""
    records = log.groupBy(*STATION_VALUE_KEY).agg(
        max_by("value", "extracted_at").alias("value"),
        max_by(is_flagged, "extracted_at").alias("is_flagged"),
        (F.min("value") < F.max("value")).alias("is_revised"),
    )
    return records.groupBy("station_id", "datatype").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("value").alias("value_days"),
        (count("value") / (datediff(F.max("date"), F.min("date")) + 1)).alias(
            "coverage"
        ),
        count_if("is_flagged").alias("flagged_days"),
        count_if("is_revised").alias("revised_days"),
    )
