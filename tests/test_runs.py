"""Tests for scheduled jobs: outputs, crash recovery and idempotency."""

from datetime import date, timedelta

import pytest
from pyspark.errors import AnalysisException

from skyledger import schemas
from skyledger.operators import documents
from skyledger.plans import analytics_layer, clean_layer, reports, runs
from skyledger.sources.catalog import query_layers
from skyledger.sources.inputs import Inputs
from tests import builders
from tests.builders import (
    NOON,
    at,
    climate_document,
    climate_item,
    current_document,
    make_df,
    hours,
    payloads,
    reading,
)
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_tuples,
    stopping_before_write_to,
)


def store_readings(store, *rows):
    store.readings.replace(make_df(store.spark, "weather_current", rows))


def build_days(store, *rows):
    clean_layer.build_daily(store, make_df(store.spark, "weather_current", rows), NOON)


def make_weather_payloads(spark):
    forecast = builders.forecast_document(builders.weather_measurements())
    return payloads(spark, "current", current_document(), None).union(
        payloads(spark, "forecast", forecast)
    )


@pytest.mark.parametrize(
    "spec",
    [
        schemas.QUARANTINE,
        schemas.READINGS,
        schemas.FORECASTS,
        schemas.DAILY,
        schemas.PROCESSED_PAYLOADS,
    ],
    ids=lambda spec: spec.name,
)
def test_hourly_run_recovers_from_crash_on_retry(spark, store, spec):
    store.initialize()
    with stopping_before_write_to(spec), pytest.raises(SimulatedCrash):
        runs.run_weather_ingestion(store, make_weather_payloads(spark), NOON)
    runs.run_weather_ingestion(store, make_weather_payloads(spark), NOON)
    tables = (store.archive, store.quarantine, store.readings, store.forecasts)
    assert [table.read().count() for table in tables] == [3, 1, 1, 1]
    assert to_tuples(store.daily.read(), "record_count", "avg_temperature") == [
        (1, 10.5)
    ]


def test_hourly_run_ingests_landed_payloads_without_recomputing_past_days(spark, store):
    next_day = NOON + hours(24)
    late_payload_df = payloads(
        spark, "current", current_document(id=2), first_id=7, landed_at=next_day
    )
    payloads_df = make_weather_payloads(spark).union(late_payload_df)
    runs.run_weather_ingestion(store, payloads_df, NOON)
    assert store.readings.read().count() == 1
    runs.run_weather_ingestion(store, payloads_df, next_day)
    runs.run_weather_ingestion(store, payloads_df, NOON)
    assert (store.readings.read().count(), store.archive.read().count()) == (2, 4)
    assert to_tuples(store.daily.read(), "date", "record_count", "created_at") == [
        (NOON.date(), 1, NOON)
    ]
    assert to_tuples(
        clean_layer.recompute_late_days(store, next_day), "count_before", "count_after"
    ) == [(1, 2)]


def test_daily_run_loads_only_recent_summaries_for_location(spark, store):
    build_days(store, reading())
    items = [
        climate_item(day)
        for day in ("2025-02-09", "2025-02-10", "2025-03-12", "2025-03-13")
    ]
    items += [
        climate_item(datatype="AWND"),
        climate_item(date="2025-03-12T06:00:00", value=99),
    ]
    other_location_doc = climate_document(climate_item(), location_id="CITY:1")
    payloads_df = payloads(
        spark,
        "climate",
        climate_document(*items, location_id="FIPS:UK"),
        other_location_doc,
        None,
    )
    with stopping_before_write_to(schemas.QUARANTINE), pytest.raises(SimulatedCrash):
        runs.run_climate_analysis(store, payloads_df, NOON)
    runs.run_climate_analysis(store, payloads_df, NOON)
    expected = [
        (date(2025, 2, 10), 5.0),
        (date(2025, 3, 12), 5.0),
        (date(2025, 3, 12), 99.0),
    ]
    assert_same_rows(store.records.read().select("date", "value"), expected)
    assert [
        table.read().count()
        for table in (store.archive, store.quarantine, store.trends)
    ] == [3, 1, 1]


def test_daily_run_skips_only_documents_fully_processed_for_location(
    spark, store, monkeypatch
):
    original_parse, parsed_ids = documents.parse, []

    def recording_parse(payloads_df, kind):
        parsed_ids.append(sorted(row.payload_id for row in payloads_df.collect()))
        return original_parse(payloads_df, kind)

    monkeypatch.setattr(documents, "parse", recording_parse)
    locations = ("FIPS:UK", "CITY:1", "FIPS:UK")
    bodies = [
        climate_document(climate_item(station=f"S{n}"), location_id=location)
        for n, location in enumerate(locations)
    ]
    with stopping_before_write_to(schemas.SUMMARIZED_PAYLOADS), pytest.raises(
        SimulatedCrash
    ):
        runs.run_climate_analysis(store, payloads(spark, "climate", *bodies[:2]), NOON)
    for batch, location in (
        (bodies[:2], "FIPS:UK"),
        (bodies, "FIPS:UK"),
        (bodies, "CITY:1"),
    ):
        runs.run_climate_analysis(
            store, payloads(spark, "climate", *batch), NOON, location
        )
    assert parsed_ids == [[1, 2], [1, 2], [3], [1, 2, 3]]
    assert (store.records.read().count(), store.archive.read().count()) == (3, 3)


def test_daily_run_refreshes_analytics_without_station_records(spark, store):
    build_days(store, reading())
    runs.run_climate_analysis(store, payloads(spark, "climate"), NOON)
    expected = [
        ("climate_data", 0, None),
        ("temperature_trends", 1, 10.0),
        ("weather_patterns", 1, 10.0),
    ]
    assert_same_rows(reports.compute_climate_run_totals(store), expected)


def test_rebuild_prefers_logged_readings_and_recovers_from_crash_between_layers(
    spark, store, tmp_path
):
    logged_rows = [reading(extracted_at=NOON + hours(5))] * 2
    payload_rows = builders.payload_rows(
        "current", current_document(temp=1.0), current_document(id=2, temp=20.0)
    )
    inputs = Inputs(
        spark,
        builders.write_inputs(
            tmp_path / "inputs",
            weather_current=logged_rows,
            current_payloads=payload_rows,
        ),
    )
    store.initialize()
    with stopping_before_write_to(schemas.DAILY), pytest.raises(SimulatedCrash):
        runs.rebuild_all_layers(store, inputs, NOON)
    runs.rebuild_all_layers(store, inputs, NOON)
    assert [table.read().count() for table in store.layer_tables()] == [
        2,
        0,
        0,
        1,
        1,
        1,
    ]
    assert to_tuples(store.trends.read(), "avg_temperature") == [(15.0,)]


def test_recompute_updates_only_days_with_late_readings(store):
    on_time_rows = [
        reading(),
        reading(id=2, city_name="Brom"),
        reading(NOON - hours(24)),
    ]
    late_fields = {"extracted_at": at("2025-03-13T00:00"), "temperature": 20.0}
    build_days(store, *on_time_rows)
    store_readings(
        store,
        *on_time_rows,
        reading(NOON + hours(1), **late_fields),
        reading(NOON - hours(48), **late_fields),
    )
    recomputed_at = NOON + hours(24)
    report_df = (
        clean_layer.recompute_late_days(store, recomputed_at)
        .orderBy("date")
        .drop(*schemas.CITY_DAY)
    )
    assert to_tuples(report_df) == [(0, 1, None, 20.0), (1, 2, 10.0, 15.0)]
    timestamps = to_tuples(
        store.daily.read().orderBy("date", "city_name"), "created_at"
    )
    assert timestamps == [(recomputed_at,), (NOON,), (recomputed_at,), (NOON,)]
    assert clean_layer.recompute_late_days(store, recomputed_at).isEmpty()


def test_expiry_splits_at_retention_cutoff_and_recovers_from_crash(store):
    rows = [reading(at(day)) for day in ("2023-02-01", "2023-03-11", "2023-03-12")]
    store_readings(store, *rows)
    build_days(store, *rows)
    with stopping_before_write_to(schemas.DAILY), pytest.raises(SimulatedCrash):
        clean_layer.expire_daily(store, NOON)
    assert store.daily.read().count() == 3
    for _ in range(2):
        clean_layer.expire_daily(store, NOON)
    assert_same_rows(
        reports.summarize_retention_by_month(store), [(2023, 2, 0, 1), (2023, 3, 1, 1)]
    )
    assert store.readings.read().count() == 3
    assert clean_layer.get_retention_cutoff(at("2024-02-29")) == date(2022, 2, 28)


@pytest.mark.parametrize(("whole_months", "december"), [(False, 20.0), (True, 10.0)])
def test_trend_refresh_preserves_older_months(store, whole_months, december):
    temperatures_by_day = {"2024-11-30": 5.0, "2024-12-11": 0.0, "2024-12-12": 20.0}
    build_days(
        store,
        *[
            reading(at(day), temperature=value)
            for day, value in temperatures_by_day.items()
        ],
    )
    first_refresh_at = at("2025-01-15T02:00")
    analytics_layer.refresh_trends(store, first_refresh_at)
    analytics_layer.refresh_trends(store, NOON, whole_months)
    trends_df = store.trends.read().select("month", "avg_temperature", "created_at")
    assert_same_rows(trends_df, [(11, 5.0, first_refresh_at), (12, december, NOON)])


def test_pattern_refresh_with_empty_window_clears_table(store):
    build_days(store, reading())
    analytics_layer.refresh_patterns(store, NOON)
    analytics_layer.refresh_patterns(store, NOON + timedelta(days=366))
    assert store.patterns.read().isEmpty()


def test_sql_resolves_layer_tables_and_binds_parameters(store):
    store_readings(
        store,
        reading(),
        reading(NOON - hours(24), temperature=1.0),
        reading(id=2, city_name="Zed's End"),
    )
    statement = "SELECT temperature FROM raw.weather_current WHERE city_name = :city ORDER BY dt; "
    assert to_tuples(query_layers(store, statement, {"city": "Aldby"})) == [
        (1.0,),
        (10.0,),
    ]
    store_readings(store, reading(city_name="Zed's End"))
    statement = "SELECT * FROM raw.weather_current WHERE city_name = ? AND date = '2025-03-12' -- one city"
    assert query_layers(store, statement, ["Zed's End"]).count() == 1
    empty_df = query_layers(
        store, "WITH days AS (SELECT * FROM clean.weather_daily) SELECT * FROM days"
    )
    assert empty_df.columns == schemas.DAILY.column_names and empty_df.isEmpty()


def test_sql_rejects_invalid_and_mutating_statements(store):
    statements = [
        "SELEC 1",
        "SELECT nothing FROM raw.climate_data",
        "DROP VIEW raw.climate_data",
    ]
    statements += [
        "WITH one AS (SELECT 1) INSERT INTO raw.climate_data SELECT * FROM one",
        "SELECT 1; SELECT 2",
    ]
    statements += [
        "SELECT 1; DROP VIEW raw.climate_data",
        "SET a = b",
        "USE raw",
        "EXECUTE IMMEDIATE 'SET a = b'",
    ]
    statements += [
        f"INSERT OVERWRITE DIRECTORY '{store.root.path}/x' USING parquet SELECT 1",
        "EXPLAIN SET a = b",
    ]
    statements += ["SHOW TABLES IN nowhere", "DESCRIBE raw.nothing"]
    for statement in statements:
        with pytest.raises(AnalysisException):
            query_layers(store, statement)


def test_sql_supports_catalog_statements_and_trailing_comments(store):
    assert {("raw",), ("clean",), ("analytics",)} <= set(
        to_tuples(query_layers(store, "SHOW DATABASES"))
    )
    tables_df = query_layers(store, "SHOW TABLES IN clean").filter("NOT isTemporary")
    assert to_tuples(tables_df, "tableName") == [("weather_daily",)]
    schema_df = query_layers(
        store, "/* what is in it? */ DESCRIBE clean.weather_daily;"
    )
    assert [row.col_name for row in schema_df.collect()] == schemas.DAILY.column_names
    assert (
        "Physical Plan"
        in query_layers(store, "explain formatted SELECT 1").first().plan
    )
    assert to_tuples(query_layers(store, "SELECT ';--' AS text; -- a comment")) == [
        (";--",)
    ]
    assert store.root.names() == []


def test_sql_does_not_replace_unmanaged_view_with_same_name(spark, store):
    query_layers(store, "SELECT 1")
    spark.sql("CREATE OR REPLACE VIEW clean.weather_daily AS SELECT 1 AS mine")
    try:
        with pytest.raises(ValueError, match="clean.weather_daily"):
            query_layers(store, "SELECT 1")
        assert spark.table("clean.weather_daily").columns == ["mine"]
    finally:
        spark.sql("DROP VIEW clean.weather_daily")
