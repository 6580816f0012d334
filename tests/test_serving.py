"""Tests for the store-backed dashboard, the data quality run and the lineage tables."""

from functools import partial

import pytest

from skyledger import schemas
from skyledger.cli import get_query_registry
from skyledger.operators.cities import requested_names
from skyledger.plans import clean_layer, reports
from skyledger.plans.lineage import rebuild_lineage_tables
from skyledger.plans.quality_run import run_data_quality
from skyledger.plans.serving import DATASETS, Dashboard, refresh_newest_readings
from skyledger.session import run_concurrently
from skyledger.sources.inputs import Inputs
from tests import builders
from tests.builders import NOON, make_df, hours, reading
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    to_tuples,
    stopping_before_write_to,
)

SORT_COLUMNS = {
    "daily_history": ["date", "city_name"],
    "upcoming_forecast": ["city_name", "forecast_time"],
    "trend_history": ["year", "month", "city_name"],
    "pattern_listing": ["city_name", "month"],
    "distinct_cities": ["city_name"],
}


def test_each_served_dataset_matches_query_with_same_name(spark, store, tiny_dir):
    queries = get_query_registry()
    queries["dashboard_from_store"](spark, tiny_dir, store_root=store.root.path)
    versions = [table.snapshot().version for table in store.existing_tables()]
    dashboard = Dashboard(
        store,
        NOON,
        cities=requested_names(Inputs(spark, tiny_dir).table("city_requests")),
    )

    def assert_matches_query(name):
        rows = dashboard.dataset(name).collect()
        expected = queries[name](spark, tiny_dir).collect()
        assert rows and rows[0].__fields__ == expected[0].__fields__
        assert_same_rows(rows, expected)
        assert all(
            row[key] == other[key]
            for row, other in zip(rows, expected)
            for key in SORT_COLUMNS.get(name, [])
        )

    run_concurrently(
        spark,
        *[
            partial(assert_matches_query, name)
            for name in DATASETS
            if name != "layer_cards"
        ],
    )
    assert {file.split("/")[-2] for file in dashboard.daily_history().inputFiles()} == {
        "period=2025-02",
        "period=2025-03",
    }
    assert all(
        label == f"{count:,}"
        for count, label in to_tuples(
            dashboard.layer_cards(), "record_count", "count_label"
        )
    )
    assert [table.snapshot().version for table in store.existing_tables()] == versions


def test_empty_store_returns_empty_datasets_and_zero_counts(store):
    expected = [
        ("layer_status", layer, 0, None) for layer in ("raw", "clean", "analytics")
    ]
    assert_same_rows(reports.compute_dashboard_totals(Dashboard(store, NOON)), expected)
    with pytest.raises(ValueError, match="no dataset"):
        Dashboard(store, NOON).dataset("store")
    with pytest.raises(ValueError, match="no layer"):
        reports.describe_layer(store, "nowhere")


def test_latest_observations_reflect_appends_and_upserts(spark, store):
    def get_latest_observations():
        return sorted(
            to_tuples(
                Dashboard(store, NOON).latest_observations(),
                "city_name",
                "temperature",
                "last_updated",
            )
        )

    initial_rows = [reading(), reading(NOON - hours(9000), city_name="Silent")]
    store.readings.replace(make_df(spark, "weather_current", initial_rows))
    refresh_newest_readings(store)
    assert not any(
        "/raw/" in file
        for file in Dashboard(store, NOON).latest_observations().inputFiles()
    )
    later = NOON + hours(1)
    store.readings.append(
        make_df(spark, "weather_current", [reading(later, temperature=1.0)])
    )
    assert get_latest_observations() == [("Aldby", 1.0, later), ("Silent", 10.0, later)]
    refresh_newest_readings(store)
    store.readings.upsert(
        make_df(
            spark,
            "weather_current",
            [reading(later, city_name="Other", extracted_at=NOON)],
        )
    )
    assert get_latest_observations() == [
        ("Aldby", 10.0, later),
        ("Other", 10.0, later),
        ("Silent", 10.0, later),
    ]


def test_quality_run_rejects_readings_excludes_days_and_recovers_from_crash(
    spark, store
):
    # Only 23 is a spike: 22 is just 12 above its neighbours, and the second-to-last reading's
    # neighbours are too far away in time.
    temperatures_by_hour = {
        0: 10.0,
        1: 22.0,
        2: 10.0,
        3: 23.0,
        4: 300.0,
        5: 10.0,
        6: None,
    }
    rows = [
        reading(NOON + hours(hour), temperature=value)
        for hour, value in temperatures_by_hour.items()
    ]
    rows += [reading(NOON - hours(48), extracted_at=NOON - hours(49))]
    rows += [reading(NOON + hours(17.5), temperature=40.0), reading(NOON + hours(18))]
    store.readings.replace(make_df(spark, "weather_current", rows))
    clean_layer.build_daily(store, store.readings.read(), NOON)
    with stopping_before_write_to(schemas.TRENDS), pytest.raises(SimulatedCrash):
        run_data_quality(store, NOON)
    run_data_quality(store, NOON)
    rejected_df = store.table(schemas.REJECTED_READINGS).read().orderBy("dt")
    assert [row.reason for row in rejected_df.collect()] == [
        "time",
        "spike",
        "range",
        "missing",
    ]
    daily_df = store.daily.read().select(
        "record_count", "avg_temperature", "data_quality_score"
    )
    assert_same_rows(daily_df, [(4, 13.0, 4 / 7), (2, 25.0, 1.0)])
    assert to_tuples(store.trends.read(), "avg_temperature") == [(19.0,)]
    assert store.readings.snapshot().version == 1


def test_lineage_links_rows_and_days_to_documents_without_duplicates(
    spark, store, tmp_path
):
    forecast_doc = builders.forecast_document(
        builders.weather_measurements(),
        builders.weather_measurements(),
        builders.weather_measurements(dt=0),
    )
    current_docs = [builders.current_document(id=site) for site in (1, 2, 2)]
    data_dir = builders.write_inputs(
        tmp_path / "inputs",
        weather_current=[reading()],
        weather_forecast=[builders.slot()],
        current_payloads=builders.payload_rows("current", *current_docs, None),
        forecast_payloads=builders.payload_rows("forecast", forecast_doc, forecast_doc),
    )
    rebuild_lineage_tables(store, Inputs(spark, data_dir))
    summary_df = (
        rebuild_lineage_tables(store, Inputs(spark, data_dir))
        .orderBy("kind", "payload_id")
        .drop("kind", "payload_id")
    )
    assert to_tuples(summary_df) == [
        (True, 0, 0, 1, []),
        (True, 1, 0, 0, []),
        (True, 0, 0, 1, [2]),
        (False, 0, 0, 0, []),
        (True, 1, 1, 1, []),
        (True, 0, 0, 3, [1]),
    ]
    row_lineage_df = (
        store.table(schemas.ROW_LINEAGE)
        .read()
        .select("kind", "payload_id", "item_index")
    )
    assert_same_rows(
        row_lineage_df,
        [
            ("current", None, None),
            ("current", 2, 0),
            ("forecast", 1, 0),
            ("forecast", 1, 2),
        ],
    )
    daily_lineage_df = (
        store.table(schemas.DAILY_LINEAGE).read().select("payload_id", "reading_count")
    )
    assert_same_rows(daily_lineage_df, [(None, 1), (2, 1)])
