"""Full logs are written with a single shuffle, and each task sorts only its own partition."""

from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id

from skyledger.operators import joins, ranges
from skyledger.operators.keys import first_per_key
from skyledger.plans import runs
from skyledger.queries import documents, layers
from skyledger.sources.inputs import Inputs
from tests.builders import (
    NOON,
    make_df,
    hours,
    reading,
    station_record,
    slot,
    write_inputs,
)
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    to_tuples,
    sorts_and_shuffles_of_writes,
)

JAN, FEB = date(2025, 1, 31), date(2025, 2, 1)
RAW_TABLES = ("raw.weather_current", "raw.weather_forecast", "raw.climate_data")
SHUFFLE_THEN_SORT = ["Exchange", "Sort"]


@pytest.fixture
def logs(tmp_path):
    return write_inputs(
        tmp_path / "logs",
        weather_current=[reading(), reading(), reading(id=2)],
        weather_forecast=[slot(), slot(), slot(site=2)],
        climate_data=[
            station_record(JAN, "TMAX", 1.0),
            station_record(JAN, "TMAX", 1.0),
            station_record(FEB, "TMAX", 2.0),
        ],
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(ranges, "MIN_ROWS_PER_TASK", 100)
    monkeypatch.setattr(ranges, "ROWS_PER_TASK", 100)


def get_partition_sizes(df) -> list[int]:
    return [
        size for (size,) in to_tuples(df.groupBy(spark_partition_id()).count(), "count")
    ]


def test_rebuild_shuffles_each_raw_table_once(spark, store, logs):
    with sorts_and_shuffles_of_writes() as writes:
        runs.rebuild_all_layers(store, Inputs(spark, logs), NOON)
    assert [writes[name] for name in RAW_TABLES] == [[SHUFFLE_THEN_SORT]] * 3
    assert [
        table.read().count()
        for table in (store.readings, store.forecasts, store.records)
    ] == [2, 2, 2]


@pytest.mark.parametrize("limit", [0, 100])
def test_rebuild_deduplicates_keys_across_dates(spark, store, monkeypatch, limit):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    fetches = [
        ("a", JAN),
        ("a", FEB),
        ("b", None),
        ("b", JAN),
        ("c", JAN),
        ("c", JAN),
        (None, FEB),
        (None, None),
    ]
    records = [
        station_record(
            day, "TMAX", float(i), record_id=key, extracted_at=NOON + hours(i)
        )
        for i, (key, day) in enumerate(fetches)
    ]
    store.records.rebuild(make_df(spark, "climate_data", records * 2))
    stored_df = store.records.read().select("record_id", "date", "value")
    assert_same_rows(
        stored_df,
        [("a", FEB, 1.0), ("b", JAN, 3.0), ("c", JAN, 5.0), (None, None, 7.0)],
    )


def test_rebuild_from_empty_log_clears_table(spark, store):
    store.records.rebuild(
        make_df(spark, "climate_data", [station_record(JAN, "TMAX", 1.0)])
    )
    store.records.rebuild(make_df(spark, "climate_data", []))
    assert store.records.read().isEmpty()


@pytest.mark.parametrize("size", [500, 2000])
def test_partition_size_stays_bounded_as_daily_volume_grows(spark, small_tasks, size):
    df = make_df(spark, "id BIGINT, day DATE", [(i, JAN) for i in range(size)])
    partition_sizes = get_partition_sizes(
        ranges.deduplicate_and_range_partition(df, ["id"], ["id"], ["day"])
    )
    assert sum(partition_sizes) == size and max(partition_sizes) < 200


def test_skewed_key_is_deduplicated_before_range_partitioning(spark, small_tasks):
    df = spark.range(1000).selectExpr(
        "greatest(id, 950) AS key", "id AS fetch", "id % 3 AS day"
    )
    deduplicated_df = ranges.deduplicate_and_range_partition(
        df, ["key"], ["-fetch"], ["day"]
    )
    assert (
        "Union"
        in get_physical_plan(deduplicated_df).partition("Exchange rangepartitioning")[2]
    )
    assert_same_rows(deduplicated_df, first_per_key(df, ["key"], ["-fetch"]))


def test_layer_catalog_shuffles_before_sorting(spark, logs):
    with sorts_and_shuffles_of_writes() as writes:
        catalog_df = layers.layer_catalog(spark, logs)
    assert [writes[name] for name in RAW_TABLES] == [[SHUFFLE_THEN_SORT]] * 3
    assert_same_rows(
        catalog_df.select("table_name", "row_count").distinct(),
        [(name, 2) for name in RAW_TABLES],
    )


def test_load_climate_records_shuffles_before_sorting(spark, logs):
    with sorts_and_shuffles_of_writes() as writes:
        loaded_df = documents.load_climate_records(spark, logs)
    assert writes["raw.climate_data"] == [SHUFFLE_THEN_SORT]
    assert_same_rows(loaded_df.select("date", "value"), [(JAN, 1.0), (FEB, 2.0)])


def test_large_upsert_shuffles_batch_and_matching_rows_before_sorting(
    spark, store, small_tasks, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 0)
    store.records.replace(
        make_df(
            spark,
            "climate_data",
            [station_record(JAN, "TMAX", 1.0), station_record(FEB, "TMAX", 2.0)],
        )
    )
    revisions = [
        station_record(JAN, "TMAX", float(i), extracted_at=NOON + hours(i))
        for i in range(150)
    ]
    with sorts_and_shuffles_of_writes() as writes:
        store.records.upsert(
            make_df(
                spark, "climate_data", [*revisions, station_record(FEB, "TMAX", 3.0)]
            )
        )
    assert writes["raw.climate_data"][0][:2] == SHUFFLE_THEN_SORT
    assert_same_rows(
        store.records.read().select("date", "value"), [(JAN, 149.0), (FEB, 2.0)]
    )


def test_daily_run_shuffles_station_log_before_sorting(spark, logs):
    with sorts_and_shuffles_of_writes() as writes:
        totals_df = layers.climate_analysis_run(spark, logs)
    assert writes["raw.climate_data"] == [SHUFFLE_THEN_SORT]
    assert_same_rows(
        totals_df,
        [
            ("climate_data", 2, 3.0),
            ("temperature_trends", 1, 10.0),
            ("weather_patterns", 1, 10.0),
        ],
    )
