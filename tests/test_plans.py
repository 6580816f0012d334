"""Tests for physical plan properties that matter only at scale."""

import re
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id

from skyledger import session
from skyledger.operators.ranking import with_global_row_number
from skyledger.plans.clean_layer import build_daily
from skyledger.queries import climate, dashboard, documents, weather
from skyledger.sources.catalog import query_layers
from skyledger.sources.days import Days
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store
from tests.builders import NOON, make_df, hours, reading
from tests.support import count_files_read, get_physical_plan, settings


def test_partial_deduplication_runs_before_shuffle(spark, tiny_dir):
    plan = get_physical_plan(weather.moving_averages(spark, tiny_dir))
    assert re.search(
        r"Exchange hashpartitioning\(dt#\d+, id#.*\n.*WindowGroupLimit.*Partial", plan
    ), plan


def test_city_selection_join_runs_after_aggregation(spark, tiny_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_physical_plan(dashboard.city_summary(spark, tiny_dir))
    assert plan.index("Join") < plan.index("partial_avg(temperature"), plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        scan = get_physical_plan(dashboard.temperature_band(spark, tiny_dir)).partition(
            "FileScan"
        )[2]
        assert (
            "GreaterThanOrEqual(dt,2025-02-10T00:00)" in scan
            and "weather_description" not in scan
        )
        assert "EqualTo(datatype,TMAX)" in get_physical_plan(
            climate.heat_waves(spark, tiny_dir)
        )


def test_single_day_read_scans_one_partition_and_pushes_down_filter(
    spark, store, tiny_dir
):
    readings_table = Store(spark, store.root.path, period="month").readings
    readings_table.replace(Inputs(spark, tiny_dir).readings())
    single_day_df = readings_table.read(Days.of([date(2025, 3, 11)]))
    assert {file.split("/")[-2] for file in single_day_df.inputFiles()} == {
        "period=2025-03"
    }
    assert "EqualTo(_day,2025-03-11)" in get_physical_plan(single_day_df)


@pytest.mark.parametrize(("period", "folders"), [("year", 1), ("month", 1), ("day", 2)])
def test_last_week_filter_prunes_partitions(spark, store, period, folders):
    store = Store(spark, store.root.path, period)
    store.readings.replace(
        make_df(
            spark,
            "weather_current",
            [reading(NOON - hours(24 * n)) for n in (0, 7, 8, 40, 400)],
        )
    )
    build_daily(store, store.readings.read(), NOON)
    start_date = date(2025, 3, 5)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for recent_df in (
            store.daily.read().filter(col("date") >= start_date),
            query_layers(
                store, "SELECT * FROM clean.weather_daily WHERE date >= ?", [start_date]
            ),
            query_layers(
                store,
                "SELECT id FROM raw.weather_current WHERE date >= ?",
                [start_date],
            ),
        ):
            assert (count_files_read(recent_df), recent_df.count()) == (folders, 2)


@pytest.mark.parametrize(
    ("query", "parser", "times"),
    [
        (documents.flatten_current, "from_json(StructField", 1),
        (documents.flatten_forecast, "from_json(StructField", 2),
        (documents.stamp_provenance, "from_json(ArrayType(VariantType", 1),
    ],
)
def test_filters_do_not_duplicate_json_parsing(spark, tiny_dir, query, parser, times):
    assert get_physical_plan(query(spark, tiny_dir)).count(parser) == times


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = with_global_row_number(
            spark.range(1000).repartition(5), desc("id")
        )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert sorted(map(tuple, numbered_df.collect())) == [
        (value, 1000 - value) for value in range(1000)
    ]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert session.new_scratch_path(spark, "test").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
