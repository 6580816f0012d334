"""Streaming results must match batch results, regardless of arrival order or where a stream is interrupted."""

from pathlib import Path
from random import Random
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from skyledger import schemas
from skyledger.operators.alerts import build_alert_episodes, find_alert_triggers
from skyledger.operators.daily import aggregate_daily_weather
from skyledger.operators.keys import deduplicate_readings
from skyledger.operators.monthly import temperature_trends, weather_patterns
from skyledger.plans.clean_layer import build_daily
from skyledger.queries.streams import stream_daily_weather
from skyledger.sources.days import Days
from skyledger.sources.inputs import PAYLOAD_KINDS, Inputs
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.store import Store
from skyledger.streaming.alerts import update_alerts
from skyledger.streaming.fetch_health import stream_fetch_health
from skyledger.streaming.ingest import stream_documents
from skyledger.streaming.readings import (
    stream_latest_conditions,
    stream_readings,
    update_analytics,
    update_daily,
)
from skyledger.streaming.runner import with_delivery_index
from skyledger.streaming.verification import stream_verification
from tests.builders import (
    NOON,
    current_document,
    write_stream_file,
    make_df,
    hours,
    payload_rows,
    reading,
    slot,
)
from tests.support import assert_same_rows, to_tuples, stopping_before_write_to


@pytest.fixture
def inbox(spark, tmp_path):
    return Inputs(spark, str(tmp_path))


@pytest.fixture
def feed(store, inbox, tmp_path):
    def write_and_process(rows, *batch_handlers):
        write_stream_file(tmp_path, "weather_current", rows)
        stream_readings(
            store, inbox.stream("weather_current"), batch_handlers, clock=lambda: NOON
        ).awaitTermination()

    return write_and_process


def gale(hour, **overrides):
    return reading(NOON + hours(hour), **{"wind_speed": 20.0, **overrides})


def test_out_of_order_arrivals_match_batch_result(spark, store, feed):
    rng = Random(3)
    rows = [
        reading(
            NOON - hours(rng.randrange(60)) - hours(rng.choice([0, 0, 800])),
            id=rng.randrange(2),
            city_name=rng.choice(["Aldby", "Aldby", None, f"Only {i}"]),
            temperature=rng.choice([-20.0, 5.0, 35.0, None]),
            extracted_at=NOON + hours(rng.random()),
        )
        for i in range(300)
    ]
    for start in range(0, 300, 100):
        feed(rows[start : start + 120], update_analytics, update_alerts)
    readings_df = deduplicate_readings(make_df(spark, "weather_current", rows))
    daily_df = aggregate_daily_weather(readings_df, NOON)
    assert_same_rows(store.readings.read().select(readings_df.columns), readings_df)
    assert_same_rows(store.daily.read(), daily_df)
    assert_same_rows(store.trends.read(), temperature_trends(daily_df, NOON))
    assert_same_rows(store.patterns.read(), weather_patterns(daily_df, NOON))
    assert_same_rows(
        store.table(schemas.ALERTS).read(),
        build_alert_episodes(find_alert_triggers(readings_df)),
    )


@pytest.mark.parametrize(
    "spec", [schemas.DAILY, schemas.READINGS], ids=lambda spec: spec.name
)
def test_partially_written_batch_recovers_on_restart(store, feed, spec):
    feed([gale(0)], update_alerts, update_daily)
    with stopping_before_write_to(spec), pytest.raises(StreamingQueryException):
        feed([gale(0), gale(1, temperature=20.0)], update_alerts, update_daily)
    feed([], update_alerts, update_daily)
    assert store.readings.read().count() == 2
    assert to_tuples(store.daily.read(), "record_count", "avg_temperature") == [
        (2, 15.0)
    ]
    assert to_tuples(store.table(schemas.ALERTS).read()) == [
        (1, "gale", NOON, NOON + hours(1), 2)
    ]


def test_late_reading_merges_episodes_and_earlier_fetch_splits_them(store, feed):
    def get_episodes():
        alerts = store.table(schemas.ALERTS).read().orderBy("started_at").collect()
        return [
            ((row.started_at - NOON) / hours(1), (row.ended_at - NOON) / hours(1))
            for row in alerts
        ]

    feed(
        [*[gale(hour) for hour in range(-60, 1, 3)], gale(6), gale(9.5)], update_alerts
    )
    assert get_episodes() == [(-60, 0), (6, 6), (9.5, 9.5)]
    feed([gale(3)], update_alerts)
    assert get_episodes() == [(-60, 6), (9.5, 9.5)]
    feed([gale(3, wind_speed=1.0, extracted_at=NOON)], update_alerts)
    assert get_episodes() == [(-60, 0), (6, 6), (9.5, 9.5)]


def test_latest_conditions_ignore_older_readings(store, inbox, tmp_path):
    first_batch = [
        reading(id=2),
        reading(id=3, city_name="Silent"),
        reading(id=4, country_code=None),
    ]
    second_batch = [
        reading(NOON - hours(1), id=0),
        reading(id=1, temperature=None),
        reading(extracted_at=NOON + hours(1)),
    ]
    for rows in (first_batch, second_batch):
        write_stream_file(tmp_path, "weather_current", rows)
        stream_latest_conditions(
            store, inbox.stream("weather_current")
        ).awaitTermination()
    latest_df = store.table(schemas.LATEST_CONDITIONS).read()
    assert_same_rows(
        latest_df.select("city_name", "id", "temperature"),
        [("Aldby", 1, None), ("Silent", 3, 10.0)],
    )


def test_batch_rewrites_only_affected_city_buckets(store, inbox, tmp_path):
    table = store.table(schemas.LATEST_CONDITIONS)
    folders = []
    initial_rows = [reading(id=site, city_name=f"Town {site}") for site in range(40)]
    for rows in (initial_rows, [reading(NOON + hours(1), city_name="Town 1")]):
        write_stream_file(tmp_path, "weather_current", rows)
        stream_latest_conditions(
            store, inbox.stream("weather_current")
        ).awaitTermination()
        folders.append(set(table.snapshot().folders))
    assert (
        len(folders[1]) > 10
        and len(folders[1] - folders[0]) == 1
        and table.read().count() == 40
    )


def test_fetch_health_counts_out_of_order_rows_exactly_once(store, inbox, tmp_path):
    def run_stream():
        stream_fetch_health(
            store, inbox.stream("weather_current", max_bytes_per_batch=1)
        ).awaitTermination()

    for rows in (
        [reading(NOON + hours(900))],
        [reading(), reading(NOON + hours(5))],
        [reading(temperature=None)],
    ):
        write_stream_file(tmp_path, "weather_current", rows)
    run_stream()
    # Delete the last batch's checkpoint commit file and its checksum to force a replay of that batch.
    for file in Path(store.stream_checkpoint("fetch_health"), "commits").glob("*2*"):
        file.unlink()
    run_stream()
    table = store.table(schemas.FETCH_HEALTH)
    assert table.snapshot().version == 4
    health_df = table.read().select("hour", "row_count", "faulty_rows")
    assert_same_rows(
        health_df, [(NOON, 2, 1), (NOON + hours(5), 1, 0), (NOON + hours(900), 1, 0)]
    )


def test_very_late_alert_trigger_scans_only_nearby_days(store, feed):
    feed([gale(-24 * days_ago) for days_ago in range(0, 60, 5)], update_alerts)
    with patch.object(
        Snapshot, "read", autospec=True, side_effect=Snapshot.read
    ) as read_spy:
        feed([gale(1), gale(1 - 24 * 55)], update_alerts)
    days_read = [
        call.args[1]
        for call in read_spy.call_args_list
        if call.args[0].spec is schemas.READINGS
    ]
    assert days_read == [Days.of([NOON.date(), (NOON - hours(24 * 55)).date()])]
    assert (
        sorted(to_tuples(store.table(schemas.ALERTS).read(), "reading_count"))
        == [(1,)] * 10 + [(2,)] * 2
    )


def test_stream_cleans_up_only_its_own_superseded_folders(spark, store, feed):
    build_daily(
        Store(spark, store.root.path),
        make_df(spark, "weather_current", [reading(NOON - hours(24))]),
        NOON,
    )
    other_run_folder = f"{store.daily.home.path}/{store.daily.snapshot().folders[0]}"
    for hour in range(4):
        feed([gale(hour)], update_daily)
    assert len(store.daily.unused_folders()) == 2
    store.reclaim()
    assert store.daily.unused_folders() == [other_run_folder]
    assert sorted(to_tuples(store.daily.read(), "record_count")) == [(1,), (4,)]


def test_three_batches_of_readings_run_at_most_thirty_spark_jobs(spark, sample_dir):
    def get_job_count():
        return spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs()

    initial_job_count = get_job_count()
    assert stream_daily_weather(spark, sample_dir).collect()
    assert get_job_count() - initial_job_count <= 30


def test_verification_updates_from_both_streams(store, inbox, tmp_path):
    def ingest_and_get_errors(forecasts, readings):
        write_stream_file(tmp_path, "weather_forecast", forecasts)
        write_stream_file(tmp_path, "weather_current", readings)
        stream_verification(
            store, inbox.stream("weather_forecast"), inbox.stream("weather_current")
        ).awaitTermination()
        return to_tuples(
            store.table(schemas.VERIFICATION).read(), "reading_count", "error"
        )

    midnight = NOON + hours(12)
    assert (
        ingest_and_get_errors([], [reading(midnight), reading(midnight + hours(0.5))])
        == []
    )
    late_forecast = slot(midnight, temperature=0.0, extracted_at=midnight + hours(1))
    assert ingest_and_get_errors([slot(midnight), late_forecast], []) == [(1, 1.0)]
    assert ingest_and_get_errors(
        [], [reading(midnight - hours(0.5), temperature=6.0)]
    ) == [(2, 3.0)]
    assert (
        ingest_and_get_errors(
            [slot(midnight, temperature=None, extracted_at=midnight)], []
        )
        == []
    )


def test_streamed_documents_load_exactly_once_in_any_order(store, inbox, tmp_path):
    def ingest(rows):
        for kind in PAYLOAD_KINDS:
            write_stream_file(
                tmp_path, f"{kind}_payloads", rows if kind == "current" else []
            )
        stream_documents(store, inbox.payload_stream()).awaitTermination()

    payloads = payload_rows(
        "current", current_document(temp=1.0), current_document(temp=2.0), None
    )
    ingest(payloads[1:])
    ingest(payloads)
    versions = [
        table.snapshot().version for table in (store.readings, store.quarantine)
    ]
    ingest(payloads)
    assert [
        table.snapshot().version for table in (store.readings, store.quarantine)
    ] == versions
    assert to_tuples(store.readings.read(), "temperature", "payload_id") == [(1.0, 1)]
    assert to_tuples(store.quarantine.read(), "payload_id") == [(3,)]


def test_replay_delivers_each_row_once_in_order(spark):
    readings_df = make_df(
        spark,
        "weather_current",
        [reading(NOON + hours(step // 2)) for step in range(30)],
    )
    indexed_df = with_delivery_index(readings_df, "extracted_at", 3)
    times = [
        sorted(to_tuples(indexed_df.filter(f"delivery = {i}"), "extracted_at"))
        for i in range(3)
    ]
    assert (
        sum(map(len, times)) == 30
        and times[0][-1] < times[1][0]
        and times[1][-1] < times[2][0]
    )
    assert (
        to_tuples(with_delivery_index(readings_df, "extracted_at", 1), "delivery")
        == [(0,)] * 30
    )
