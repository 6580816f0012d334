"""Tests for the document archive. The malformed documents are synthetic."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import length, repeat

from skyledger.plans.loads import load_current_weather
from skyledger.plans.restore import restore_forecasts
from skyledger.sources.archive import read_document_files, write_document_files
from tests.builders import (
    NOON,
    at,
    current_document,
    forecast_document,
    make_df,
    hours,
    weather_measurements,
    payloads,
)
from tests.support import assert_same_rows, to_tuples


def test_bodies_round_trip_unchanged(spark, store):
    landed_df = payloads(
        spark,
        "current",
        None,
        "",
        '{\r\n "a": "☔\\n"\n}',
        "<html>\x00 ",
        landed_at=NOON,
    )
    store.archive.add(landed_df)
    columns = ("kind", "payload_id", "landed_at", "body")
    assert_same_rows(store.archive.read().select(*columns), landed_df.select(*columns))


def test_large_body_is_not_truncated(spark, store):
    store.archive.add(
        payloads(spark, "climate", "x")
        .repartition(1)
        .withColumn("body", repeat("body", 21_000_000))
    )
    assert to_tuples(store.archive.read().select(length("body"))) == [(21_000_000,)]


def test_file_names_follow_naming_convention(spark, store):
    for kind in ("current", "forecast", "climate"):
        store.archive.add(
            payloads(spark, kind, "{}", landed_at=at("2025-03-09T02:30:05.9"))
        )
    names = [
        "noaa_climate_2025-02-10_2025-03-12.json",
        "current_weather_Aldby_20250309_023005.json",
    ]
    names.append("forecast_Aldby_20250309_023005.json")
    assert_same_rows(
        store.archive.read().select("archive_date", "file_name"),
        [(date(2025, 3, 9), n) for n in names],
    )


def test_rearchiving_appends_only_new_payloads(spark, store):
    assert store.archive.read().isEmpty()
    store.archive.add(payloads(spark, "current", "{}", "{}"))
    store.archive.add(
        payloads(spark, "current", "{}", first_id=9, landed_at=NOON + hours(24))
    )
    existing_files = set(store.archive.read().inputFiles())
    store.archive.add(payloads(spark, "current", "{}", "{}", "{}"))
    assert_same_rows(
        store.archive.read().select("payload_id"), [(1,), (2,), (3,), (9,)]
    )
    (new_file,) = set(store.archive.read().inputFiles()) ^ existing_files
    assert "/kind=current/archive_date=2025-03-12/" in new_file and new_file.endswith(
        ".json"
    )


def test_archived_payloads_can_be_reloaded(spark, store):
    store.archive.add(payloads(spark, "current", current_document(), "{"))
    load_current_weather(store, store.archive.read())
    assert (store.readings.read().count(), store.quarantine.read().count()) == (1, 1)


def test_exported_files_round_trip(spark, tmp_path):
    export_dir = str(tmp_path / "an export")
    files = [("a.json", '{\n  "a": 1\n}\n'), ("Zed's End + Brüm 5%.json", "☔")]
    documents = make_df(
        spark,
        "file_name STRING, body STRING",
        [*files, ("empty.json", ""), ("null.json", None)],
    )
    write_document_files(documents, export_dir)
    assert_same_rows(read_document_files(spark, export_dir), files)
    with pytest.raises(FileExistsError):
        write_document_files(documents, export_dir)


def test_restore_keeps_latest_issued_forecast(store, tmp_path: Path):
    latest_forecast = forecast_document(
        weather_measurements(2.0),
        weather_measurements(3.0),
        extracted_at="2025-03-12T10:00:00",
    )
    (tmp_path / "forecast_1.json").write_text(json.dumps(latest_forecast, indent=2))
    (tmp_path / "forecast_2.json").write_text(
        json.dumps(forecast_document(weather_measurements(1.0)))
    )
    (tmp_path / "forecast_3.json").write_text(
        json.dumps(forecast_document(weather_measurements(None)))
    )
    (tmp_path / "current_weather_4.json").write_text("{}")
    report = restore_forecasts(store, str(tmp_path)).orderBy("file_name")
    assert to_tuples(report, "is_valid", "city_id", "slot_count") == [
        (True, 1, 2),
        (True, 1, 1),
        (False, None, None),
    ]
    assert to_tuples(store.forecasts.read(), "temperature", "payload_id") == [(2.0, 1)]


def test_restore_from_missing_directory_is_noop(store, tmp_path):
    assert restore_forecasts(store, str(tmp_path / "missing")).isEmpty()
    assert store.forecasts.read().isEmpty()
