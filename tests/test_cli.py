"""Tests for the command-line interface."""

import pytest

from skyledger import cli, schemas
from tests import builders
from tests.builders import at, reading, write_inputs
from tests.support import to_tuples


def test_store_commands_end_to_end(spark, store, tmp_path, capsys):
    summaries = builders.climate_document(builders.climate_item(), location_id="CITY:1")
    input_dir = write_inputs(
        tmp_path / "inputs",
        weather_current=[reading(at("2023-01-01"))],
        current_payloads=builders.payload_rows("current", builders.current_document()),
        climate_payloads=builders.payload_rows("climate", summaries),
    )

    def run(command, *args):
        cli.main([command, "--store", store.root.path, *args], spark)

    as_of = ("--as-of", "2025-03-12T14:00+01:00")
    run("hourly", "--inputs", input_dir, *as_of)
    assert to_tuples(store.daily.read(), "created_at") == [(at("2025-03-12T13:00"),)]
    run(
        "daily",
        "--inputs",
        input_dir,
        "--location",
        "CITY:1",
        "--landed-since",
        "2025-03-13",
        *as_of
    )
    assert store.records.read().isEmpty()
    run("daily", "--inputs", input_dir, "--location", "CITY:1", *as_of)
    assert (store.records.read().count(), store.trends.read().count()) == (1, 1)
    run("rebuild", "--inputs", input_dir, *as_of)
    run("repair", "--since", "2025-03-01", *as_of)
    run("expire", *as_of)
    assert store.table(schemas.EXPIRED_DAILY).read().count() == 1
    run("lineage", "--inputs", input_dir)
    run("describe", "clean")
    run("dashboard", "city_summary", "--city", "Aldby", *as_of)
    stdout = capsys.readouterr().out
    assert all(
        substring in stdout
        for substring in ("lost_to", "data_quality_score", "Aldby|    10.5")
    )
    run("quality", *as_of)
    run("compact")
    assert "clean/weather_daily/write=" in capsys.readouterr().out

    statement = "SELECT avg_temperature FROM clean.weather_daily WHERE date >= :since"
    run(
        "sql",
        statement,
        "--parameter",
        "since",
        "2025-01-01",
        "--output",
        str(tmp_path / "answer"),
    )
    assert to_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [(10.5,)]


@pytest.mark.parametrize(
    ("stream", "spec"),
    [
        ("documents", schemas.QUARANTINE),
        ("readings", schemas.ALERTS),
        ("readings-and-forecasts", schemas.VERIFICATION),
        ("latest-conditions", schemas.LATEST_CONDITIONS),
        ("fetch-health", schemas.FETCH_HEALTH),
    ],
)
def test_each_stream_writes_to_its_target_table(spark, store, tmp_path, stream, spec):
    stream_inputs = {
        "weather_current": [reading(wind_speed=30.0)],
        "weather_forecast": [builders.slot()],
    }
    stream_inputs |= {
        "current_payloads": builders.payload_rows("current", None),
        "forecast_payloads": [],
    }
    for name, rows in (stream_inputs | {"climate_payloads": []}).items():
        builders.write_stream_file(tmp_path, name, rows)
    cli.main(
        ["stream", stream, "--store", store.root.path, "--inputs", str(tmp_path)], spark
    )
    assert store.table(spec).read().count() == 1


def test_runs_query_by_name(spark, tiny_dir, capsys):
    cli.main(["query", "list_datasets", "--inputs", tiny_dir], spark)
    assert "GHCND" in capsys.readouterr().out
    cli.main(
        ["query", "polling_gaps", "--inputs", tiny_dir, "--as-of", "2023-01-05T01:23"],
        spark,
    )
    assert "2025-" not in capsys.readouterr().out
    with pytest.raises(SystemExit, match="does not take --as-of"):
        cli.main(
            ["query", "list_datasets", "--inputs", tiny_dir, "--as-of", "2025-01-01"],
            spark,
        )
