"""CLI for running scheduled jobs and inspecting a store: ``python -m skyledger <command> --help``."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.time import as_utc, timestamp_lit, utc_now
from skyledger.operators.screening import Thresholds
from skyledger.plans import clean_layer, reports, runs
from skyledger.plans.lineage import rebuild_lineage_tables
from skyledger.plans.quality_run import run_data_quality
from skyledger.plans.serving import DATASETS, Dashboard
from skyledger.queries import (
    climate,
    dashboard,
    documents,
    layers,
    lookups,
    models,
    quality,
    streams,
    weather,
)
from skyledger.session import build_session
from skyledger.sources.catalog import query_layers
from skyledger.sources.days import Days
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store
from skyledger.sources.table import PERIOD_WIDTHS
from skyledger.streaming.alerts import update_alerts
from skyledger.streaming.fetch_health import stream_fetch_health
from skyledger.streaming.ingest import stream_documents
from skyledger.streaming.readings import (
    stream_latest_conditions,
    stream_readings,
    update_analytics,
)
from skyledger.streaming.verification import stream_verification

QUERY_MODULES = (
    documents,
    layers,
    dashboard,
    lookups,
    streams,
    quality,
    weather,
    climate,
    models,
)
STREAMS = (
    "documents",
    "readings",
    "readings-and-forecasts",
    "latest-conditions",
    "fetch-health",
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is given."""
    options = _build_parser().parse_args(argv)
    options.command(spark or build_session(), options)


def get_query_registry() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _hourly(spark: SparkSession, options: argparse.Namespace) -> None:
    """Archive and load new current and forecast documents, and roll up today's weather."""
    payloads = _read_landed_payloads(spark, options, "current", "forecast")
    runs.run_weather_ingestion(_create_store(spark, options), payloads, options.as_of)


def _daily(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load a location's recent station summaries, and refresh trends and patterns."""
    payloads = _read_landed_payloads(spark, options, "climate")
    runs.run_climate_analysis(
        _create_store(spark, options), payloads, options.as_of, options.location
    )


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild all layers from the fetch logs and the landed documents."""
    runs.rebuild_all_layers(
        _create_store(spark, options), Inputs(spark, options.inputs), options.as_of
    )


def _quality(spark: SparkSession, options: argparse.Namespace) -> None:
    """Validate the raw readings, and build the clean layer and the trends from those that pass."""
    thresholds = Thresholds(
        spike=options.spike, max_rejected_share=options.max_rejected_share
    )
    run_data_quality(_create_store(spark, options), options.as_of, thresholds)


def _lineage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Record the source log or document of each row, and reconcile all documents."""
    _write_or_show(
        rebuild_lineage_tables(
            _create_store(spark, options), Inputs(spark, options.inputs)
        ),
        options,
    )


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Serve a dashboard or monitoring dataset from the stored layers."""
    dashboard_view = Dashboard(
        _create_store(spark, options), options.as_of, options.days, options.city
    )
    _write_or_show(dashboard_view.dataset(options.dataset), options)


def _describe(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the columns of a layer's tables, with row and null counts."""
    _write_or_show(
        reports.describe_layer(_create_store(spark, options), options.layer), options
    )


def _repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Recompute closed days that have late-arriving readings."""
    days = Days.between(
        options.since or clean_layer.get_retention_cutoff(options.as_of)
    )
    _write_or_show(
        clean_layer.recompute_late_days(
            _create_store(spark, options), options.as_of, days
        ),
        options,
    )


def _expire(spark: SparkSession, options: argparse.Namespace) -> None:
    """Move days older than the retention period out of the clean layer."""
    clean_layer.expire_daily(
        _create_store(spark, options), options.as_of, options.years
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact all tables and list their unused directories."""
    for table in _create_store(spark, options).existing_tables():
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job that updates tables as input files arrive."""
    store = _create_store(spark, options)
    inputs = Inputs(spark, options.inputs)
    trigger_interval = options.every
    callbacks = [update_analytics, update_alerts]
    match options.stream:
        case "documents":
            stream = stream_documents(store, inputs.payload_stream(), trigger_interval)
        case "readings":
            stream = stream_readings(
                store,
                inputs.stream("weather_current"),
                callbacks,
                every=trigger_interval,
            )
        case "readings-and-forecasts":
            forecasts = inputs.stream("weather_forecast")
            readings = inputs.stream("weather_current")
            stream = stream_verification(
                store, forecasts, readings, callbacks, every=trigger_interval
            )
        case "latest-conditions":
            stream = stream_latest_conditions(
                store, inputs.stream("weather_current"), trigger_interval
            )
        case "fetch-health":
            stream = stream_fetch_health(
                store, inputs.stream("weather_current"), every=trigger_interval
            )
    stream.awaitTermination()
    store.reclaim()


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a read-only SQL statement against the layer tables."""
    # Suppress Spark's warning and stack trace about each view's glob path not being a directory.
    spark.sparkContext.setLogLevel("ERROR")
    _write_or_show(
        query_layers(
            _create_store(spark, options), options.statement, dict(options.parameter)
        ),
        options,
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query against the input tables."""
    query = get_query_registry()[options.name]
    kwargs = {"as_of": options.as_of} if options.as_of else {}
    if not kwargs.keys() <= inspect.signature(query).parameters.keys():
        raise SystemExit(f"{options.name} does not take --as-of")
    _write_or_show(query(spark, options.inputs, **kwargs), options)


def _create_store(spark: SparkSession, options: argparse.Namespace) -> Store:
    return Store(spark, options.store, options.period)


def _read_landed_payloads(
    spark: SparkSession, options: argparse.Namespace, *kinds: str
) -> DataFrame:
    return (
        Inputs(spark, options.inputs)
        .payloads(*kinds)
        .filter(col("landed_at") >= timestamp_lit(options.landed_since))
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show()


def _utc_time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    store, inputs, landed, as_of, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    store.add_argument("--store", required=True, help="folder of the store")
    store.add_argument(
        "--period",
        choices=PERIOD_WIDTHS,
        help="folder size (default: as each table declares)",
    )
    inputs.add_argument("--inputs", required=True, help="folder of the input tables")
    landed.add_argument(
        "--landed-since",
        type=_utc_time,
        default=datetime.min,
        help="leave older documents unread",
    )
    as_of.add_argument(
        "--as-of",
        type=_utc_time,
        default=utc_now(),
        help="ISO time to run for (default: now, UTC)",
    )
    output.add_argument(
        "--output",
        help="new folder for the whole result as Parquet (default: show its first rows)",
    )

    parser = argparse.ArgumentParser(
        prog="skyledger", description="Weather and climate analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("hourly", _hourly, store, inputs, landed, as_of)
    add_command("daily", _daily, store, inputs, landed, as_of).add_argument(
        "--location", default=runs.DEFAULT_LOCATION
    )
    add_command("rebuild", _rebuild, store, inputs, as_of)
    quality_cmd = add_command("quality", _quality, store, as_of)
    quality_cmd.add_argument(
        "--spike",
        type=float,
        default=Thresholds.spike,
        help="degrees by which a spike stands out",
    )
    quality_cmd.add_argument(
        "--max-rejected-share", type=float, default=Thresholds.max_rejected_share
    )
    add_command("lineage", _lineage, store, inputs, output)
    dashboard_cmd = add_command("dashboard", _dashboard, store, as_of, output)
    dashboard_cmd.add_argument("dataset", choices=DATASETS)
    dashboard_cmd.add_argument(
        "--days", type=int, default=Dashboard.days, help="range of the history"
    )
    dashboard_cmd.add_argument(
        "--city",
        action="append",
        help="a city to compare; may be repeated (default: all)",
    )
    add_command("describe", _describe, store, output).add_argument("layer")
    repair_cmd = add_command("repair", _repair, store, as_of, output)
    repair_cmd.add_argument(
        "--since",
        type=date.fromisoformat,
        help="first date to check (default: the retention cutoff)",
    )
    add_command("expire", _expire, store, as_of).add_argument(
        "--years", type=int, default=clean_layer.RETENTION_YEARS
    )
    add_command("compact", _compact, store)
    stream_cmd = add_command("stream", _stream, store, inputs)
    stream_cmd.add_argument("stream", choices=STREAMS)
    stream_cmd.add_argument(
        "--every", help="batch interval, like '5 minutes' (default: catch up and end)"
    )
    sql_cmd = add_command("sql", _sql, store, output)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument(
        "--parameter", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    query_names = sorted(get_query_registry())
    query_cmd = add_command("query", _query, inputs, output)
    query_cmd.add_argument(
        "name", choices=query_names, metavar="name", help=", ".join(query_names)
    )
    query_cmd.add_argument(
        "--as-of", type=_utc_time, help="ISO time to run for (default: the query's own)"
    )
    return parser
