"""Queries that validate, flatten, archive and load landed documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import format_string

from skyledger.operators import documents, keys, provenance
from skyledger.plans import loads
from skyledger.plans.lineage import rebuild_lineage_tables
from skyledger.plans.restore import restore_forecasts
from skyledger.queries.common import create_store
from skyledger.sources.archive import write_document_files
from skyledger.sources.inputs import Inputs
from skyledger.sources.store import Store


def flatten_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid current-conditions document into one typed reading, keeping its raw JSON."""
    return documents.flatten_current(_parse_payloads(spark, data_dir, "current"))


def flatten_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid forecast document into one typed row per three-hour slot."""
    return documents.flatten_forecast(_parse_payloads(spark, data_dir, "forecast"))


def flatten_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid station document into one typed row per station, date and datatype."""
    return documents.flatten_climate(_parse_payloads(spark, data_dir, "climate"))


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the fetch log with the readings from landed documents, without deduplicating."""
    log_df = Inputs(spark, data_dir).table("weather_current")
    return keys.union_batches(
        [log_df, flatten_current(spark, data_dir).drop("raw_json")]
    )


def quarantine_payloads(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Validate all landed documents, quarantine the invalid ones, and return the quarantine table."""
    store = create_store(spark, store_root)
    loads.quarantine_invalid_payloads(store, Inputs(spark, data_dir).payloads())
    return store.quarantine.read()


def stamp_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every landed JSON object, filling in ``extracted_at`` and ``source`` where missing."""
    stamped_df = provenance.stamp_provenance(Inputs(spark, data_dir).payloads())
    return stamped_df.select(
        "kind", "payload_id", "extracted_at", "source", "stamped", "body"
    )


def archive_payloads(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Archive all landed documents by kind and date, then read back and return the archive."""
    store = create_store(spark, store_root)
    store.archive.add(Inputs(spark, data_dir).payloads())
    return store.archive.read().drop("landed_at")


def replay_archive(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Export one file per forecast document, restore the forecast table from them, and return a per-file report."""
    store = create_store(spark, store_root)
    export_dir = f"{store.root.path}/exported_forecasts"
    file_name = format_string("forecast_%d.json", "payload_id")
    write_document_files(
        Inputs(spark, data_dir).payloads("forecast").withColumn("file_name", file_name),
        export_dir,
    )
    return restore_forecasts(store, export_dir)


def load_current_weather(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Load the logged readings, insert new readings from landed documents, and return the table."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, store_root)
    loads.load_fetch_logs(inputs, store.readings)
    loads.load_current_weather(store, inputs.payloads("current"))
    return store.readings.read().drop("raw_json")


def load_forecasts(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Load the logged forecast slots, upsert the landed forecast issues, and return the table."""
    inputs = Inputs(spark, data_dir)
    store = create_store(spark, store_root)
    loads.load_fetch_logs(inputs, store.forecasts)
    loads.load_forecasts(store, inputs.payloads("forecast"))
    return store.forecasts.read().drop("raw_json")


def load_climate_records(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Load the logged station records, upsert the landed revisions and backfills, and return the table."""
    inputs = Inputs(spark, data_dir)
    store = _create_store_with_records(inputs, store_root)
    loads.load_climate_records(store, inputs.payloads("climate"))
    return store.records.read().drop("raw_json")


def append_with_key_check(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Append station documents with no key conflicts to the logged records, and return a per-document report."""
    inputs = Inputs(spark, data_dir)
    store = _create_store_with_records(inputs, store_root)
    return loads.append_station_documents(store, inputs.payloads("climate")).drop(
        "null_keys"
    )


def document_lineage(
    spark: SparkSession, data_dir: str, store_root: str | None = None
) -> DataFrame:
    """Write the lineage tables and return each document's counts of added, replaced and dropped raw rows."""
    return rebuild_lineage_tables(
        create_store(spark, store_root), Inputs(spark, data_dir)
    )


def _parse_payloads(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return documents.parse(Inputs(spark, data_dir).payloads(kind), kind)


def _create_store_with_records(inputs: Inputs, store_root: str | None) -> Store:
    store = create_store(inputs.spark, store_root)
    loads.load_fetch_logs(inputs, store.records)
    return store
