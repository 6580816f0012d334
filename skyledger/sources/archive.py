"""Archive landed documents as JSON Lines partitioned by kind and date, or as one file per document."""

from collections.abc import Iterator
from uuid import uuid4

from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    create_map,
    hour,
    lit,
    replace,
    to_date,
    url_decode,
    when,
)

from skyledger.functions.time import compact_text
from skyledger.schemas import PAYLOAD_KEY
from skyledger.sources.columns import to_ddl_schema, empty_dataframe
from skyledger.sources.folders import Folder

ARCHIVE_TYPES = {
    "kind": "STRING",
    "payload_id": "BIGINT",
    "archive_date": "DATE",
    "file_name": "STRING",
    "body": "STRING",
    "landed_at": "TIMESTAMP_NTZ",
}
# By default Spark truncates timestamps to milliseconds and cannot read a body of more than 20 million characters.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": 2**31 - 1,
}

# File name prefix for each document kind.
FILE_PREFIXES = {
    "current": "current_weather",
    "forecast": "forecast",
    "climate": "noaa_climate",
}


def with_file_name(payloads: DataFrame) -> DataFrame:
    """Add each document's conventional ``file_name``.

    Station documents are named after their date range, the others after their city and landing time.
    """

    def string_or_null(column: str) -> Column:
        return (col(column) if column in payloads.columns else lit(None)).cast("string")

    prefix = create_map(
        *[lit(part) for entry in FILE_PREFIXES.items() for part in entry]
    )[col("kind")]
    date_range_stem = concat_ws(
        "_", prefix, string_or_null("start_date"), string_or_null("end_date")
    )
    city_stem = concat_ws(
        "_", prefix, string_or_null("city"), compact_text(col("landed_at"))
    )
    stem = when(col("kind") == "climate", date_range_stem).otherwise(city_stem)
    return payloads.withColumn("file_name", concat(stem, lit(".json")))


class Archive:
    """JSON Lines archive of all landed documents, valid or not, partitioned by kind, archive_date and batch.

    The conventional file name is stored only as a column: billions of small files would overwhelm the file system,
    and file names are not unique.
    """

    def __init__(self, home: Folder):
        self.home = home

    def add(self, payloads: DataFrame) -> None:
        """Append the ``payloads`` not yet archived. The input must be deduplicated; existing files are never modified.

        Files are written to a staging directory and each partition is then moved into place, so an interrupted job
        exposes no partial files and a retry adds only what is missing. Batches are named after their latest landing
        time, so the duplicate check reads only those that could contain an incoming payload.
        """
        entries = (
            with_file_name(payloads)
            .withColumn("archive_date", to_date("landed_at"))
            .select(*ARCHIVE_TYPES)
        )
        batch_name = concat(lit("batch="), compact_text(col("landed_at")))
        partition_stats = (
            entries.groupBy("kind", "archive_date")
            .agg(F.min(batch_name), F.max(batch_name))
            .collect()
        )
        batch_ranges = {
            f"kind={kind}/archive_date={day}": (first, last)
            for kind, day, first, last in partition_stats
        }
        if not batch_ranges:
            return
        candidate_batches = [
            f"{partition}/{batch}"
            for partition, (first, _) in batch_ranges.items()
            for batch in (self.home / partition).names("batch=")
            if batch >= first
        ]
        new_entries = entries.join(
            self._scan(candidate_batches), list(PAYLOAD_KEY), "left_anti"
        )
        write_id = uuid4().hex
        staging_dir = f"_incoming/{write_id}"
        balanced = new_entries.withColumn("hour", hour("landed_at")).hint(
            "rebalance", "kind", "archive_date", "hour"
        )
        writer = balanced.drop("hour").write.partitionBy("kind", "archive_date")
        writer.options(**JSON_OPTIONS).json(f"{self.home.path}/{staging_dir}")
        for partition, (_, last) in batch_ranges.items():
            if self.home.exists(f"{staging_dir}/{partition}"):
                self.home.move(
                    f"{staging_dir}/{partition}", f"{partition}/{last}-{write_id}"
                )

    def read(self) -> DataFrame:
        """Read all archived payloads for reprocessing. Filters on kind and archive_date prune partitions."""
        return self._scan(self.home.names("kind="))

    def _scan(self, folders: list[str]) -> DataFrame:
        spark = self.home.spark
        if not folders:
            return empty_dataframe(spark, ARCHIVE_TYPES)
        reader = spark.read.schema(to_ddl_schema({**ARCHIVE_TYPES, "batch": "STRING"}))
        reader = reader.options(
            basePath=self.home.path, mode="FAILFAST", **JSON_OPTIONS
        )
        return reader.json([f"{self.home.path}/{folder}" for folder in folders]).select(
            *ARCHIVE_TYPES
        )


def read_document_files(
    spark: SparkSession, folder: str, pattern: str = "*.json"
) -> DataFrame:
    """Read each matching file as one row of ``file_name`` and ``body``, keeping multiline documents intact.

    Returns an empty DataFrame if ``folder`` does not exist.
    """
    if not Folder(spark, folder).exists():
        return empty_dataframe(spark, {"file_name": "STRING", "body": "STRING"})
    files = spark.read.text(folder, wholetext=True, pathGlobFilter=pattern)
    # Spark reports URI-encoded file names. Escape literal plus signs so url_decode does not turn them into spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    return files.select(file_name.alias("file_name"), col("value").alias("body"))


def write_document_files(documents: DataFrame, folder: str) -> None:
    """Write each non-empty ``body`` verbatim to ``file_name``, for tools that expect one file per document.

    File names must be unique and ``folder`` must not exist. Executors write each file atomically, so failed tasks
    can be retried safely.
    """
    target = Folder(documents.sparkSession, folder)
    if target.exists():
        raise FileExistsError(f"{folder} exists already")
    target_uri = target.uri

    def write_partition(rows: Iterator[Row]) -> None:
        fs, path = FileSystem.from_uri(target_uri)
        fs.create_dir(path)
        temp_path = f"{path}/.{uuid4().hex}"
        for file_name, body in rows:
            if "/" in file_name:
                raise ValueError(f"{file_name!r} is not a plain file name")
            with fs.open_output_stream(temp_path, compression=None) as file:
                file.write(body.encode())
            fs.move(temp_path, f"{path}/{file_name}")

    documents.filter(col("body") != "").select("file_name", "body").foreachPartition(
        write_partition
    )
