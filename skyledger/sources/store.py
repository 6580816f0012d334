"""Storage for the raw, clean and analytics layers, auxiliary tables and job state under one root folder."""

from datetime import datetime

from pyspark.sql import SparkSession

from skyledger import schemas
from skyledger.functions.time import as_utc
from skyledger.schemas import Period, TableSpec
from skyledger.sources.archive import Archive
from skyledger.sources.folders import Folder
from skyledger.sources.table import Table


class Store:
    """Provides access to the tables under ``root``. Opening a store writes nothing.

    ``period`` overrides each table's partition granularity. It can be changed at any time and applies to later writes.
    """

    def __init__(self, spark: SparkSession, root: str, period: Period | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.period = period
        self._tables: dict[TableSpec, Table] = {}
        self.readings = self.table(schemas.READINGS)
        self.forecasts = self.table(schemas.FORECASTS)
        self.records = self.table(schemas.RECORDS)
        self.daily = self.table(schemas.DAILY)
        self.trends = self.table(schemas.TRENDS)
        self.patterns = self.table(schemas.PATTERNS)
        self.quarantine = self.table(schemas.QUARANTINE)
        self.archive = Archive(self.root / "archive")

    def table(self, spec: TableSpec) -> Table:
        """Return the table for ``spec``, located at ``<root>/<layer>/<name>``."""
        table_dir = self.root / spec.name.replace(".", "/")
        return self._tables.setdefault(
            spec, Table(spec, table_dir, self.period or spec.period)
        )

    def layer_tables(self) -> list[Table]:
        """Return the six tables in the raw, clean and analytics layers."""
        return [
            self.readings,
            self.forecasts,
            self.records,
            self.daily,
            self.trends,
            self.patterns,
        ]

    def existing_tables(self) -> list[Table]:
        """Return all layer and auxiliary tables that have been created or written to."""
        return [
            table
            for table in (
                *self.layer_tables(),
                *map(self.table, schemas.AUXILIARY_TABLES),
            )
            if table.exists()
        ]

    def initialize(self) -> None:
        """Create any missing layer tables, leaving existing data unchanged."""
        for table in self.layer_tables():
            table.create()

    def reclaim(self) -> None:
        """Call ``Table.reclaim`` on every table accessed through this instance."""
        for table in list(self._tables.values()):
            table.reclaim()

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location of the named stream, which is stored alongside its target tables."""
        return f"{self.root.path}/_streams/{stream_name}"

    def has_finished(self, job: str, as_of: datetime) -> bool:
        """Return whether the job run for ``as_of`` has completed."""
        return (self.root / f"_runs/{job}").exists(_format_run_name(as_of))

    def mark_finished(self, job: str, as_of: datetime) -> None:
        """Write a completion marker for a job run."""
        (self.root / f"_runs/{job}").create_text(_format_run_name(as_of), "")


def _format_run_name(as_of: datetime) -> str:
    return f"{as_utc(as_of):%Y%m%dT%H%M%S.%f}"
