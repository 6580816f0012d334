"""Versioned snapshots that track which Parquet folders make up a table.

Overwriting folders in place loses rows if the job fails between the delete and the rename. Instead, each write goes
to a new folder and is committed by a numbered manifest that lists the active folders::

    weather_daily/_versions/7.json
    weather_daily/write=4f1c.../period=2025-02/part-*.parquet
    weather_daily/write=9b07.../period=2025-03/part-*.parquet

A failed job leaves the table unchanged, and a DataFrame read before a write remains valid after it.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame

from skyledger.schemas import TableSpec
from skyledger.sources.columns import to_ddl_schema, empty_dataframe
from skyledger.sources.days import Days
from skyledger.sources.folders import Folder

# Files are sorted by this internal date column so that date-filtered reads can skip the rest of the partition.
LAYOUT_DAY_COLUMN = "_day"
# Within a day, rows are sorted by hours since the epoch. Unlike TIMESTAMP_NTZ, this supports Parquet data skipping.
LAYOUT_HOUR_COLUMN = "_hour"
# Upserts use this internal column to record the folder of the existing row that a new row supersedes, if any.
SUPERSEDES_COLUMN = "_displaces"
# The internal columns, plus the two partition columns encoded in the folder paths.
LAYOUT_TYPES = {
    LAYOUT_DAY_COLUMN: "DATE",
    LAYOUT_HOUR_COLUMN: "INT",
    SUPERSEDES_COLUMN: "STRING",
    "write": "STRING",
    "period": "STRING",
}
# The partition value for rows that have no date.
ALL_TIME_PERIOD = "all"


@dataclass(frozen=True)
class Snapshot:
    """The contents of a table at a given version. Version 0 means the table has not been created."""

    spec: TableSpec
    home: Folder
    version: int = 0
    folders: tuple[str, ...] = ()
    declared_columns: tuple[str, ...] = ()

    @classmethod
    def newest(cls, spec: TableSpec, table_dir: Folder) -> "Snapshot":
        """Load the latest snapshot of the table in ``table_dir``."""
        versions_dir = table_dir / "_versions"
        version = _find_latest_version(versions_dir)
        if not version:
            return cls(spec, table_dir)
        manifest = json.loads(versions_dir.read_text(f"{version}.json"))
        return cls(
            spec,
            table_dir,
            version,
            tuple(manifest["folders"]),
            tuple(manifest["columns"]),
        )

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``, in which case only overlapping partitions are listed.

        If the partition date is one of the table's own columns, later filters on that column also prune partitions.
        """
        if days is not None:
            df = self.overlapping(days).scan().filter(days.contains(LAYOUT_DAY_COLUMN))
        elif self.spec.day in self.spec.types and (
            calendar_sql := self.calendar_query(self.spec.day)
        ):
            df = self.scan().join(
                self.home.spark.sql(calendar_sql).hint("broadcast"),
                ["period", self.spec.day],
            )
        else:
            df = self.scan()
        return df.selectExpr(*self.spec.types)

    def rows(self) -> DataFrame:
        """Read all rows, for queries that will not filter by date."""
        return self.scan().selectExpr(*self.spec.types)

    def calendar_query(self, column: str) -> str | None:
        """Build SQL that maps each ``period`` to its dates in ``column``, or ``None`` if any row has no date.

        Joining a table to this query lets Spark apply dynamic partition pruning to date filters.
        An empty table also returns ``None``.
        """
        periods = sorted(set(map(period_of, self.folders)))
        if not periods or not all(periods):
            return None
        bounds = {period: Days.of_period(period).ranges[0] for period in periods}
        values = ", ".join(
            f"('{period}', DATE '{first}', DATE '{last}')"
            for period, (first, last) in bounds.items()
        )
        return f"SELECT period, explode(sequence(first, last)) AS {column} FROM VALUES {values} t(period, first, last)"

    def scan(self) -> DataFrame:
        """Read all rows as stored, including the ``LAYOUT_TYPES`` columns."""
        spark = self.home.spark
        types = self.spec.types | LAYOUT_TYPES
        if not self.folders:
            return empty_dataframe(spark, types)
        paths = [f"{self.home.path}/{folder}" for folder in self.folders]
        return (
            spark.read.schema(to_ddl_schema(types))
            .option("basePath", self.home.path)
            .parquet(*paths)
        )

    def only(self, folders: Iterable[str]) -> "Snapshot":
        """Return a copy of this snapshot that contains only the given folders."""
        return replace(self, folders=tuple(folders))

    def overlapping(self, days: Days) -> "Snapshot":
        """Prune the snapshot to the partitions that overlap ``days``, without filtering their rows."""
        return self.only(
            folder for folder in self.folders if days.overlaps(period_of(folder))
        )

    def successor(
        self, added: Sequence[str] = (), dropped: Collection[str] = ()
    ) -> "Snapshot":
        """Return the next version, with the given folders added and dropped."""
        retained = sorted(set(self.folders).difference(dropped))
        return Snapshot(
            self.spec,
            self.home,
            self.version + 1,
            (*retained, *added),
            tuple(self.spec.column_names),
        )

    def publish(self) -> None:
        """Commit this snapshot. Raises ``FileExistsError`` if another writer committed the same version first."""
        manifest = {
            "columns": self.spec.own_types,
            "key": self.spec.key,
            "folders": self.folders,
        }
        (self.home / "_versions").create_text(
            f"{self.version}.json", json.dumps(manifest, indent=1)
        )


def period_of(folder: str) -> str:
    """Extract the period from a folder path, in the format expected by ``Days.overlaps``."""
    return folder.rpartition("=")[2].removeprefix(ALL_TIME_PERIOD)


def _find_latest_version(versions_dir: Folder) -> int:
    """Find the latest version by exponential search. Versions are contiguous, so no full listing is needed."""
    upper_bound = 1
    while versions_dir.exists(f"{upper_bound}.json"):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda version: not versions_dir.exists(f"{version}.json"),
    )
