"""Keyed appends, upserts and overwrites for Parquet tables, which have no native ``MERGE``.

Every write is atomic; see ``snapshot``. Writes never delete files: ``Table.reclaim`` removes folders written and
superseded in the same run, and ``Table.unused_folders`` lists the rest. A table supports one writer at a time.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import accumulate
from typing import Literal
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lag,
    lit,
    row_number,
    struct,
    substring,
    unix_date,
    when,
    xxhash64,
)

from skyledger.functions.logic import all_not_null
from skyledger.functions.time import EPOCH, HOUR
from skyledger.operators import joins
from skyledger.operators.keys import (
    first_per_key,
    upsert_rows,
    parse_sort_order,
    union_batches,
)
from skyledger.operators.ranges import (
    first_per_key_in_bulk,
    deduplicate_and_range_partition,
)
from skyledger.schemas import Period, TableSpec
from skyledger.session import collect_aggregates
from skyledger.sources.days import Days
from skyledger.sources.folders import Folder
from skyledger.sources.snapshot import (
    ALL_TIME_PERIOD,
    SUPERSEDES_COLUMN,
    LAYOUT_HOUR_COLUMN,
    LAYOUT_DAY_COLUMN,
    Snapshot,
    period_of,
)

# Length of the ISO date prefix used as the partition value at each granularity.
PERIOD_WIDTHS = {"year": 4, "month": 7, "day": 10}

OnConflict = Literal["error", "skip"]


class KeyViolation(ValueError):
    """Raised when a write is rejected because a key is null, duplicated or already in the table."""


@dataclass(frozen=True)
class ChangeSet:
    """The pending changes of an uncommitted upsert.

    Attributes:
        days: The affected dates; empty if the upsert is a no-op.
        rows: The incoming rows being written and the existing rows they supersede.
        size: An upper bound on the row count of ``rows``.
        after: The table snapshot with the upsert applied.
    """

    days: Days
    rows: DataFrame
    size: int
    after: Snapshot


@dataclass(frozen=True)
class _ConflictCandidates:
    """Existing ``rows`` that may conflict with a batch. ``in_bulk`` means both sides may be arbitrarily large."""

    rows: DataFrame
    in_bulk: bool


class Table:
    """A table stored in the ``home`` folder and partitioned by ``period``.

    Writes match columns by name and cast them to the declared types. Missing columns are null; extra ones are ignored.
    ``rebuild``, ``append`` and ``upsert`` evaluate their input more than once, so cache it if it is expensive.
    """

    def __init__(self, spec: TableSpec, home: Folder, period: Period):
        self.spec = spec
        self.home = home
        self.period = period
        self._written: set[str] = set()

    def snapshot(self) -> Snapshot:
        """Return the latest snapshot."""
        return Snapshot.newest(self.spec, self.home)

    def exists(self) -> bool:
        """Return whether the table has been created or written to."""
        return self.snapshot().version > 0

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            Snapshot(self.spec, self.home).successor().publish()

    def read(self, days: Days | None = None) -> DataFrame:
        """Read all rows, or only those for ``days``. An empty or missing table still returns the full schema."""
        return self.snapshot().read(days)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must not contain duplicate keys."""
        snapshot = self.snapshot()
        snapshot.successor(self._write(df), dropped=snapshot.folders).publish()

    def rebuild(self, df: DataFrame, order_by: Sequence[str] = ()) -> None:
        """Overwrite the table with the first row per key in ``df``, ranked by ``order_by`` (default: precedence).

        A single shuffle handles both deduplication and file layout, with a bounded number of rows per task.
        """
        key, snapshot = self._key(), self.snapshot()
        order_by = order_by or self.spec.precedence or key
        layout_df = self._with_layout(df, order_by)
        deduped_df = deduplicate_and_range_partition(
            layout_df,
            key,
            order_by,
            ["period", LAYOUT_HOUR_COLUMN],
            self.spec.filed_by_key,
        )
        output_df = deduped_df.select(
            *self.spec.types, LAYOUT_DAY_COLUMN, LAYOUT_HOUR_COLUMN, "period"
        )
        snapshot.successor(self._save(output_df), dropped=snapshot.folders).publish()

    def rewrite(self, days: Days, transform: Callable[[DataFrame], DataFrame]) -> None:
        """Overwrite the partitions that overlap ``days`` by applying ``transform`` to all their rows."""
        snapshot = self.snapshot()
        affected = snapshot.overlapping(days)
        snapshot.successor(
            self._write(transform(affected.rows())), dropped=affected.folders
        ).publish()

    def put(self, df: DataFrame, days: Days) -> None:
        """Write deduplicated rows, which must all fall within ``days``, replacing existing rows with the same key.

        This reads ``df`` once and rewrites whole partitions, which is faster than ``upsert`` when most of them change.
        """
        if days:
            self.rewrite(
                days,
                lambda existing_df: upsert_rows(
                    self._conform(df), existing_df, self._key()
                ),
            )

    def append(
        self,
        df: DataFrame,
        on_conflict: OnConflict = "error",
        tiebreak: Sequence[str] = (),
    ) -> None:
        """Insert rows with new keys without modifying existing rows or rewriting files.

        With ``error``, a null, duplicate or existing key raises ``KeyViolation`` and nothing is written. With ``skip``,
        rows with a null or existing key are dropped, and duplicates are resolved by the table's precedence and then
        by ``tiebreak``.
        """
        if on_conflict not in ("error", "skip"):
            raise ValueError(
                f"on_conflict must be 'error' or 'skip', not {on_conflict!r}"
            )
        key, snapshot = self._key(), self.snapshot()
        batch_df = self._conform(df, tiebreak)
        if on_conflict == "skip":
            batch_df = batch_df.filter(all_not_null(*key))
        candidates = self._rivals(batch_df, snapshot)
        if candidates is None:
            return
        if on_conflict == "skip":
            batch_df = self._contest(batch_df, candidates, tiebreak).filter(
                isnull(SUPERSEDES_COLUMN)
            )
        elif (
            duplicate := batch_df.select(key)
            .union(candidates.rows.select(key))
            .groupBy(key)
            .count()
            .filter("count > 1")
            .first()
        ):
            raise KeyViolation(
                f"{self.spec.name} would hold the key {tuple(duplicate)[:-1]} more than once"
            )
        if added := self._write(batch_df):
            snapshot.successor(added).publish()

    def upsert(self, df: DataFrame, tiebreak: Sequence[str] = ()) -> None:
        """Insert rows with new keys, and replace existing rows when the incoming row takes precedence.

        ``tiebreak`` orders incoming rows of equal precedence. A null key raises ``KeyViolation``. Only folders that
        contain a superseded row are rewritten.
        """
        with self.upserting(df, tiebreak):
            pass

    @contextmanager
    def upserting(
        self, df: DataFrame, tiebreak: Sequence[str] = ()
    ) -> Iterator[ChangeSet]:
        """Stage an ``upsert`` and commit it only if the ``with`` block exits without an error.

        Update downstream tables inside the block. If the job fails there, a retry yields the same change set, so
        they never miss a change.
        """
        key, snapshot = self._key(), self.snapshot()
        batch_df = self._conform(df, tiebreak)
        added, days, stale_folders, size = [], [], [], 0
        if (candidates := self._rivals(batch_df, snapshot)) is not None:
            should_write = isnull(SUPERSEDES_COLUMN) | _takes_precedence(
                self.spec.precedence
            )
            upserts_df = self._lay_out(
                self._contest(batch_df, candidates, tiebreak).filter(should_write),
                [SUPERSEDES_COLUMN],
            )
            observation = Observation()
            metrics = collect_set(LAYOUT_DAY_COLUMN).alias("days"), collect_set(
                SUPERSEDES_COLUMN
            ).alias("losers")
            if added := self._save(
                upserts_df.observe(observation, *metrics, count("*").alias("rows"))
            ):
                days = observation.get["days"]
                stale_folders = observation.get["losers"]
                size = 2 * observation.get["rows"]

        staged_df = snapshot.only(added).scan()
        affected = snapshot.only(sorted(stale_folders))
        changed_df = staged_df.select(*self.spec.types)
        if affected.folders:
            existing_df = affected.rows()
            updated_keys = staged_df.filter(isnotnull(SUPERSEDES_COLUMN)).select(*key)
            added += self._write(existing_df.join(updated_keys, key, "left_anti"))
            changed_df = changed_df.unionByName(
                existing_df.join(updated_keys, key, "left_semi")
            )
        next_snapshot = snapshot.successor(added, dropped=affected.folders)
        yield ChangeSet(Days.of(days), changed_df, size, next_snapshot)
        if added:
            next_snapshot.publish()

    def compact(self) -> None:
        """Compact the small folders left by frequent appends into one folder per period."""
        snapshot = self.snapshot()
        folder_counts = Counter(map(period_of, snapshot.folders))
        fragmented = tuple(
            folder
            for folder in snapshot.folders
            if folder_counts[period_of(folder)] > 1
        )
        if fragmented:
            snapshot.successor(
                self._write(snapshot.only(fragmented).rows()), dropped=fragmented
            ).publish()

    def reclaim(self) -> None:
        """Delete folders written by this instance that the latest snapshot no longer references.

        Must not run during a write. Invalidates DataFrames that were read before those folders were superseded.
        """
        unused = self._written and self._written - set(self.snapshot().folders)
        self._written = self._written - unused
        active_write_dirs = {folder.partition("/")[0] for folder in self._written}
        for folder in unused:
            write_dir = folder.partition("/")[0]
            self.home.remove(folder if write_dir in active_write_dirs else write_dir)

    def unused_folders(self) -> list[str]:
        """List the paths of superseded and orphaned folders, which are safe to delete while no job uses the table."""
        all_folders = [
            folder
            for write_dir in self.home.names("write=")
            for folder in self._folders_of(write_dir)
        ]
        return [
            f"{self.home.path}/{folder}"
            for folder in sorted(set(all_folders) - set(self.snapshot().folders))
        ]

    def _conform(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        input_columns = set(df.columns)
        types = self.spec.types
        casts = [
            f"CAST({name if name in input_columns else 'NULL'} AS {types[name]}) AS {name}"
            for name in types
        ]
        return df.selectExpr(
            *casts,
            *[name for name in _column_names(extra_columns) if name not in types],
        )

    def _key(self) -> list[str]:
        if not self.spec.key:
            raise ValueError(
                f"{self.spec.name} has no key, so it can only be replaced or rewritten"
            )
        return list(self.spec.key)

    def _day(self) -> Column:
        return expr(self.spec.day or "DATE '1970-01-01'")

    def _hour(self) -> Column:
        return unix_date(self._day()) * 24 + expr(self.spec.hour)

    def _rivals(
        self, batch_df: DataFrame, snapshot: Snapshot
    ) -> _ConflictCandidates | None:
        """Return a superset of the existing rows that share a key with ``batch_df``, or ``None`` for an empty batch.

        Only hours present in the batch are scanned. A batch usually has one or two dense hours and late rows spread
        over many more. Sparse hours are filtered by a broadcast semi join, so only dense hours are shuffled in full.
        """
        key_hash = xxhash64(*self.spec.key)
        keys_df = batch_df.select(
            when(all_not_null(*self.spec.key), self._hour()).alias("hour"),
            key_hash.alias("_hash"),
        )
        stats = collect_aggregates(
            keys_df, rows=count("*"), keyed=count("hour"), hours=collect_set("hour")
        )
        if stats["keyed"] < stats["rows"]:
            raise KeyViolation(
                f"{self.spec.name} takes no row whose key {self.spec.key} or date is null"
            )
        if not stats["rows"]:
            return None
        sparse_hours, dense_hours = stats["hours"], []
        if stats["rows"] > joins.MAX_BROADCAST_KEYS:
            counts = dict(keys_df.groupBy("hour").count().collect())
            hours_by_count = sorted(counts, key=counts.get)
            num_sparse = sum(
                total <= joins.MAX_BROADCAST_KEYS
                for total in accumulate(map(counts.get, hours_by_count))
            )
            sparse_hours = hours_by_count[:num_sparse]
            dense_hours = hours_by_count[num_sparse:]
        hashes_df = keys_df.filter(~_is_in("hour", dense_hours)).select("_hash")
        matched_df = _scan_hours(snapshot, sparse_hours).join(
            broadcast(hashes_df), key_hash == col("_hash"), "left_semi"
        )
        return _ConflictCandidates(
            matched_df.unionByName(_scan_hours(snapshot, dense_hours)),
            in_bulk=bool(dense_hours),
        )

    def _contest(
        self,
        batch_df: DataFrame,
        candidates: _ConflictCandidates,
        tiebreak: Sequence[str],
    ) -> DataFrame:
        """Return the top-ranked row per key in ``batch_df``, with any conflicting existing row in ``_rival``.

        Both sides share one shuffle. The existing row sorts first, and each task emits at most two rows per key,
        so heavily duplicated keys cannot cause skew.
        """
        key = self._key()
        order_by = ["-_stored", *self.spec.precedence, *tiebreak]
        folder = concat(lit("write="), "write", lit("/period="), "period").alias(
            "folder"
        )
        existing_df = candidates.rows.select(
            *key, struct(folder, *_column_names(self.spec.precedence)).alias("_stored")
        )
        top_n_per_key = first_per_key_in_bulk if candidates.in_bulk else first_per_key
        top_two_df = top_n_per_key(
            union_batches([batch_df, existing_df]), key, order_by, 2
        )
        window = Window.partitionBy(*key).orderBy(*parse_sort_order(order_by))
        ranked_df = top_two_df.withColumns(
            {"_rival": lag("_stored").over(window), "_place": row_number().over(window)}
        )
        deduped_df = ranked_df.filter(
            "_stored IS NULL AND (_place = 1 OR _rival IS NOT NULL)"
        )
        return deduped_df.withColumn(SUPERSEDES_COLUMN, col("_rival.folder"))

    def _write(self, df: DataFrame) -> list[str]:
        return self._save(self._lay_out(df))

    def _lay_out(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Add layout columns and rebalance for writing, which coalesces small days and splits large ones."""
        return self._with_layout(df, extra_columns).hint(
            "rebalance", *[LAYOUT_DAY_COLUMN] if self.spec.day else []
        )

    def _with_layout(self, df: DataFrame, extra_columns: Sequence[str]) -> DataFrame:
        has_date = self.spec.day is not None
        period = (
            substring(self._day().cast("string"), 1, PERIOD_WIDTHS[self.period])
            if has_date
            else lit(None)
        )
        layout = {
            LAYOUT_DAY_COLUMN: self._day(),
            LAYOUT_HOUR_COLUMN: self._hour(),
            "period": coalesce(period, lit(ALL_TIME_PERIOD)),
        }
        return self._conform(df, extra_columns).withColumns(layout)

    def _save(self, output_df: DataFrame) -> list[str]:
        """Write rows to new partition folders, one per period, and return their relative paths."""
        write_dir = f"write={uuid4()}"
        writer = output_df.sortWithinPartitions(
            "period", LAYOUT_HOUR_COLUMN
        ).write.partitionBy("period")
        writer.parquet(f"{self.home.path}/{write_dir}", compression="zstd")
        folders = self._folders_of(write_dir)
        self._written.update(folders)
        return folders

    def _folders_of(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{period}"
            for period in (self.home / write_dir).names("period=")
        ]


def _is_in(column: str, values: Sequence[int]) -> Column:
    return expr(f"{column} IN ({', '.join(map(str, values))})" if values else "false")


def _scan_hours(snapshot: Snapshot, hours: Sequence[int]) -> DataFrame:
    days = Days.of((EPOCH + hour * HOUR).date() for hour in hours)
    return snapshot.overlapping(days).scan().filter(_is_in(LAYOUT_HOUR_COLUMN, hours))


def _column_names(order_by: Sequence[str]) -> list[str]:
    return [name.removeprefix("-") for name in order_by]


def _takes_precedence(precedence: Sequence[str]) -> Column:
    """Build a condition that is true when the incoming row takes precedence over the existing row.

    Structs compare field by field, so descending fields are handled by swapping the operands.
    """
    if not precedence:
        return lit(True)
    left, right = [], []
    for sort_key, name in zip(precedence, _column_names(precedence)):
        incoming = col(name)
        existing = col("_rival")[name].alias(name)
        left.append(existing if sort_key.startswith("-") else incoming)
        right.append(incoming if sort_key.startswith("-") else existing)
    return struct(*left) < struct(*right)
