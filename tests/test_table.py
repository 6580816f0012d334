"""Tests for keyed writes to Parquet tables."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from skyledger.schemas import TableSpec
from skyledger.sources.days import Days
from skyledger.sources.store import Store
from skyledger.sources.table import KeyViolation
from tests.builders import make_df
from tests.support import assert_same_rows

NOTES = TableSpec(
    "test.notes",
    "day DATE, name STRING, version INT, text STRING",
    key=("day", "name"),
    day="day",
    precedence=("-version",),
)
JAN = date(2025, 1, 31)
FEB = date(2025, 2, 1)
MAR = date(2025, 3, 1)
STORED_ROWS = [(JAN, "a", 2, "old"), (FEB, "a", 2, "old"), (FEB, "b", 2, "old")]


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES.columns, rows)


@pytest.fixture
def table(store, notes):
    table = store.table(NOTES)
    table.replace(notes(*STORED_ROWS))
    return table


def test_missing_table_reads_as_empty_with_schema(store, notes):
    table = store.table(NOTES)
    assert (
        not table.exists()
        and table.read().dtypes == notes().dtypes
        and table.read().isEmpty()
    )


def test_create_preserves_existing_rows(table):
    table.create()
    assert_same_rows(table.read(), STORED_ROWS)


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, table):
    table.append(
        make_df(
            spark,
            "version BIGINT, other INT, name STRING, day STRING",
            [(7, 0, "c", "2025-03-01")],
        )
    )
    assert_same_rows(table.read(), [*STORED_ROWS, (MAR, "c", 7, None)])


@pytest.mark.parametrize(
    "clash",
    [(FEB, "a", 9, "stored"), (MAR, "c", 9, "repeated"), (MAR, None, 9, "null")],
)
def test_append_rejects_entire_batch_on_key_violation(table, notes, clash):
    with pytest.raises(KeyViolation):
        table.append(notes((MAR, "c", 1, "new"), clash))
    assert_same_rows(table.read(), STORED_ROWS)


def test_append_in_skip_mode_inserts_only_new_keys_without_rewriting_files(
    table, notes
):
    original_files = set(table.read().inputFiles())
    table.append(
        notes(
            (FEB, "a", 9, "x"),
            (MAR, None, 9, "x"),
            (FEB, "c", 1, "x"),
            (FEB, "c", 3, "new"),
        ),
        "skip",
    )
    assert_same_rows(table.read(), [*STORED_ROWS, (FEB, "c", 3, "new")])
    assert original_files < set(table.read().inputFiles())


def test_upsert_follows_precedence_and_rewrites_only_changed_partitions(table, notes):
    january_files = table.read(Days.of([JAN])).inputFiles()
    table.upsert(
        notes(
            (JAN, "a", 1, "older"),
            (FEB, "a", 3, None),
            (FEB, "b", 2, "tie"),
            (MAR, "a", 1, "new"),
        )
    )
    assert_same_rows(
        table.read(),
        [STORED_ROWS[0], (FEB, "a", 3, None), STORED_ROWS[2], (MAR, "a", 1, "new")],
    )
    assert (
        table.read(Days.of([JAN])).inputFiles() == january_files
        and len(january_files) == 1
    )


@pytest.mark.parametrize("limit", [0, 1])
def test_upsert_gives_same_result_when_days_exceed_broadcast_limit(
    table, notes, monkeypatch, limit
):
    monkeypatch.setattr("skyledger.operators.joins.MAX_BROADCAST_KEYS", limit)
    table.upsert(
        notes((JAN, "a", 3, "new"), (FEB, "a", 3, "new"), (FEB, "b", 1, "older"))
    )
    assert_same_rows(
        table.read(), [(JAN, "a", 3, "new"), (FEB, "a", 3, "new"), (FEB, "b", 2, "old")]
    )


def test_upsert_without_precedence_overwrites_existing_row(store, table, notes):
    store.table(replace(NOTES, precedence=())).upsert(notes((JAN, "a", 1, "incoming")))
    assert_same_rows(table.read(), [(JAN, "a", 1, "incoming"), *STORED_ROWS[1:]])


def test_put_ignores_precedence_and_preserves_other_keys(table, notes):
    table.put(notes((FEB, "a", 1, "put"), (FEB, "c", 1, "put")), Days.of([FEB]))
    assert_same_rows(
        table.read(),
        [STORED_ROWS[0], (FEB, "a", 1, "put"), STORED_ROWS[2], (FEB, "c", 1, "put")],
    )


def test_replayed_and_empty_batches_create_no_new_version(table, notes):
    initial_version = table.snapshot().version
    for batch_df in (notes(*STORED_ROWS), notes()):
        table.upsert(batch_df)
        table.append(batch_df, "skip")
    assert table.snapshot().version == initial_version


def test_upsert_rejects_null_keys(table, notes):
    with pytest.raises(KeyViolation):
        table.upsert(notes((None, "a", 9, "x")))


def test_upsert_requires_table_key(store, notes):
    with pytest.raises(ValueError, match="has no key"):
        store.table(replace(NOTES, key=())).upsert(notes(*STORED_ROWS))


def test_pending_upsert_exposes_new_and_replaced_rows_and_aborts_on_interrupt(
    table, notes
):
    batch_df = notes((JAN, "a", 1, "loses"), (FEB, "a", 3, "wins"))
    with pytest.raises(KeyboardInterrupt), table.upserting(batch_df) as change:
        assert change.days == Days.of([FEB])
        assert_same_rows(change.rows, [(FEB, "a", 3, "wins"), (FEB, "a", 2, "old")])
        assert_same_rows(
            change.after.read(change.days),
            [(FEB, "a", 3, "wins"), (FEB, "b", 2, "old")],
        )
        raise KeyboardInterrupt
    assert_same_rows(table.read(), STORED_ROWS)


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException):
        table.replace(
            table.read().withColumn(
                "text", when(col("name") == "b", raise_error("stopped"))
            )
        )
    assert_same_rows(table.read(), STORED_ROWS)


def test_concurrent_write_fails_instead_of_overwriting_earlier_commit(table, notes):
    with pytest.raises(FileExistsError), table.upserting(notes((MAR, "slow", 1, "x"))):
        table.upsert(notes((MAR, "fast", 1, "x")))
    assert_same_rows(table.read(), [*STORED_ROWS, (MAR, "fast", 1, "x")])


def test_replace_retains_old_files_so_earlier_snapshot_stays_readable(table, notes):
    snapshot_df = table.read()
    table.replace(notes())
    assert table.read().isEmpty()
    assert_same_rows(snapshot_df, STORED_ROWS)
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "period=2025-01-31",
        "period=2025-02-01",
    ]


def test_supports_mixed_partition_granularities(spark, store, notes):
    yearly_table = Store(spark, store.root.path, period="year").table(NOTES)
    yearly_table.replace(notes(*STORED_ROWS))
    assert_same_rows(yearly_table.read(Days.between(FEB)), STORED_ROWS[1:])
    store.table(NOTES).upsert(notes((FEB, "b", 3, "new")))
    assert_same_rows(yearly_table.read(), [*STORED_ROWS[:2], (FEB, "b", 3, "new")])


def test_rows_are_sorted_by_day_within_each_file(spark, store):
    yearly_table = Store(spark, store.root.path, period="year").table(NOTES)
    yearly_table.replace(
        spark.range(300).selectExpr(
            "DATE '2025-01-01' + CAST(id * 7 % 300 AS INT) AS day", "'a' AS name"
        )
    )
    for file in yearly_table.read().inputFiles():
        days = [row.day for row in spark.read.parquet(file).collect()]
        assert days == sorted(days)


def test_compaction_merges_folders_within_partition(table, notes):
    new_rows = [(FEB, name, 1, "x") for name in "cdefg"]
    for row in new_rows:
        table.append(notes(row), "skip")
    table.compact()
    assert (table.snapshot().version, len(table.snapshot().folders)) == (7, 2)
    assert_same_rows(table.read(), STORED_ROWS + new_rows)


def test_days_merge_into_ranges():
    days = Days.of([FEB, JAN, MAR, JAN])
    assert days.ranges == ((JAN, FEB), (MAR, MAR))
    assert (days | Days.between(FEB)).with_neighbours() == Days.between(
        date(2025, 1, 30)
    )
    assert all(map(days.overlaps, ["", "2025", "2025-02", "2025-03-01"]))
    assert not any(
        map(days.overlaps, ["2024", "2025-04", "2025-02-02"])
    ) and not Days().overlaps("")
