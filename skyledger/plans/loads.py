"""Load fetch logs and landed documents into the raw layer.

``payloads`` has the columns ``kind``, ``payload_id``, ``landed_at`` and ``body``. All loads are idempotent.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from skyledger.operators import documents
from skyledger.operators.key_checks import check_key_conflicts
from skyledger.operators.keys import union_batches
from skyledger.session import cached, materialize, run_concurrently
from skyledger.sources.days import Days
from skyledger.sources.inputs import PAYLOAD_KINDS, Inputs
from skyledger.sources.store import Store
from skyledger.sources.table import Table

# Writes the parsed documents of one kind to the store.
Loader = Callable[[Store, DataFrame], None]

ITEM_ORDER = ["item_index"]


class InvalidDocumentError(ValueError):
    """Raised when a strict load encounters an invalid document."""


def load_fetch_logs(inputs: Inputs, *tables: Table) -> None:
    """Rebuild each raw table from the fetch log of the same name, deduplicating keys by the table's precedence."""
    rebuild_tasks = [
        partial(table.rebuild, inputs.table(table.spec.name.partition(".")[2]))
        for table in tables
    ]
    run_concurrently(inputs.spark, *rebuild_tasks)


def add_readings(store: Store, parsed: DataFrame) -> None:
    """Append readings with new keys. Existing readings are never updated."""
    store.readings.append(documents.flatten_current(parsed), on_conflict="skip")


def upsert_forecasts(store: Store, parsed: DataFrame) -> None:
    """Upsert forecasts, keeping the most recently issued one for each slot."""
    store.forecasts.upsert(documents.flatten_forecast(parsed), tiebreak=ITEM_ORDER)


def upsert_records(store: Store, parsed: DataFrame) -> None:
    """Upsert station records, keeping the latest revision of each."""
    store.records.upsert(documents.flatten_climate(parsed), tiebreak=ITEM_ORDER)


def load_current_weather(
    store: Store, payloads: DataFrame, strict: bool = False
) -> None:
    """Load current-conditions documents into ``raw.weather_current``."""
    load_documents(store, payloads, {"current": add_readings}, strict)


def load_forecasts(store: Store, payloads: DataFrame, strict: bool = False) -> None:
    """Load forecast documents into ``raw.weather_forecast``."""
    load_documents(store, payloads, {"forecast": upsert_forecasts}, strict)


def load_climate_records(
    store: Store, payloads: DataFrame, strict: bool = False
) -> None:
    """Load station documents into ``raw.climate_data``."""
    load_documents(store, payloads, {"climate": upsert_records}, strict)


def load_documents(
    store: Store,
    payloads: DataFrame,
    loaders: Mapping[str, Loader],
    strict: bool = False,
) -> None:
    """Dispatch documents to the loader for their kind, and quarantine the invalid ones.

    With ``strict``, an invalid document raises ``InvalidDocumentError`` before anything is written.
    """
    with parsed_by_kind(payloads, loaders) as parsed:
        if strict and (
            invalid_row := _union_rejected(parsed)
            .select("kind", "payload_id", "reason")
            .first()
        ):
            raise InvalidDocumentError(
                f"{invalid_row.kind} payload {invalid_row.payload_id}: {invalid_row.reason}"
            )
        load_tasks = [
            partial(loader, store, parsed[kind]) for kind, loader in loaders.items()
        ]
        run_concurrently(
            store.spark,
            partial(quarantine, store, _union_rejected(parsed)),
            *load_tasks,
        )


@contextmanager
def parsed_by_kind(
    payloads: DataFrame, kinds: Iterable[str]
) -> Iterator[dict[str, DataFrame]]:
    """Yield the parsed documents by kind, cached within the context so that each body is parsed only once.

    ``body`` is set to null for valid documents with items, since their output rows store only the item's own text.
    """

    def nullify_unused_body(parsed: DataFrame) -> DataFrame:
        needs_body = col("reason").isNotNull() | ("items" not in parsed.columns)
        return parsed.withColumn("body", when(needs_body, col("body")))

    with ExitStack() as stack:
        yield {
            kind: stack.enter_context(cached(nullify_unused_body(parsed)))
            for kind, parsed in _parse_by_kind(payloads, kinds).items()
        }


def quarantine(store: Store, rejected: DataFrame) -> None:
    """Append rejected payloads and their rejection reasons to ``ops.quarantine``, skipping duplicates."""
    store.quarantine.append(rejected, on_conflict="skip")


def quarantine_invalid_payloads(
    store: Store, payloads: DataFrame, kinds: Iterable[str] = PAYLOAD_KINDS
) -> DataFrame:
    """Quarantine the invalid payloads without loading anything, and return the valid ones unchanged."""
    parsed = _parse_by_kind(payloads, kinds)
    with cached(_union_rejected(parsed)) as rejected:
        quarantine(store, rejected)
    return union_batches(map(documents.accepted, parsed.values()))


def append_station_documents(
    store: Store, payloads: DataFrame, on_conflict: Literal["refuse", "skip"] = "refuse"
) -> DataFrame:
    """Append each valid station document as a single insert, enforcing the primary key.

    With ``refuse``, a null, duplicate or existing key rejects the whole document. With ``skip``, only its new records
    are inserted. Invalid documents are quarantined. Returns the ``check_key_conflicts`` results for the valid ones.
    """
    if on_conflict not in ("refuse", "skip"):
        raise ValueError(f"on_conflict must be 'refuse' or 'skip', not {on_conflict!r}")
    with parsed_by_kind(payloads, ["climate"]) as parsed:
        records = documents.flatten_climate(parsed["climate"])
        days, _ = run_concurrently(
            store.spark,
            partial(Days.found_in, records, col("date")),
            partial(quarantine, store, _union_rejected(parsed)),
        )
        valid_documents = documents.accepted(parsed["climate"])
        existing = store.records.read(days)
        check_results = materialize(
            check_key_conflicts(
                valid_documents, records, existing, store.records.spec.key
            )
        )
        if on_conflict == "refuse":
            records = records.join(
                check_results.filter("accepted"), "payload_id", "left_semi"
            )
        store.records.append(records, on_conflict="skip", tiebreak=ITEM_ORDER)
    return check_results


def _parse_by_kind(payloads: DataFrame, kinds: Iterable[str]) -> dict[str, DataFrame]:
    return {
        kind: documents.parse(payloads.filter(col("kind") == kind), kind)
        for kind in kinds
    }


def _union_rejected(parsed: Mapping[str, DataFrame]) -> DataFrame:
    return union_batches(map(documents.rejected, parsed.values()))
