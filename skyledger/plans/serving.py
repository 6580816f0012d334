"""Serve the dashboard and monitoring datasets from a store's layers."""

import json
from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skyledger.functions.text import count_label
from skyledger.functions.time import days_before
from skyledger.operators import dashboard, filters, monitoring
from skyledger.operators.keys import first_per_key, union_batches
from skyledger.schemas import NEWEST_READINGS
from skyledger.session import materialize
from skyledger.sources.days import Days
from skyledger.sources.snapshot import Snapshot
from skyledger.sources.store import Store

DATASETS = """latest_observations current_condition_cards daily_history city_picker city_summary condition_distribution
    temperature_band upcoming_forecast forecast_days forecast_outlook distinct_cities trend_history variance_ranking
    pattern_listing pattern_heatmap layer_status layer_cards data_freshness""".split()
COVERAGE = "_covers"


@dataclass(frozen=True)
class Dashboard:
    """Read-only access to a store's ``DATASETS``, with one method per dataset.

    Each method returns the same rows, in the same order, as the query of the same name. Every call reads the store's
    current state and scans only the date partitions it needs. ``days`` is the history lookback window. ``cities``
    selects the cities to compare (see ``filter_cities``) and defaults to all.
    """

    store: Store
    as_of: datetime
    days: int = 30
    cities: DataFrame | Collection[str] | None = None

    def dataset(self, name: str) -> DataFrame:
        """Return the named dataset, which must be one of ``DATASETS``."""
        if name not in DATASETS:
            raise ValueError(
                f"There is no dataset {name!r}; choose from {', '.join(DATASETS)}."
            )
        return getattr(self, name)()

    def latest_observations(self) -> DataFrame:
        return _get_latest_readings(self.store, self.store.readings.snapshot()).drop(
            "id", "extracted_at"
        )

    def current_condition_cards(self) -> DataFrame:
        return dashboard.build_condition_cards(self.latest_observations())

    def daily_history(self) -> DataFrame:
        return dashboard.daily_history(self._recent_days(), self.as_of, self.days)

    def city_picker(self) -> DataFrame:
        return dashboard.city_picker(self._recent_days())

    def city_summary(self) -> DataFrame:
        return dashboard.city_summary(self._selected_days())

    def condition_distribution(self) -> DataFrame:
        return dashboard.condition_distribution(self._selected_days())

    def temperature_band(self) -> DataFrame:
        return dashboard.temperature_band(self._recent_days())

    def upcoming_forecast(self) -> DataFrame:
        return dashboard.upcoming_forecast(self._future_slots(), self.as_of)

    def forecast_days(self) -> DataFrame:
        return dashboard.forecast_days(self._future_slots(), self.as_of)

    def forecast_outlook(self) -> DataFrame:
        return dashboard.forecast_outlook(self._future_slots(), self.as_of)

    def distinct_cities(self) -> DataFrame:
        return dashboard.distinct_cities(self._future_slots())

    def trend_history(self) -> DataFrame:
        return dashboard.trend_history(self.store.trends.read())

    def variance_ranking(self) -> DataFrame:
        return dashboard.variance_ranking(self.store.trends.read())

    def pattern_listing(self) -> DataFrame:
        return dashboard.pattern_listing(self.store.patterns.read())

    def pattern_heatmap(self) -> DataFrame:
        return dashboard.pattern_heatmap(self.store.patterns.read())

    def layer_status(self) -> DataFrame:
        tables = (self.store.readings, self.store.daily, self.store.trends)
        return monitoring.layer_status(*[table.snapshot().rows() for table in tables])

    def layer_cards(self) -> DataFrame:
        """Return ``layer_status`` with each record count formatted for display."""
        return self.layer_status().withColumn(
            "count_label", count_label(col("record_count"))
        )

    def data_freshness(self) -> DataFrame:
        tables = (self.store.readings, self.store.daily, self.store.forecasts)
        return monitoring.data_freshness(*[table.snapshot().rows() for table in tables])

    def _recent_days(self) -> DataFrame:
        return self.store.daily.read(Days.between(days_before(self.as_of, self.days)))

    def _selected_days(self) -> DataFrame:
        return (
            self._recent_days()
            if self.cities is None
            else filters.filter_cities(self._recent_days(), self.cities)
        )

    def _future_slots(self) -> DataFrame:
        return filters.filter_future_slots(
            self.store.forecasts.read(Days.between(days_before(self.as_of, 0))),
            self.as_of,
        )


def refresh_newest_readings(store: Store) -> None:
    """Refresh ``live.newest_readings`` and record which folders of the readings table it covers.

    The table is only a cache: the dashboard always merges in any readings that it does not cover yet.
    """
    readings = store.readings.snapshot()
    cache_table = store.table(NEWEST_READINGS)
    cache_table.replace(_get_latest_readings(store, readings))
    (cache_table.home / COVERAGE).create_text(
        f"{cache_table.snapshot().version}.json", json.dumps(readings.folders)
    )


def _get_latest_readings(store: Store, readings: Snapshot) -> DataFrame:
    """Return the latest reading per city by merging the cached rows with readings from new folders.

    Folders are immutable, so the cache is valid as long as all of its source folders are still in the snapshot.
    """
    cache = store.table(NEWEST_READINGS).snapshot()
    coverage_dir = cache.home / COVERAGE
    file_name = f"{cache.version}.json"
    covered_folders = (
        set(json.loads(coverage_dir.read_text(file_name)))
        if coverage_dir.exists(file_name)
        else set()
    )
    if not covered_folders or not covered_folders <= set(readings.folders):
        cache, covered_folders = cache.only([]), set()
    if not (new_folders := sorted(set(readings.folders) - covered_folders)):
        return cache.rows()
    candidates = union_batches(
        [
            cache.rows(),
            dashboard.prefilter_latest_readings(readings.only(new_folders).rows()),
        ]
    )
    candidates = candidates.select(NEWEST_READINGS.column_names)
    latest = materialize(
        first_per_key(
            candidates, dashboard.CITY_NAME_KEY, dashboard.LATEST_READING_ORDER
        )
    )
    return latest.withColumn("last_updated", dashboard.last_updated(latest))
