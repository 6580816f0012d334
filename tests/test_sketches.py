"""Approximate results stay within their error bounds, on groups large enough for the sketches to compress."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from random import Random

import pytest

from skyledger.operators import city_series, monitoring
from tests.builders import NOON, make_df, reading


@pytest.fixture(scope="module")
def log():
    rng = Random(2)
    rows = []
    for step in range(60_000):
        dt = NOON - timedelta(seconds=50 * step)
        site = {
            "id": rng.randrange(30_000),
            "country_code": rng.choice(["XA"] * 300 + ["XB", None]),
        }
        extracted_at = dt + timedelta(seconds=rng.lognormvariate(3, 2) - 5)
        rows.append(
            reading(dt, **site, temperature=rng.gauss(10, 8), extracted_at=extracted_at)
        )
    return rows


@pytest.fixture(scope="module")
def readings(spark, log):
    return make_df(spark, "weather_current", log).repartition(8)


def group_values_by_key(log, key_fn, value_fn):
    groups = defaultdict(list)
    for row in log:
        groups[key_fn(row)].append(value_fn(row))
    return {key: sorted(values) for key, values in groups.items()}


def assert_near_quantiles(row, sorted_values, percentiles):
    assert row.reading_count == len(sorted_values)
    for percentile in percentiles:
        estimate = row[f"p{percentile:02}"]
        rank_tolerance = 0.005 * len(sorted_values) + 1
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        assert min_rank <= max_rank, "the estimate is not one of the values"
        assert (
            min_rank - rank_tolerance
            <= percentile / 100 * len(sorted_values)
            <= max_rank + rank_tolerance
        )


def test_lag_quantiles(log, readings):
    lags = group_values_by_key(
        log,
        lambda row: (row["country_code"], row["dt"].year, row["dt"].month),
        lambda row: (row["extracted_at"] - row["dt"]).total_seconds(),
    )
    rows = monitoring.compute_ingest_lag_quantiles(readings).collect()
    assert {row[:3] for row in rows} == set(lags)
    for row in rows:
        assert_near_quantiles(row, lags[row[:3]], (50, 95, 99))
        assert row.max_lag == lags[row[:3]][-1]


def test_temperature_percentiles(log, readings):
    rows_with_country = [row for row in log if row["country_code"]]
    temperatures = group_values_by_key(
        rows_with_country,
        lambda row: ("Aldby", row["country_code"], row["dt"].month),
        lambda row: row["temperature"],
    )
    rows = city_series.compute_temperature_percentiles(readings).collect()
    assert {row[:3] for row in rows} == set(temperatures)
    for row in rows:
        assert_near_quantiles(row, temperatures[row[:3]], (5, 50, 95))


def test_distinct_counts_with_totals(log, readings):
    keys_by_group = defaultdict(list)
    for row in log:
        if country := row["country_code"]:
            for group in (
                (country, row["dt"].date().replace(day=1)),
                (country, None),
                (None, None),
            ):
                keys_by_group[group].append((row["id"], row["dt"]))
    rows = monitoring.estimate_reporting_sites(readings.union(readings)).collect()
    assert sorted(map(repr, keys_by_group)) == sorted(repr(row[:2]) for row in rows)
    for row in rows:
        reading_keys = keys_by_group[row[:2]]
        assert row.row_count == 2 * len(reading_keys)
        assert row.reading_count == pytest.approx(
            len(set(reading_keys)), rel=0.05, abs=2
        )
        assert row.site_count == pytest.approx(
            len({site for site, _ in reading_keys}), rel=0.05, abs=2
        )
