"""Tests that multi-step query results do not depend on executor-local state."""

import pytest

from skyledger.queries import (
    dashboard,
    dashboard_sql,
    documents,
    documents_sql,
    lookups,
    lookups_sql,
    weather,
    weather_sql,
)
from tests.support import assert_matches_sql, simulate_executor_loss


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (dashboard.city_picker, dashboard_sql.CITY_PICKER),
        (documents.replay_archive, documents_sql.REPLAY_ARCHIVE),
        (lookups.weather_at_point_and_time, lookups_sql.WEATHER_AT_POINT_AND_TIME),
        (weather.storm_systems, weather_sql.STORM_SYSTEMS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_result_survives_executor_loss(spark, tiny_dir, query, statement):
    result_df = query(spark, tiny_dir)
    result_df.collect()
    simulate_executor_loss(spark)
    assert assert_matches_sql(result_df, statement, tiny_dir) > 0
