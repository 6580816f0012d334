"""Tests that query results are unchanged by large-scale join strategies or executor loss."""

import pytest

from skyledger.llm import queries
from tests.support import force_skew_joins, simulate_executor_loss, settings


@pytest.mark.parametrize(
    "query",
    [
        queries.repeated_passages,
        queries.near_duplicates,
        queries.personal_data_surrogates,
        queries.source_mix,
        queries.token_file_contents,
    ],
    ids=lambda query: query.__name__,
)
def test_result_is_unchanged_by_skew_joins_and_executor_loss(spark, tiny_dir, query):
    expected = sorted(query(spark, tiny_dir).collect())
    shuffle_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "5",
    }
    with force_skew_joins(), settings(spark, shuffle_conf):
        result_df = query(spark, tiny_dir)
        result_df.collect()
        simulate_executor_loss(spark)
        assert sorted(result_df.collect()) == expected
