"""Tests for skewed joins: a third of the rows share one hot key and another third have a null join key."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from skyledger.operators.joins import broadcast_or_salted_join, prefilter_by_keys
from tests.support import (
    assert_same_rows,
    force_skew_joins,
    get_physical_plan,
    settings,
)

SHUFFLE_JOIN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "false",
}


@pytest.fixture
def rows(spark):
    return spark.range(9000).withColumn(
        "key", expr("CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END")
    )


@pytest.fixture
def lookup(spark):
    return spark.range(2000).select(
        (col("id") % 1000).cast("int").alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_broadcast_and_salted_joins_match_plain_join(rows, lookup, how):
    expected = rows.join(lookup, "key", how).collect()
    assert_same_rows(
        broadcast_or_salted_join(rows, lookup, ["key"], ["id"], how), expected
    )
    with force_skew_joins():
        assert_same_rows(
            broadcast_or_salted_join(rows, lookup, ["key"], ["id"], how), expected
        )
        assert broadcast_or_salted_join(
            rows.limit(0), lookup, ["key"], ["id"], how
        ).isEmpty()


def test_large_lookup_skips_broadcast_and_spreads_hot_key_across_partitions(
    spark, rows, lookup
):
    with settings(
        spark, SHUFFLE_JOIN_SETTINGS | {"spark.sql.shuffle.partitions": "50"}
    ):
        assert "Broadcast" in get_physical_plan(
            broadcast_or_salted_join(rows, lookup, ["key"], ["id"])
        )
        with force_skew_joins():
            joined_df = broadcast_or_salted_join(rows, lookup, ["key"], ["id"], "left")
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        ]
        assert "Broadcast" not in get_physical_plan(joined_df) and max(
            partition_sizes
        ) < 0.15 * sum(partition_sizes)


def test_prefilter_keeps_all_matching_rows(rows, lookup):
    assert_same_rows(
        prefilter_by_keys(rows, lookup, ["key"]), rows.filter("key < 1000")
    )
    with force_skew_joins():
        assert prefilter_by_keys(rows, lookup, ["key"]).count() == 9000
