"""Tests that lookups match a plain join without sending a hot key to a single task."""

import pytest
from pyspark.sql import functions as F

from pathcast.operators.lookup import (
    broadcast_if_small,
    semi_join,
    look_up,
    join_numeric_table,
)
from tests.support import plan_of, setting


@pytest.fixture
def rows(spark):
    """Return skewed rows: half have key 7 and a tenth have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 7 WHEN id % 10 <> 1 THEN id % 1001 END AS key"
    return spark.range(1_000_000).selectExpr("id", key_expr)


@pytest.fixture
def table(spark):
    return spark.range(900).selectExpr("id AS key", "-id AS label")


def test_small_table_is_broadcast(rows, table):
    assert "BroadcastHashJoin" in plan_of(look_up(rows, (table, ["key"]), vary="id"))


def test_large_table_is_joined_without_skew(spark, rows, table):
    with (
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.shuffle.partitions", "32"),
    ):
        joined_df = look_up(rows, (table, ["key"]), vary="id")
        counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*").alias("n"),
            F.expr("count_if(label <=> IF(key < 900, -key, NULL)) AS good"),
        )
        max_size, n_total, n_correct = counts_df.agg(
            F.max("n"), F.sum("n"), F.sum("good")
        ).first()
        n_matched = semi_join(rows, table.union(table).select("key"), vary="id").count()
    assert n_total == n_correct == 1_000_000
    assert max_size < 150_000
    assert n_matched == rows.filter("key < 900").count()


@pytest.mark.parametrize("count", [0, 900])
def test_prefilter_keeps_all_matches_for_int_and_bigint_keys(spark, rows, table, count):
    int_key_df = table.filter(F.col("key") < count).selectExpr(
        "int(key) AS key", "label"
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = join_numeric_table(rows, int_key_df, count, ["key"], vary="id")
        row_counts = joined_df.selectExpr("count(*)", "count_if(label = -key)").first()
    assert set(row_counts) == {rows.filter(F.col("key") < count).count()}


def test_broadcast_hint_applies_only_within_row_limit(table):
    assert broadcast_if_small(table, most=899) is table
    assert broadcast_if_small(table, most=900).count() == 900
