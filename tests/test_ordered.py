"""Tests that sliced windows match plain window functions and keep slice sizes bounded."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from pathcast.operators.ordered import SLICE_ROWS_SETTING, OrderedSeries, number_rows
from tests.support import assert_results_equal, frame, setting, values

DDL = "key int, time int, id int, y int"


@pytest.fixture(scope="module")
def points():
    """Return rows skewed towards key 0, with mostly tied timestamps and some null ones."""
    rng = random.Random(1)
    keys = [0] * 2000 + [1] * 400 + list(range(2, 40)) * 3
    return [
        (key, rng.choice([None, 5, 5, 5, 5, rng.randrange(99)]), n, rng.randrange(50))
        for n, key in enumerate(rng.sample(keys, len(keys)))
    ]


@pytest.mark.parametrize("slice_rows", ["20", "300", "100000"])
def test_windows_match_python_reference(spark, points, slice_rows):
    with setting(spark, SLICE_ROWS_SETTING, slice_rows):
        series = OrderedSeries(frame(spark, DDL, points), ["key"], ["time", "id"], 3, 2)
    df = series.numbered(series.rows, n_odd="y % 2 = 1")
    df = series.running_count(df, "zeros", "y = 0")
    df = series.running_max(df, "highest_id", F.col("id"))
    df = series.attach(
        df, frame(spark, "key int, label string", [(0, "busy"), (2, "quiet")])
    )
    df = df.withColumn(
        "around", F.collect_list("y").over(series.window.rowsBetween(-3, 2))
    )

    expected = []
    sorted_points = sorted(points, key=lambda p: (p[0], p[1] is not None, p[1], p[2]))
    for key, group in itertools.groupby(sorted_points, lambda point: point[0]):
        _, _, ids, ys = zip(*group)
        expected += [
            {
                "id": ids[i],
                "pos": i + 1,
                "n_rows": len(ids),
                "n_odd": sum(y % 2 for y in ys),
                "zeros": ys[: i + 1].count(0),
                "highest_id": max(ids[: i + 1]),
                "label": {0: "busy", 2: "quiet"}.get(key),
                "around": list(ys[max(i - 3, 0) : i + 3]),
            }
            for i in range(len(ids))
        ]
    assert_results_equal(df.filter("own").select(*expected[0]), expected)


def test_skewed_series_is_split_into_slices(spark):
    key_expr = "IF(id % 3 = 0, -1, id % 5000) AS key"
    df = spark.range(900_000).selectExpr(key_expr, "0 AS time", "id")
    series = OrderedSeries(df, ["key"], ["time", "id"], before=9, after=4)
    sizes_df = series.rows.groupBy("key", "slice").count()
    max_size, n_total = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_size < 70_000
    assert n_total < 1.1 * 900_000
    assert sizes_df.filter("key >= 0 AND slice > 0").isEmpty()


def test_numbers_series_with_thousands_of_slices(spark, tiny_slices):
    df = spark.range(300_000).selectExpr("id DIV 300000 AS key", "id")
    series = OrderedSeries(df, ["key"], ["id"])
    assert series.rows.filter("own").agg(F.max("slice")).first()[0] > 9000
    assert (
        series.numbered(series.rows)
        .filter("pos <> id + 1 OR n_rows <> 300000")
        .isEmpty()
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        numbered_df, count = number_rows(
            spark.range(1000).selectExpr("-id AS value"), ["value"]
        )
    assert count == 1000
    assert values(numbered_df, "value", "row_no") == [
        (n - 1000, n) for n in range(1, 1001)
    ]


def test_number_rows_handles_empty_input(spark):
    numbered_df, count = number_rows(spark.range(0), ["id"])
    assert (numbered_df.count(), count) == (0, 0)
