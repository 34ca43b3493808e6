"""Approximate aggregates using mergeable sketches and samples that don't grow with group size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pathcast.operators.lookup import broadcast_if_small
from pathcast.terms import NODE_IDS, PATH

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14


def path_quantiles(df: DataFrame) -> DataFrame:
    """Estimate the p05, p50 and p95 of each path's measure, with a rank error of 0.1%."""
    quantiles = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
    return _approx_quantiles(
        df, PATH, F.col("measure"), quantiles, "n_rows", accuracy=1_000
    )


def error_quantiles(pairs: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 absolute error per set and block, with a rank error of 0.01%."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    scored_df = pairs.filter("fcast IS NOT NULL")
    return _approx_quantiles(
        scored_df, ("set_id", "block"), F.abs("miss"), quantiles, "n_pairs", 10_000
    )


def daily_coverage(measurements: DataFrame) -> DataFrame:
    """Estimate distinct paths, nodes and trailing 7-day paths per archive and date."""
    node_sketches = {
        role: F.hll_sketch_agg(role, HLL_PRECISION).alias(role) for role in NODE_IDS
    }
    daily_df = measurements.groupBy("archive_id", "test_date").agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64("src_id", "dst_id"), HLL_PRECISION).alias("paths"),
        *node_sketches.values(),
    )
    week_window = (
        Window.partitionBy("archive_id")
        .orderBy(F.unix_date("test_date"))
        .rangeBetween(-6, 0)
    )
    return daily_df.select(
        "archive_id",
        "test_date",
        "n_rows",
        F.expr("hll_sketch_estimate(paths) AS n_paths"),
        F.expr(
            "hll_sketch_estimate(hll_union(mon_id, hll_union(src_id, dst_id))) AS n_nodes"
        ),
        F.hll_sketch_estimate(F.hll_union_agg("paths").over(week_window)).alias(
            "n_paths_7d"
        ),
    )


def busiest_paths(measurements: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the paths with at least ``min_share`` of their archive's rows, with ``est_rows``.

    Counting every path would shuffle them all. Instead, take a sample in which a path at the
    threshold is expected to have 500 rows, and treat paths with at least 250 as candidates; the
    false negative probability is below 1e-27. That leaves at most about ``2 / min_share``
    candidates per archive, and only these are counted.
    """
    expected_samples = 500
    archive_counts = measurements.groupBy("archive_id").agg(
        F.count("*").alias("archive_rows")
    )
    stride_sql = f"greatest(floor(archive_rows * {min_share / expected_samples}D), 1)"
    candidates_df = (
        measurements.join(broadcast_if_small(archive_counts), "archive_id")
        .filter(f"xxhash64(measurement_id) % {stride_sql} = 0")
        .groupBy(*PATH, "archive_rows")
        .agg(F.count("*").alias("sampled"))
        .filter(f"2 * sampled * {stride_sql} >= archive_rows * {min_share}D")
    )
    return (
        measurements.join(broadcast_if_small(candidates_df), list(PATH))
        .groupBy(*PATH, "archive_rows")
        .agg(F.count("*").alias("est_rows"))
        .filter(f"est_rows >= archive_rows * {min_share}BD")
    )


def _approx_quantiles(
    df: DataFrame,
    key: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    count_col: str,
    accuracy: int,
) -> DataFrame:
    estimates = F.percentile_approx(value, list(quantiles.values()), accuracy)
    return (
        df.groupBy(*key)
        .agg(F.count("*").alias(count_col), estimates.alias("estimates"))
        .selectExpr(
            *key,
            count_col,
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
        )
    )
