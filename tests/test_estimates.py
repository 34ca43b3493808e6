"""Tests that approximate aggregates are within tolerance of the exact values."""

import bisect

import pytest

from pathcast.operators import estimates
from pathcast.queries import estimates as queries
from pathcast.queries.accuracy_sql import FORECASTS_WITH_ACTUALS
from pathcast.queries.estimates_sql import EXACT_DAILY_COVERAGE
from tests.support import (
    parametrize_queries,
    load_ordered_series,
    to_records,
    run_sql,
    values,
)


def assert_quantile(estimate, samples, quantile, rank_error):
    samples = sorted(samples)
    min_rank = bisect.bisect_left(samples, estimate) + 1
    max_rank = bisect.bisect_right(samples, estimate)
    tolerance = rank_error * len(samples) + 1
    assert min_rank <= max_rank
    assert min_rank - tolerance <= quantile * len(samples) <= max_rank + tolerance


@parametrize_queries(queries.approx_path_quantiles)
def test_path_quantiles(result, snapshot):
    paths = load_ordered_series(snapshot)
    for row in to_records(result):
        measures = [
            y
            for _, _, y in paths.pop((row["archive_id"], row["src_id"], row["dst_id"]))
        ]
        assert row["n_rows"] == len(measures)
        for name, quantile in {"p05": 0.05, "p50": 0.5, "p95": 0.95}.items():
            assert_quantile(row[name], measures, quantile, rank_error=0.01)
    assert not paths


@parametrize_queries(queries.approx_error_quantiles)
def test_error_quantiles(result, snapshot):
    sql = f"""SELECT set_id, block, list(abs(miss)) AS errors
              FROM ({FORECASTS_WITH_ACTUALS}) WHERE fcast IS NOT NULL GROUP BY ALL"""
    exact = to_records(run_sql(snapshot, sql))
    errors_by_group = {(row["set_id"], row["block"]): row["errors"] for row in exact}
    for row in to_records(result):
        errors = errors_by_group.pop((row["set_id"], row["block"]))
        assert row["n_pairs"] == len(errors)
        for name, quantile in {"p50": 0.5, "p90": 0.9, "p99": 0.99}.items():
            assert_quantile(row[name], errors, quantile, rank_error=0.002)
    assert not errors_by_group


@parametrize_queries(queries.approx_daily_coverage)
def test_daily_coverage(result, snapshot):
    exact = to_records(
        run_sql(snapshot, f"{EXACT_DAILY_COVERAGE} ORDER BY archive_id, test_date")
    )
    estimated = result.sort_by(
        [("archive_id", "ascending"), ("test_date", "ascending")]
    )
    for row, expected in zip(to_records(estimated), exact, strict=True):
        count_columns = ("n_paths", "n_nodes", "n_paths_7d")
        assert row == expected | {
            name: pytest.approx(expected[name], rel=0.05, abs=2)
            for name in count_columns
        }


@pytest.fixture
def crowded(spark):
    """A million skewed rows: a third on path -1, 0.5% on -2, 0.39% on -3, the rest on unique paths."""
    src_id_expr = """CASE WHEN id < 333333 THEN -1 WHEN id < 338333 THEN -2
                     WHEN id < 342233 THEN -3 ELSE id END"""
    return spark.range(1_000_000).selectExpr(
        "id AS measurement_id",
        "id DIV 1000000 AS archive_id",
        f"{src_id_expr} AS src_id",
        "0L AS dst_id",
        "0L AS mon_id",
        "DATE'2024-03-01' AS test_date",
    )


def test_sampling_detects_heavy_hitter_paths(crowded):
    heavy_hitters = values(
        estimates.busiest_paths(crowded), "src_id", "est_rows", "archive_rows"
    )
    assert heavy_hitters == [(-2, 5000, 1_000_000), (-1, 333_333, 1_000_000)]


def test_sketches_estimate_distinct_counts_at_high_cardinality(crowded):
    (counts,) = values(
        estimates.daily_coverage(crowded), "n_paths", "n_nodes", "n_paths_7d"
    )
    assert counts == pytest.approx([657_770] * 3, rel=0.03)
