"""Approximate aggregations over measurements and forecast errors."""

from pyspark.sql import DataFrame, SparkSession

from pathcast.operators import estimates
from pathcast.queries.snapshot import select_columns, snapshot_pairs, snapshot_readings
from pathcast.sources.tables import MEASUREMENTS


def approx_path_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each path's p05, p50 and p95 throughput, as context for its forecast."""
    quantiles = estimates.path_quantiles(snapshot_readings(spark, data_dir))
    return select_columns(quantiles, "archive_id src_id dst_id n_rows p05 p50 p95")


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and tail forecast error quantiles for each set and block."""
    return estimates.error_quantiles(snapshot_pairs(spark, data_dir))


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each archive's distinct paths and nodes per day, and paths over the trailing week."""
    return estimates.daily_coverage(MEASUREMENTS.snapshot(spark, data_dir))


def approx_busiest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each archive's heavy-hitter paths by row count, which drive the forecast backlog."""
    busiest_paths = estimates.busiest_paths(MEASUREMENTS.snapshot(spark, data_dir))
    return select_columns(
        busiest_paths, "archive_id src_id dst_id est_rows archive_rows"
    )
