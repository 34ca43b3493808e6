"""Queries that evaluate stored forecasts and backtest forecast settings."""

from pyspark.sql import DataFrame, SparkSession

from pathcast.operators import accuracy, backtests
from pathcast.plans.layouts import bucket_by_measurement
from pathcast.plans.reports import read_forecasts_with_actuals
from pathcast.plans.training import add_bands_to_pending_forecasts
from pathcast.queries.snapshot import (
    open_snapshot,
    select_columns,
    snapshot_pairs,
    snapshot_readings,
)
from pathcast.sources.tables import MODELS_REGISTRY


def forecast_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket links and measurements on their join key, then join forecasts to their actuals."""
    warehouse = open_snapshot(spark, data_dir)
    bucket_by_measurement(warehouse)
    return select_columns(
        read_forecasts_with_actuals(warehouse),
        "forecast_id measurement_id set_id src_id dst_id block seq unix_time fcast actual miss",
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and error metrics for each set's stored forecasts, per cycle and overall."""
    return accuracy.accuracy_by_cycle(snapshot_pairs(spark, data_dir))


def best_set_per_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast set (model and grouping) with the lowest MAE for each path."""
    models = MODELS_REGISTRY.snapshot(spark, data_dir)
    best_sets = accuracy.most_accurate_sets(snapshot_pairs(spark, data_dir), models)
    return select_columns(
        best_sets, "archive_id src_id dst_id set_id mae n_pairs n_sets runner_up_mae"
    )


def shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive measurements where a path's throughput was under half its forecast."""
    streaks = accuracy.find_shortfall_streaks(snapshot_pairs(spark, data_dir))
    return select_columns(
        streaks,
        "set_id src_id dst_id first_id start_time end_time n_pairs delivered_share",
    )


def forecast_error_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending forecasts with 80% and 95% prediction intervals from their set's past errors."""
    forecasts = add_bands_to_pending_forecasts(open_snapshot(spark, data_dir))
    return select_columns(
        forecasts, "forecast_id set_id seq fcast n_ratios lo95 lo80 hi80 hi95"
    )


def history_length_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the baseline models at several history lengths, to help tune ``base``."""
    return backtests.compare_history_lengths(snapshot_readings(spark, data_dir))


def grouping_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each path's forecast error under chronological and hour-of-day grouping."""
    errors = backtests.compare_groupings(snapshot_readings(spark, data_dir))
    return select_columns(
        errors, "archive_id src_id dst_id n_targets mae_by_time mae_by_hour better"
    )
