"""Forecasting queries that run incrementally from the snapshot's stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from pathcast.operators.frames import cycle_windows, latest_frames
from pathcast.operators.nodes import with_path_addresses
from pathcast.plans import forecasting, training
from pathcast.plans.forecast_store import read_live_forecasts
from pathcast.plans.maintenance import compact
from pathcast.plans.registry import list_registered_sets
from pathcast.plans.series import load_series
from pathcast.queries.snapshot import (
    RUN_ID,
    SITE_TIME_ZONE,
    open_snapshot,
    select_columns,
    create_drop_folder,
)
from pathcast.sources.tables import MEASUREMENTS, NODES
from pathcast.terms import SHARED_SERIES, Mode

_STEP_COLUMNS = (
    "set_id src_id dst_id block seq origin_id fcast measurement_id is_new last_time"
)


def roll_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one default step for every set with the ``smooth`` model and return the new forecasts."""
    new_forecasts = forecasting.roll(
        open_snapshot(spark, data_dir), RUN_ID, model="smooth"
    )
    return select_columns(new_forecasts, _STEP_COLUMNS)


def roll_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one step like ``roll_default``, also advancing idle series that have a backlog."""
    warehouse = open_snapshot(spark, data_dir)
    new_forecasts = forecasting.roll(
        warehouse, RUN_ID, model="smooth", mode=Mode.CATCHUP
    )
    return select_columns(new_forecasts, _STEP_COLUMNS)


def roll_catchup_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance only idle series with a backlog and return the full updated forecast table.

    Existing forecasts have their ID in ``kept_id``. New forecasts have the ID of their matched
    measurement, if any, in ``matched_id``.
    """
    warehouse = open_snapshot(spark, data_dir)
    new_forecasts = forecasting.roll(
        warehouse, RUN_ID, model="smooth", mode=Mode.CATCHUP_ONLY
    )
    matches = new_forecasts.selectExpr(
        "forecast_id", "measurement_id AS matched_id", "true AS added"
    )
    merged = read_live_forecasts(warehouse).join(matches, "forecast_id", "left")
    return select_columns(
        merged.selectExpr("*", "IF(added, NULL, forecast_id) AS kept_id"),
        "kept_id set_id src_id dst_id block seq fcast last_time is_new matched_id",
    )


def catchup_until_drained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain every backlog, e.g. after a long outage. ``run_no`` numbers the equivalent single steps."""
    warehouse = open_snapshot(spark, data_dir)
    new_forecasts = forecasting.roll(
        warehouse, RUN_ID, model="smooth", mode=Mode.CATCHUP, drain=True
    )
    return select_columns(
        new_forecasts,
        "set_id src_id dst_id block run_no seq origin_id fcast measurement_id",
    )


def skip_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart series whose backlog exceeds six catch-up runs and return their new forecasts."""
    new_forecasts = forecasting.skip_backlog(
        open_snapshot(spark, data_dir), RUN_ID, model="smooth"
    )
    return select_columns(
        new_forecasts,
        "set_id src_id dst_id block seq origin_id fcast measurement_id is_new n_skipped n_replaced",
    )


def consecutive_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run two catch-up steps for every set and return the forecasts from the second.

    Measurements are marked as processed between the steps. The first step builds the series index.
    The second behaves like a production run, reading that index and only the few date partitions
    that contain its frames.
    """
    warehouse = open_snapshot(spark, data_dir)
    compact(warehouse, MEASUREMENTS)
    forecasting.roll(warehouse, "first", model="smooth", mode=Mode.CATCHUP)
    forecasting.mark_processed(
        warehouse, {s.archive_id for s in list_registered_sets(warehouse)}
    )
    new_forecasts = forecasting.roll(
        warehouse, "second", model="smooth", mode=Mode.CATCHUP
    )
    return select_columns(new_forecasts, _STEP_COLUMNS)


def generate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one step for each enabled set with its own model, then mark measurements as processed."""
    new_forecasts = forecasting.generate(open_snapshot(spark, data_dir), RUN_ID)
    return select_columns(
        new_forecasts,
        "set_id src_id dst_id block seq model_name origin_id fcast measurement_id",
    )


def hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly job end to end and return its forecasts with source and destination addresses."""
    warehouse = open_snapshot(spark, data_dir)
    new_forecasts = forecasting.run_hourly(
        warehouse, create_drop_folder(spark, data_dir), RUN_ID
    )
    enriched_forecasts = with_path_addresses(new_forecasts, warehouse.read(NODES))
    return select_columns(
        enriched_forecasts.withColumnRenamed("actual", "matched_measure"),
        "set_id src_ip dst_ip block seq origin_time fcast matched_time matched_measure",
    )


def forecast_in_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild every set's forecast history with the ``smooth`` model and blocks in the site time zone."""
    forecasts = forecasting.rebuild_forecasts(
        open_snapshot(spark, data_dir), SITE_TIME_ZONE, model="smooth"
    )
    return select_columns(
        forecasts, "set_id src_id dst_id block origin_id seq fcast measurement_id"
    )


def match_pending_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pending forecasts to the measurements received so far, without refitting."""
    match_results = forecasting.settle_pending(open_snapshot(spark, data_dir))
    return select_columns(
        match_results,
        "forecast_id set_id seq origin_time measurement_id actual is_new last_time",
    )


def apply_named_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each set's plugin model (any model except ``ets``) to the latest frame of each series."""
    warehouse = open_snapshot(spark, data_dir)
    plugin_sets = [s for s in list_registered_sets(warehouse) if s.model_name != "ets"]
    series_data = load_series(warehouse, plugin_sets)
    windows = cycle_windows(
        series_data.for_each_set(latest_frames(series_data.rows(), SHARED_SERIES))
    )
    forecasts = forecasting.with_set_forecasts(windows, series_data.sets)
    return select_columns(
        forecasts.selectExpr(
            "*", "origin_time AS last_time", "fcast IS NULL AS failed"
        ),
        "set_id src_id dst_id block seq model_name last_time fcast failed",
    )


def named_model_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast like ``apply_named_models``, but ten steps ahead with 80% and 95% prediction intervals."""
    warehouse = open_snapshot(spark, data_dir)
    plugin_sets = [s for s in list_registered_sets(warehouse) if s.model_name != "ets"]
    horizon_forecasts = training.forecast_horizons(warehouse, plugin_sets)
    return select_columns(
        horizon_forecasts.selectExpr("*", "fcast IS NULL AS failed"),
        "set_id src_id dst_id block seq h model_name last_time fcast lo80 hi80 lo95 hi95 failed",
    )
