"""Data quality checks and repair jobs for stored forecasts and measured paths."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.functions.calendar import SECONDS_PER_DAY
from pathcast.operators import audit, schedule, shifts
from pathcast.plans import maintenance
from pathcast.queries.snapshot import (
    NOW,
    get_chronological_set,
    open_snapshot,
    select_columns,
    snapshot_readings,
)
from pathcast.sources.tables import FORECAST_MAP, FORECASTS, MEASUREMENTS, NODES


def forecast_store_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find integrity violations left in forecasts and their links by interrupted or faulty runs."""
    tables = (FORECASTS, FORECAST_MAP, MEASUREMENTS, NODES)
    return audit.find_integrity_faults(
        *(table.snapshot(spark, data_dir) for table in tables)
    )


def migrate_forecast_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize links into the forecast table, fix ``is_new`` and restore missing origin times."""
    return maintenance.denormalize_forecast_store(open_snapshot(spark, data_dir))


def expire_settled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete unneeded forecasts settled over a week ago; return the outcome for every forecast."""
    outcomes = maintenance.expire_forecasts(
        open_snapshot(spark, data_dir), NOW - 7 * SECONDS_PER_DAY
    )
    return outcomes.selectExpr(
        "forecast_id",
        "set_id",
        "matched_time",
        "outcome",
        "IF(outcome = 'expired', n_links, 0) AS links_removed",
        "n_links - links_removed AS links_left",
    )


def merge_duplicate_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``stray_`` tables, deduplicate nodes to merge split paths, and return the changes."""
    incoming_dfs = {
        table: replace(table, name=f"stray_{table.name}").snapshot(spark, data_dir)
        for table in maintenance.ROW_ID_COLUMNS
    }
    return maintenance.merge_duplicate_nodes(
        open_snapshot(spark, data_dir), incoming_dfs
    )


def unreported_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """List measured paths that are missing or stale in the chronological report, with reasons."""
    warehouse = open_snapshot(spark, data_dir)
    forecast_set, forecasts = get_chronological_set(warehouse)
    measurements = warehouse.read(MEASUREMENTS)
    archive_measurements = measurements.filter(
        F.col("archive_id") == (forecast_set and forecast_set.archive_id)
    )
    links = warehouse.read(FORECAST_MAP)
    nodes = warehouse.read(NODES)
    return audit.find_unreported_paths(
        archive_measurements, forecasts, links, measurements, nodes, NOW
    )


def monitor_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative spread between monitors reporting the same path in the same second."""
    return select_columns(
        schedule.monitor_disagreement(snapshot_readings(spark, data_dir, "mon_id")),
        "archive_id src_id dst_id n_ties n_tied_rows n_monitors mean_spread max_spread",
    )


def measurement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each path's test schedule longer than three times its median interval."""
    gaps = schedule.find_schedule_gaps(snapshot_readings(spark, data_dir))
    return select_columns(
        gaps, "archive_id src_id dst_id gap_start gap_end gap_seconds usual_seconds"
    )


def level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the strongest change point in each path's throughput, with means before and after."""
    return select_columns(
        shifts.detect_level_shifts(snapshot_readings(spark, data_dir)),
        """archive_id src_id dst_id shift_id shift_time n_before n_after mean_before mean_after
           explained""",
    )
