"""Queries that backfill forecast history with the ``smooth`` model."""

from pyspark.sql import DataFrame, SparkSession

from pathcast.models.named import with_forecast
from pathcast.operators.backfill import backfill_series
from pathcast.operators.frames import scheduled_windows
from pathcast.plans import backfill
from pathcast.queries.snapshot import open_snapshot, select_columns, snapshot_readings


def backfill_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every series, by time and by hour, with the same result as repeated catch-up runs."""
    return backfill.rebuild(open_snapshot(spark, data_dir), "smooth")


def backfill_merge_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill without the new measurements, then merge them in; return the changes."""
    warehouse = open_snapshot(spark, data_dir)
    backfill.initialize_history(warehouse, "smooth")
    changes = backfill.merge_new_rows(warehouse, "smooth")
    return select_columns(
        changes,
        "archive_id src_id dst_id origin_id seq change_kind fcast measurement_id",
    )


def rebuild_at_hourly_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate hourly runs at minute 45 and return the matched forecasts with their run times."""
    matched_forecasts = with_forecast(
        scheduled_windows(snapshot_readings(spark, data_dir)), "smooth"
    )
    return select_columns(
        matched_forecasts,
        "measurement_id archive_id src_id dst_id run_time origin_id seq fcast",
    )


def backfill_keyed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and match forecasts for a generic keyed series: event values per user and type."""
    events = spark.read.parquet(f"{data_dir}/events.parquet")
    return backfill_series(
        events, ["user_id", "event_type"], "ts", "value", row_id="event_id"
    )
