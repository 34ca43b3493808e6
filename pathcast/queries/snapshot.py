"""Shared query helpers: a snapshot-backed warehouse and constants describing the snapshot."""

from pyspark.sql import DataFrame, SparkSession

from pathcast.operators.archive import to_model_input
from pathcast.operators.deliveries import with_normal_addresses
from pathcast.operators.matching import join_forecasts_to_actuals
from pathcast.operators.nodes import with_addresses
from pathcast.operators.sets import ForecastSet
from pathcast.plans.forecast_store import read_live_forecasts
from pathcast.plans.registry import find_set
from pathcast.session import new_scratch_path
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.tables import (
    DROP_LINES,
    FORECAST_MAP,
    FORECASTS,
    MEASUREMENTS,
    NODES,
)
from pathcast.sources.warehouse import Warehouse

# Snapshot reports use 2024-04-01 00:00 UTC as the current time.
NOW = 1_711_929_600
MAIN_ARCHIVE = "throughput"
SITE_TIME_ZONE = "America/Chicago"
RUN_ID = "snapshot"


def open_snapshot(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse in the shared folder, seeded with the snapshot's tables."""
    return Warehouse(spark, new_scratch_path(spark), snapshot=data_dir)


def create_drop_folder(spark: SparkSession, data_dir: str) -> DropFolder:
    """Create a drop folder and populate it with the lines captured in the snapshot."""
    drop_folder = DropFolder(new_scratch_path(spark), numbered=True)
    drop_folder.deliver(DROP_LINES.snapshot(spark, data_dir))
    return drop_folder


def snapshot_readings(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    """Return the snapshot's measurements in model input format."""
    return to_model_input(MEASUREMENTS.snapshot(spark, data_dir), *extra_columns)


def snapshot_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the snapshot's forecasts to their matched measurements."""
    tables = (FORECASTS, FORECAST_MAP, MEASUREMENTS)
    return join_forecasts_to_actuals(
        *(table.snapshot(spark, data_dir) for table in tables)
    )


def get_chronological_set(warehouse: Warehouse) -> tuple[ForecastSet | None, DataFrame]:
    """Return the main archive's chronological ``ets`` set, if registered, and its forecasts."""
    forecast_set = find_set(warehouse, "ets", MAIN_ARCHIVE, "byTime")
    return forecast_set, read_live_forecasts(
        warehouse, [forecast_set.set_id] if forecast_set else []
    )


def decode_node_ids(warehouse: Warehouse, measurements: DataFrame) -> DataFrame:
    """Replace the node ids in stored measurements with normalized addresses."""
    decoded = with_normal_addresses(with_addresses(measurements, warehouse.read(NODES)))
    return select_columns(
        decoded, "measurement_id archive_id unix_time mon_ip src_ip dst_ip mkey measure"
    )


def select_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Select the columns listed in the whitespace-separated ``column_names``."""
    return df.selectExpr(*column_names.split())
