"""Queries that replay the snapshot through the streaming jobs.

Each query streams half of a table through its job, stops the job, restarts it on the other half,
and returns the output it has written.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.functions.calendar import SECONDS_PER_DAY
from pathcast.operators.nodes import with_path_addresses
from pathcast.plans.forecasting import RUN_FORECASTS
from pathcast.plans.ids import reserve_ids
from pathcast.queries.snapshot import decode_node_ids, open_snapshot, select_columns
from pathcast.sources.tables import (
    DROP_LINES,
    FORECAST_MAP,
    MEASUREMENTS,
    NODES,
    STAGED_ROWS,
)
from pathcast.streaming import forecasts, intake, overdue
from pathcast.streaming.replay import replay_lines, replay_rows


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each incoming file's new tests into the archive once and return the inserted rows."""
    warehouse = open_snapshot(spark, data_dir)
    last_existing_id = reserve_ids(warehouse, "measurement_id", 0)
    replay_lines(
        DROP_LINES.snapshot(spark, data_dir), partial(intake.ingest_job, warehouse)
    )
    inserted = warehouse.read(MEASUREMENTS).filter(
        F.col("measurement_id") > last_existing_id
    )
    return decode_node_ids(warehouse, inserted)


def stream_hourly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and forecast per micro-batch, and return all forecasts with their path addresses."""
    warehouse = open_snapshot(spark, data_dir)
    replay_lines(
        DROP_LINES.snapshot(spark, data_dir), partial(intake.service_job, warehouse)
    )
    run_forecasts = with_path_addresses(
        warehouse.read(RUN_FORECASTS), warehouse.read(NODES)
    )
    return select_columns(
        run_forecasts.withColumnRenamed("actual", "matched_measure"),
        """run_id set_id model_name src_ip dst_ip block seq origin_time fcast matched_time
           matched_measure""",
    )


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tests, keeping the first delivery no matter how late a duplicate arrives."""
    warehouse = open_snapshot(spark, data_dir)
    replay_lines(
        DROP_LINES.snapshot(spark, data_dir), partial(intake.dedup_job, warehouse)
    )
    return select_columns(
        intake.read_delivered_tests(warehouse),
        "archive_id unix_time mon_ip src_ip dst_ip mkey line_id n_deliveries",
    )


def stream_dedup_with_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate tests with a six-hour watermark. Tests that arrive later may be dropped."""
    warehouse = open_snapshot(spark, data_dir)
    replay_lines(
        DROP_LINES.snapshot(spark, data_dir),
        partial(intake.bounded_dedup_job, warehouse),
    )
    return warehouse.read(intake.RECENT_TESTS)


def stream_node_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the addresses seen in staged tests, with their roles, activity and node ids."""
    warehouse = open_snapshot(spark, data_dir)
    job = partial(intake.node_discovery_job, warehouse)
    replay_rows(warehouse.read(STAGED_ROWS), "staging_id", job)
    return intake.ACTIVE_NODES.read(warehouse).drop("batch_id")


def stream_roll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and match continuously, treating each incoming measurement as a separate run."""
    warehouse = open_snapshot(spark, data_dir)
    job = partial(forecasts.roll_job, warehouse)
    replay_rows(warehouse.read(MEASUREMENTS), "measurement_id", job)
    return warehouse.read(forecasts.ROLLED_FORECASTS)


def stream_overdue_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each forecast whose path has no new measurement within two days."""
    warehouse = open_snapshot(spark, data_dir)
    replay_rows(
        warehouse.read(MEASUREMENTS),
        "unix_time",
        partial(overdue.overdue_job, warehouse),
    )
    return warehouse.read(overdue.OVERDUE_FORECASTS)


def stream_overdue_with_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit overdue alerts from measurements in ingestion order, allowing three days of lateness."""
    warehouse = open_snapshot(spark, data_dir)
    job = partial(overdue.overdue_job, warehouse, lateness=3 * SECONDS_PER_DAY)
    replay_rows(warehouse.read(MEASUREMENTS), "measurement_id", job)
    return warehouse.read(overdue.OVERDUE_FORECASTS)


def stream_current_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a serving table of the latest forecasts per path and hour of day."""
    warehouse = open_snapshot(spark, data_dir)
    job = partial(forecasts.serving_job, warehouse)
    replay_rows(warehouse.read(MEASUREMENTS), "measurement_id", job)
    return warehouse.read(forecasts.SERVED_FORECASTS)


def stream_late_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new staged tests that predate their series' frontier, for every set."""
    warehouse = open_snapshot(spark, data_dir)
    job = partial(forecasts.lateness_job, warehouse)
    replay_rows(warehouse.read(STAGED_ROWS).filter("is_new"), "staging_id", job)
    return forecasts.labelled_arrivals(warehouse)


def stream_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each set's daily forecast error incrementally as matches are recorded."""
    warehouse = open_snapshot(spark, data_dir)
    replay_rows(
        warehouse.read(FORECAST_MAP),
        "map_id",
        partial(forecasts.accuracy_job, warehouse),
    )
    daily_errors = warehouse.read(forecasts.DAILY_ERRORS)
    return select_columns(
        daily_errors.withColumn("mae", F.expr("total_abs_error / n_pairs")),
        "set_id test_date n_pairs mae max_abs_error n_over",
    )
