"""Streaming jobs that generate forecasts, flag late arrivals and track forecast errors.

The only state a series needs between batches is its tail (its last few rows). Tails are stored in
a table because keyed streaming state would send all rows of a skewed path through a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import UTC_HOUR
from pathcast.models.named import with_forecast
from pathcast.operators import accuracy, frames
from pathcast.operators.archive import to_model_input
from pathcast.operators.arrivals import build_arrival_windows
from pathcast.operators.groups import collect_registry
from pathcast.operators.matching import join_forecasts_to_actuals
from pathcast.operators.sets import filter_valid_sets
from pathcast.operators.state import flag_late_arrivals
from pathcast.plans.forecast_store import read_live_forecasts
from pathcast.plans.journal import ChangeLog, keep_latest_by
from pathcast.plans.series import load_series
from pathcast.session import materialize
from pathcast.sources.tables import MEASUREMENTS, NODES, Table
from pathcast.sources.warehouse import Warehouse
from pathcast.streaming.batches import StreamJob
from pathcast.terms import HISTORY_LENGTH, FORECAST_HORIZON, PATH

_PATH_DDL = "archive_id bigint, src_id bigint, dst_id bigint"
_POINTS_DDL = (
    "points array<struct<unix_time: bigint, measurement_id: bigint, measure: double>>"
)

PATH_TAILS = ChangeLog(
    Table("path_tails", f"{_PATH_DDL}, {_POINTS_DDL}, batch_id bigint"),
    keep_latest_by(PATH),
)
ROLLED_FORECASTS = Table(
    "rolled_forecasts",
    f"measurement_id bigint, {_PATH_DDL}, origin_id bigint, fcast double, actual double",
)
# A live batch spans only one or two hours of the day, so only those partitions are rewritten.
HOURLY_TAILS = Table(
    "hourly_tails",
    f"{_PATH_DDL}, block int, {_POINTS_DDL}, n_rows bigint",
    partition_by=("block",),
    rebalance=True,
)
SERVED_FORECASTS = Table(
    "served_forecasts",
    f"{_PATH_DDL}, block int, seq int, fcast double, origin_id bigint, last_time bigint, n_rows bigint",
    partition_by=("block",),
    rebalance=True,
)
LABELLED_ARRIVALS = Table(
    "labelled_arrivals",
    "staging_id bigint, set_id bigint, block int, unix_time bigint, frontier_time bigint,"
    " is_late boolean",
)
UNLABELLED_SETS = Table("unlabelled_sets", "set_id bigint")
DAILY_ERRORS = Table(
    "daily_errors",
    "set_id bigint, test_date date, n_pairs bigint, total_abs_error double,"
    " max_abs_error double, n_over bigint",
)


def roll_job(
    warehouse: Warehouse,
    measurements: DataFrame,
    model: str = "smooth",
    base: int = HISTORY_LENGTH,
) -> StreamJob:
    """Forecast each on-time measurement from earlier arrivals and pair it with its actual value.

    Batches can be any size but must arrive in ``measurement_id`` order. Each batch writes tails
    only for the paths it contains.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        input_df = to_model_input(batch_df)
        batch_paths_df = input_df.select(*PATH).distinct()
        changelog_df = warehouse.read(PATH_TAILS.table)
        tails_df = PATH_TAILS.merge(
            changelog_df.join(batch_paths_df, list(PATH), "left_semi")
        )
        # A tail has at most ``base`` rows, so none of them has a full window or is matched twice.
        history_df = materialize(
            input_df.unionByName(tails_df.select(*PATH, F.inline("points")))
        )
        warehouse.append(
            ROLLED_FORECASTS,
            with_forecast(build_arrival_windows(history_df, base), model),
        )
        tails_df = frames.collect_latest_points(history_df, PATH, base).withColumn(
            "batch_id", F.lit(batch_id)
        )
        PATH_TAILS.record(warehouse, tails_df)

    return StreamJob(warehouse, "roll", measurements, process_batch)


def serving_job(
    warehouse: Warehouse,
    measurements: DataFrame,
    model: str = "smooth",
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
) -> StreamJob:
    """Upsert the latest forecasts for each path and hour of day into ``SERVED_FORECASTS``."""
    key_cols = [*PATH, "block"]

    def upsert(table: Table, updates_df: DataFrame, hours: list[int]) -> None:
        unchanged_df = warehouse.read(table, hours).join(
            updates_df, key_cols, "left_anti"
        )
        warehouse.replace(
            table, unchanged_df.unionByName(table.conform(updates_df)), hours
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        input_df = to_model_input(batch_df, f"{UTC_HOUR} AS block")
        hours = input_df.agg(F.collect_set("block")).first()[0]
        batch_series_df = materialize(
            input_df.groupBy(*key_cols)
            .agg(F.count("*").alias("n_arrived"))
            .join(warehouse.read(HOURLY_TAILS, hours), key_cols, "left")
            .selectExpr(
                *key_cols, "points", "n_arrived + coalesce(n_rows, 0) AS n_rows"
            )
        )
        history_df = input_df.unionByName(
            batch_series_df.select(*key_cols, F.inline("points"))
        )
        tails_df = materialize(
            frames.collect_latest_points(history_df, key_cols, base).join(
                batch_series_df.drop("points"), key_cols
            )
        )
        upsert(HOURLY_TAILS, tails_df, hours)
        windows_df = frames.cycle_windows(
            frames.frames_from_points(tails_df, base), base, cycles
        )
        forecasts_df = with_forecast(windows_df, model).withColumnRenamed(
            "origin_time", "last_time"
        )
        upsert(SERVED_FORECASTS, forecasts_df, hours)

    return StreamJob(warehouse, "serving", measurements, process_batch)


def lateness_job(warehouse: Warehouse, tests: DataFrame) -> StreamJob:
    """Label each staged test as late or on time per model set, using the frontiers at job start.

    A set whose clause fails on any test is permanently excluded; see ``labelled_arrivals``.
    """
    series_data = load_series(warehouse)
    frontiers_df = materialize(series_data.frontiers().drop("frontier_id", "n_matched"))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        excluded_ids = {
            row.set_id for row in collect_registry(warehouse.read(UNLABELLED_SETS))
        }
        valid_sets = filter_valid_sets(
            batch_df, [s for s in series_data.sets if s.set_id not in excluded_ids]
        )
        if (
            failed_ids := {s.set_id for s in series_data.sets if s not in valid_sets}
            - excluded_ids
        ):
            records = [{"set_id": set_id} for set_id in failed_ids]
            warehouse.append(
                UNLABELLED_SETS, UNLABELLED_SETS.frame(warehouse.spark, records)
            )
        labelled_df = flag_late_arrivals(
            batch_df, warehouse.read(NODES), valid_sets, frontiers_df
        )
        warehouse.append(LABELLED_ARRIVALS, labelled_df)

    return StreamJob(warehouse, "lateness", tests, process_batch)


def labelled_arrivals(warehouse: Warehouse) -> DataFrame:
    """Read the output of ``lateness_job``, filtering out sets that have since been excluded."""
    labelled_df = warehouse.read(LABELLED_ARRIVALS)
    valid_df = labelled_df.join(warehouse.read(UNLABELLED_SETS), "set_id", "left_anti")
    return valid_df.select(labelled_df.columns)


def accuracy_job(warehouse: Warehouse, links: DataFrame) -> StreamJob:
    """Merge each new link's forecast error into ``DAILY_ERRORS``, regardless of measurement age."""

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        dfs_by_join_key = {
            "forecast_id": read_live_forecasts(warehouse),
            "measurement_id": warehouse.read(MEASUREMENTS),
        }
        id_ranges = batch_df.agg(
            *(F.struct(F.min(key), F.max(key)) for key in dfs_by_join_key)
        ).first()
        # Ids increase over time, so filtering on the batch's id range lets scans skip older files.
        forecasts_df, measurements_df = (
            df.filter(F.col(key).between(*id_range))
            for (key, df), id_range in zip(
                dfs_by_join_key.items(), id_ranges, strict=True
            )
        )
        totals_df = accuracy.daily_error_totals(
            join_forecasts_to_actuals(forecasts_df, batch_df, measurements_df)
        )
        merged_df = accuracy.merge_error_totals(
            warehouse.read(DAILY_ERRORS).unionByName(totals_df)
        )
        warehouse.replace(DAILY_ERRORS, merged_df)

    return StreamJob(warehouse, "accuracy", links, process_batch)
