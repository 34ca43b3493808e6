"""Queries for inspecting series and groups before a run. None of them generates forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.functions.calendar import SECONDS_PER_DAY, CalendarField, calendar_fields
from pathcast.operators import backlog, groups, state
from pathcast.operators.frames import build_next_frames, find_due_series
from pathcast.operators.sets import filter_by_sets
from pathcast.plans.forecasting import settle_pending
from pathcast.plans.maintenance import expire_forecasts
from pathcast.plans.series import load_series_with_sizes, index_frontiers, load_series
from pathcast.queries.snapshot import NOW, SITE_TIME_ZONE, open_snapshot, select_columns
from pathcast.sources.tables import GROUPS_REGISTRY, MEASUREMENTS, MODELS_REGISTRY
from pathcast.terms import FORECAST_HORIZON, Mode


def series_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' state: total, new and unmatched row counts, frontier and backlog."""
    return select_columns(
        state.series_states(load_series_with_sizes(open_snapshot(spark, data_dir))),
        """set_id src_id dst_id block n_rows n_new n_unmatched frontier_id frontier_time backlog
           series_state""",
    )


def series_frontiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each series' frontier (its last matched row), from which later runs can resume."""
    return index_frontiers(open_snapshot(spark, data_dir))


def frontiers_after_settling(spark: SparkSession, data_dir: str) -> DataFrame:
    """``series_frontiers`` once the pending forecasts are settled, from the corrected index."""
    warehouse = open_snapshot(spark, data_dir)
    index_frontiers(warehouse)
    settle_pending(warehouse)
    return index_frontiers(warehouse)


def frontiers_after_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the updated ``series_frontiers`` index after expiring matches over a week old."""
    warehouse = open_snapshot(spark, data_dir)
    index_frontiers(warehouse)
    expire_forecasts(warehouse, NOW - 7 * SECONDS_PER_DAY)
    return index_frontiers(warehouse)


def roll_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a run by counting the series each phase would process, per set and mode."""
    warehouse = open_snapshot(spark, data_dir)
    series_data = load_series_with_sizes(warehouse)
    usable_sets = filter_by_sets(warehouse.read(MODELS_REGISTRY), series_data.sets)
    return state.preview_run(state.series_phases(series_data), usable_sets)


def backlog_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows awaiting a match and the catch-up runs needed to clear them, per set."""
    series_data = load_series_with_sizes(open_snapshot(spark, data_dir))
    return backlog.backlog_outlook(state.series_states(series_data))


def due_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history and its suffixes for each series due a forecast, for external models."""
    suffixes_sql = f"transform(sequence(1, {FORECAST_HORIZON}), seq -> slice(history, seq, size(history)))"
    series_data = load_series_with_sizes(open_snapshot(spark, data_dir))
    histories = build_next_frames(
        series_data, *find_due_series(series_data, Mode.CATCHUP)
    ).selectExpr(
        "*",
        "origin_time AS last_time",
        "history AS history_values",
        f"{suffixes_sql} AS cycle_windows",
    )
    return select_columns(
        histories,
        """set_id src_id dst_id block phase origin_id last_time history_times history_values
           cycle_windows""",
    )


def unmatched_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each set's unmatched measurements and whether a later run can match them."""
    unmatched = state.find_unmatched_rows(load_series(open_snapshot(spark, data_dir)))
    return select_columns(
        unmatched, "set_id measurement_id src_id dst_id block pos reason"
    )


def late_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return new measurements that predate their series' frontier and will never be matched."""
    return select_columns(
        state.find_late_rows(load_series(open_snapshot(spark, data_dir))),
        "set_id measurement_id src_id dst_id block frontier_time seconds_late in_next_history",
    )


def calendar_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each measurement's block for every calendar field, in the site's local time."""
    fields = calendar_fields(F.col("unix_time"), SITE_TIME_ZONE)
    del fields[CalendarField.CONSTANT]
    block_columns = (
        column.alias(field.name.lower()) for field, column in fields.items()
    )
    return MEASUREMENTS.snapshot(spark, data_dir).select(
        "measurement_id", *block_columns
    )


def group_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the measurements into series by each registered clause and summarize each series."""
    series = groups.series_by_group(
        MEASUREMENTS.snapshot(spark, data_dir),
        GROUPS_REGISTRY.snapshot(spark, data_dir),
    )
    return select_columns(
        series,
        """group_id archive_id src_id dst_id block series_label n_rows first_time last_time
           mean_measure size_class""",
    )


def group_clause_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each group's clause against its declared calendar field, using the measurements."""
    return groups.clause_agreement(
        MEASUREMENTS.snapshot(spark, data_dir),
        GROUPS_REGISTRY.snapshot(spark, data_dir),
    )
