"""Backfill full forecast histories from measurements alone."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import UTC_HOUR
from pathcast.functions.text import sanitize_rate
from pathcast.models.named import with_forecast
from pathcast.operators.frames import backfill_frames, cycle_windows
from pathcast.operators.groups import block_of
from pathcast.session import use_time_zone, materialize
from pathcast.terms import HISTORY_LENGTH, BLOCK_KEY, FORECAST_HORIZON, PATH, TIME_ORDER

STANDARD_GROUPS = {"byTime": "0", "byHour": UTC_HOUR}
FORECAST_KEY = ("origin_id", "seq")


def backfill_groups(
    df: DataFrame,
    model: str,
    groups: Mapping[str, str] = STANDARD_GROUPS,
    history_length: int = HISTORY_LENGTH,
    horizon: int = FORECAST_HORIZON,
    time_zone: str = "UTC",
) -> DataFrame:
    """Backfill the forecasts and matches of all series for each grouping clause in ``groups``."""
    blocks = F.posexplode(F.array(*map(block_of, groups.values()))).alias(
        "group_no", "block"
    )
    with use_time_zone(df.sparkSession, time_zone):
        grouped = df.select("*", blocks).selectExpr("*", BLOCK_KEY)
    frames = backfill_frames(
        grouped, (*PATH, "group_no", "block_key"), history_length, horizon
    )
    frames = frames.withColumn("group_name", F.get(F.lit(list(groups)), "group_no"))
    return with_forecast(cycle_windows(frames, history_length, horizon), model)


def backfill_series(
    df: DataFrame,
    key_cols: Sequence[str],
    time_col: str,
    value_col: str,
    row_id: str,
    model: str = "smooth",
    history_length: int = HISTORY_LENGTH,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Backfill forecasts and matches for any keyed time series of non-negative values.

    Rows with a null key, time or id are dropped, invalid values are replaced with 0, and each
    series is deduplicated on time, id and value. The result has ``key_cols``, ``origin_pos``,
    ``seq``, ``fcast``, and the matched row's ``row_id`` column and ``actual`` value.
    """
    key_aliases = {f"key_{i}": name for i, name in enumerate(key_cols)}
    points = df.select(
        *(F.col(name).alias(alias) for alias, name in key_aliases.items()),
        F.col(time_col).alias("unix_time"),
        F.col(row_id).alias("measurement_id"),
        F.coalesce(sanitize_rate(F.col(value_col).cast("double")), F.lit(0.0)).alias(
            "measure"
        ),
    )
    points = materialize(points.dropna().distinct())
    frames = backfill_frames(
        points, list(key_aliases), history_length, horizon, (*TIME_ORDER, "measure")
    )
    return with_forecast(cycle_windows(frames, history_length, horizon), model).select(
        *(F.col(alias).alias(name) for alias, name in key_aliases.items()),
        "origin_pos",
        "seq",
        "fcast",
        F.col("measurement_id").alias(row_id),
        "actual",
    )


def path_history(
    df: DataFrame,
    model: str,
    history_length: int = HISTORY_LENGTH,
    horizon: int = FORECAST_HORIZON,
    having: str | None = None,
) -> DataFrame:
    """Return the chronological backfill, with the ``window_start_id`` of each forecast.

    Archives are append-only, so two windows with the same length and bounds hold the same rows.
    """
    frames = backfill_frames(df, PATH, history_length, horizon, having=having)
    windows = cycle_windows(
        frames.withColumnRenamed("history_ids", "ids"), history_length, horizon
    )
    windows = windows.selectExpr(
        *PATH,
        *FORECAST_KEY,
        "ids[seq - 1] AS window_start_id",
        "measurement_id",
        "window",
    )
    return with_forecast(windows, model).drop("window")


def diff_history(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Diff two ``path_history`` results, returning each ``change_kind`` with the new values."""
    previous = stored.selectExpr(
        *FORECAST_KEY,
        *PATH,
        "window_start_id AS old_start_id",
        "measurement_id AS old_match_id",
    )
    change_kind_sql = """CASE WHEN old_start_id IS NULL THEN 'insert'
                   WHEN window_start_id IS NULL THEN 'delete'
                   WHEN window_start_id <> old_start_id
                     OR measurement_id IS DISTINCT FROM old_match_id THEN 'update' END"""
    return (
        previous.join(recomputed, [*FORECAST_KEY, *PATH], "full")
        .selectExpr(*recomputed.columns, f"{change_kind_sql} AS change_kind")
        .filter("change_kind IS NOT NULL")
    )


def apply_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``diff_history`` to ``stored``. This is idempotent."""
    upserts = changes.filter("change_kind <> 'delete'").drop("change_kind")
    return stored.join(changes, list(FORECAST_KEY), "left_anti").unionByName(upserts)
