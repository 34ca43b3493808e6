"""Build forecast frames: an origin row, the history ending at it and the target rows after it.

A frame has the series key, ``origin_id``, ``origin_time``, a ``history`` of up to ``base``
values and up to ``cycles`` targets. It produces one forecast per cycle. Cycle ``seq`` forecasts
one step ahead from the last ``base + 1 - seq`` values, and is matched to the ``seq``-th target.
So ``seq`` shortens the window; it is not a horizon.

The functions here differ in how they select origins. None of them iterates: a backlog that would
take the hourly service thousands of runs is processed in a single pass.
"""

from collections import Counter
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pathcast.functions.calendar import HOUR
from pathcast.operators.ordered import OrderedSeries, number_rows_with_aggregates
from pathcast.operators.sets import SetSeries
from pathcast.operators.state import (
    AFTER_FRONTIER_SQL,
    split_series_rows,
    get_series_rows,
    series_phases,
)
from pathcast.session import label_counts_sql, materialize_parquet
from pathcast.terms import (
    HISTORY_LENGTH,
    BLOCK_FROM_KEY,
    FORECAST_HORIZON,
    PATH,
    PATH_ENDPOINTS,
    SERIES_KEY,
    TIME_ORDER,
    Mode,
)

# Map each array column of a frame to its source column. The arrays are separate columns so that
# Spark can prune those a job doesn't use.
HISTORY_COLUMNS = {
    "history": "measure",
    "history_times": "unix_time",
    "history_ids": "measurement_id",
}
TARGET_COLUMNS = {
    "targets": "measure",
    "target_times": "unix_time",
    "target_ids": "measurement_id",
}
SERIES_ORDER = ("set_id", "src_id", "dst_id", "block_key")


def preceding_values(window: WindowSpec, count: int) -> Column:
    """Collect up to ``count`` measures immediately preceding each row, oldest first."""
    return F.collect_list("measure").over(window.rowsBetween(-count, -1))


def cycle_windows(
    frames: DataFrame, base: int = HISTORY_LENGTH, cycles: int = FORECAST_HORIZON
) -> DataFrame:
    """Explode each frame into one row per ``seq``, with its ``window`` and any matching target.

    If ``frames`` has targets, ``measurement_id``, ``matched_time`` and ``actual`` are added. They
    are null until the target row arrives.
    """
    if not 1 <= cycles <= base:
        raise ValueError(
            f"cycles must lie between 1 and the base of {base}, not {cycles}"
        )
    cycles_df = frames.selectExpr(
        "*", f"explode(sequence(1, {cycles})) AS seq"
    ).selectExpr(
        "*",
        f"slice(history, greatest(size(history) - {base} + seq, 1), {base}) AS window",
    )
    if "targets" in frames.columns:
        cycles_df = cycles_df.selectExpr(
            "*",
            "get(target_ids, seq - 1) AS measurement_id",
            "get(target_times, seq - 1) AS matched_time",
            "get(targets, seq - 1) AS actual",
        )
    return cycles_df.drop(*HISTORY_COLUMNS, *TARGET_COLUMNS)


def collect_latest_points(df: DataFrame, key: Sequence[str], count: int) -> DataFrame:
    """Collect the latest ``count`` rows of each series into the array ``points``, oldest first.

    Spark keeps only the top rows of each input partition before the shuffle, so the length of
    a series doesn't matter.
    """
    newest_first = Window.partitionBy(*key).orderBy(*map(F.desc, TIME_ORDER))
    return (
        df.withColumn("age", F.row_number().over(newest_first))
        .filter(f"age <= {count}")
        .groupBy(*key)
        .agg(
            F.sort_array(F.collect_list(F.struct(*TIME_ORDER, "measure"))).alias(
                "points"
            )
        )
    )


def frames_from_points(series_df: DataFrame, base: int = HISTORY_LENGTH) -> DataFrame:
    """Build a frame without targets for each series that has exactly ``base`` ``points``."""
    return series_df.filter(f"size(points) = {base}").selectExpr(
        "* EXCEPT (points)",
        "element_at(points, -1).measurement_id AS origin_id",
        "element_at(points, -1).unix_time AS origin_time",
        "points.measure AS history",
    )


def latest_frames(
    df: DataFrame, key: Sequence[str], base: int = HISTORY_LENGTH
) -> DataFrame:
    """Build the frame at the latest row of each series that has at least ``base`` rows."""
    return frames_from_points(collect_latest_points(df, key, base), base)


def backfill_frames(
    df: DataFrame,
    key: Sequence[str],
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    order: Sequence[str] = TIME_ORDER,
    having: str | None = None,
) -> DataFrame:
    """Build the frames that repeated catch-up runs would use to process each series from scratch.

    The first origin is row ``base``. Each run matches ``cycles`` rows and the last of them is
    the next origin, provided that a row follows it. If ``having`` is given, only series with at
    least one row satisfying that SQL condition are included.
    """
    series = OrderedSeries(df, key, order, before=base - 1, after=cycles)
    eligible_df = series.numbered(series.rows, n_wanted=having or "true").filter(
        f"n_rows >= {base}" + (" AND n_wanted > 0" if having else "")
    )
    frames_df = _with_frames(eligible_df, series.window, base, cycles).withColumn(
        "start", F.lit(base)
    )
    return _filter_origins(frames_df, cycles)


def find_due_series(
    data: SetSeries, mode: Mode, base: int = HISTORY_LENGTH
) -> tuple[DataFrame, int]:
    """Return the series due for a step in ``mode``, with ``phase`` and ``row_no``, and their count."""
    due_df, counts = find_due_series_with_counts(data, mode, base)
    return due_df, counts.total()


def find_due_series_with_counts(
    data: SetSeries, mode: Mode, base: int = HISTORY_LENGTH
) -> tuple[DataFrame, Counter]:
    """Like ``find_due_series``, but with counts per set and phase, computed while materializing."""
    due_df = series_phases(data, base).filter(F.col("phase").isin(*mode.phases))
    due_df = due_df.select(*SERIES_KEY, "phase", "frontier_time", "frontier_id", "days")
    phase_counts_sql = label_counts_sql(
        "concat(set_id, ' ', phase)", len(data.sets) * len(mode.phases)
    )
    due_df, metrics = number_rows_with_aggregates(
        due_df, SERIES_ORDER, phases=phase_counts_sql
    )
    counts = ((*label.split(), count) for label, count in metrics["phases"])
    return due_df, Counter(
        {(int(set_id), phase): count for set_id, phase, count in counts}
    )


def build_next_frames(
    data: SetSeries,
    due_df: DataFrame,
    due_count: int,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
) -> DataFrame:
    """Build the next frame for each of the ``due_count`` series from ``find_due_series``.

    A series starts at row ``base`` and later resumes from its frontier: rows after that are
    targets, never inputs. From each input partition, Spark shuffles only the few rows on either
    side of a due series' frontier, however long the series is. Above the broadcast threshold,
    non-skewed paths are shuffled in full, but only once for all their sets.
    """
    group_cols = ("row_no", *SERIES_KEY, "archive_id", "phase")
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    distance_order = (F.expr(f"IF(covered, ~{name}, {name})") for name in TIME_ORDER)
    side_window = Window.partitionBy(
        F.expr("IF(covered, -row_no, row_no)"), *PATH_ENDPOINTS
    )
    distance = F.row_number().over(side_window.orderBy(*distance_order))
    points_dfs = (
        df.selectExpr(
            "*",
            f"phase IN ('latest', 'catchup') AND NOT ({AFTER_FRONTIER_SQL}) covered",
        )
        .withColumn("distance", distance)
        .filter(f"distance <= {base + cycles}")
        .groupBy(*group_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct(*TIME_ORDER, "measure"))).alias(
                "points"
            ),
            F.expr(f"int(coalesce(nullif(count_if(covered), 0), {base})) AS origin"),
        )
        for df in split_series_rows(data, due_df.drop("days"), due_count)
    )
    series_df = reduce(DataFrame.union, points_dfs)
    history_range = f"greatest(origin - {base}, 0) + 1, least(origin, {base})"
    return series_df.selectExpr(
        *group_cols,
        BLOCK_FROM_KEY,
        "1L AS run_no",
        "element_at(points, origin).measurement_id AS origin_id",
        "element_at(points, origin).unix_time AS origin_time",
        *(
            f"slice(points.{column}, {history_range}) AS {name}"
            for name, column in HISTORY_COLUMNS.items()
        ),
        *(
            f"slice(points.{col}, origin + 1, {cycles}) AS {name}"
            for name, col in TARGET_COLUMNS.items()
        ),
    )


def build_catch_up_frames(
    data: SetSeries,
    due_df: DataFrame,
    due_count: int,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
) -> DataFrame:
    """Build the next frames and all later ones needed to clear the backlog, numbered by ``run_no``.

    Only rows from the start of the first frame's history onward are sorted.
    """
    starts_df = build_next_frames(data, due_df, due_count, base, cycles).selectExpr(
        *SERIES_KEY,
        "phase",
        "history_times[0] AS from_time",
        "history_ids[0] AS from_id",
        "size(history) AS start",
    )
    df = get_series_rows(data, materialize_parquet(starts_df), due_count)
    df = df.filter("(unix_time, measurement_id) >= (from_time, from_id)")
    df = materialize_parquet(df.drop("from_time", "from_id"))
    series = OrderedSeries(df, SERIES_KEY, TIME_ORDER, before=base - 1, after=cycles)
    frames_df = _with_frames(series.numbered(series.rows), series.window, base, cycles)
    run_no_sql = f"(origin_pos - start) DIV {cycles} + 1 AS run_no"
    return _filter_origins(frames_df, cycles).selectExpr(
        "*", BLOCK_FROM_KEY, run_no_sql
    )


def scheduled_windows(
    df: DataFrame,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    period: int = HOUR,
    offset: int = 45 * 60,
) -> DataFrame:
    """Compute how an uninterrupted schedule would match each row after a path's first ``base``.

    Runs start ``offset`` seconds into every ``period`` and have ``cycles`` slots each. A row is
    assigned the first slot of the first run that sees it, or the slot after the previous row's if
    that is later. In closed form, the slot is the row's position plus a running maximum, so no run
    has to be replayed. The result adds ``run_time``, ``seq``, ``origin_id`` and ``window``.
    """
    series = OrderedSeries(df, PATH, TIME_ORDER, before=base)
    first_run_sql = f"(unix_time + {period - offset - 1}) DIV {period}"
    slot_offset = F.expr(f"IF(pos > {base}, {first_run_sql} * {cycles} - pos, NULL)")
    preceding_ids = F.collect_list("measurement_id").over(
        series.window.rowsBetween(-cycles, -1)
    )
    return (
        series.running_max(series.numbered(series.rows), "head_start", slot_offset)
        .withColumns(
            {
                "earlier": preceding_values(series.window, base),
                "earlier_ids": preceding_ids,
            }
        )
        .filter(f"own AND pos > {base}")
        .selectExpr("*", f"CAST((pos + head_start) % {cycles} + 1 AS INT) AS seq")
        .selectExpr(
            *df.columns,
            "seq",
            f"(pos + head_start) DIV {cycles} * {period} + {offset} AS run_time",
            "element_at(earlier_ids, -seq) AS origin_id",
            f"slice(earlier, 1, {base + 1} - seq) AS window",
        )
    )


def _with_frames(
    df: DataFrame, window: WindowSpec, base: int, cycles: int
) -> DataFrame:
    """Add the history and target arrays, treating each row as an origin."""
    window_specs = (
        (HISTORY_COLUMNS, window.rowsBetween(1 - base, 0)),
        (TARGET_COLUMNS, window.rowsBetween(1, cycles)),
    )
    return df.withColumns(
        {
            name: F.collect_list(column).over(window_spec)
            for array_cols, window_spec in window_specs
            for name, column in array_cols.items()
        }
    )


def _filter_origins(frames_df: DataFrame, cycles: int) -> DataFrame:
    """Keep row ``start`` and every ``cycles``-th row after it that is not the last of its series."""
    is_later_origin = f"pos > start AND (pos - start) % {cycles} = 0 AND pos < n_rows"
    column_renames = {
        "pos": "origin_pos",
        "measurement_id": "origin_id",
        "unix_time": "origin_time",
    }
    return (
        frames_df.filter(f"own AND (pos = start OR {is_later_origin})")
        .withColumnsRenamed(column_renames)
        .drop("measure", "is_new", "slice", "own")
    )
