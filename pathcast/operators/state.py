"""Classify series and their rows relative to the frontier, the last row with a forecast."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.operators.archive import repartition_by_path, to_model_input
from pathcast.operators.lookup import (
    split_by_skew,
    look_up,
    join_numeric_table,
    numeric_table_fits_broadcast,
    prefilter_by_keys,
)
from pathcast.operators.nodes import ENDPOINT_ROLES, with_node_ids
from pathcast.operators.sets import (
    ForecastSet,
    SetSeries,
    with_series_key,
    explode_by_set,
    sort_key_sql,
)
from pathcast.session import materialize
from pathcast.terms import HISTORY_LENGTH, BLOCK_KEY, PATH_ENDPOINTS, SERIES_KEY, Mode

# Maps each state in which a series is due for a forecast to the run phase that handles it.
PHASE_SQL = """CASE series_state WHEN 'ready' THEN 'first' WHEN 'missed' THEN 'missed'
                             WHEN 'live' THEN 'latest' WHEN 'behind' THEN 'catchup' END"""

# Maps each count in the run summary to the phases it includes.
PHASE_COUNTS = {
    "n_continued": ("latest",),
    "n_started": ("first", "missed"),
    "n_first_matched": ("missed",),
    "n_caught_up": ("catchup",),
}

AFTER_FRONTIER_SQL = "unix_time > frontier_time OR (unix_time = frontier_time AND measurement_id > frontier_id)"


def series_phases(data: SetSeries, base: int = HISTORY_LENGTH) -> DataFrame:
    """Return each series' total, new and unmatched row counts, frontier, state and ``phase``.

    Measurements are aggregated before the shuffle, so frontiers are joined to one row per series.
    """
    state_sql = f"""CASE WHEN n_rows < {base} THEN 'short'
                     WHEN n_rows = {base} THEN IF(n_new > 0, 'ready', 'parked')
                     WHEN frontier_id IS NULL THEN 'missed'
                     WHEN n_new > 0 THEN 'live'
                     WHEN has_backlog THEN 'behind'
                     ELSE 'current' END"""
    return data.standings().selectExpr(
        "* EXCEPT (newest, n_matched)",
        "n_rows - coalesce(n_matched, 0) AS n_unmatched",
        f"newest > {sort_key_sql('frontier_time', 'frontier_id')} AS has_backlog",
        f"{state_sql} AS series_state",
        f"{PHASE_SQL} AS phase",
    )


def series_states(data: SetSeries, base: int = HISTORY_LENGTH) -> DataFrame:
    """Return ``series_phases`` plus ``backlog``, the number of rows after the frontier."""
    phases = materialize(series_phases(data, base))
    backlogged_series = phases.filter("has_backlog")
    backlogs = count_backlogs(data, backlogged_series, backlogged_series.count())
    return phases.join(backlogs, list(SERIES_KEY), "left").withColumn(
        "backlog", F.expr("IF(NOT has_backlog, 0, backlog)")
    )


def count_backlogs(data: SetSeries, series: DataFrame, series_count: int) -> DataFrame:
    """Return the ``backlog`` of each of the given ``series`` that has rows after its frontier."""
    return (
        get_series_rows(
            data,
            series.select(*SERIES_KEY, "frontier_time", "frontier_id"),
            series_count,
        )
        .filter(AFTER_FRONTIER_SQL)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("backlog"))
    )


def get_series_rows(data: SetSeries, series: DataFrame, series_count: int) -> DataFrame:
    """Return the measurements of the given ``series``, joined with the series' columns."""
    return reduce(DataFrame.unionByName, split_series_rows(data, series, series_count))


def split_series_rows(
    data: SetSeries, series: DataFrame, series_count: int
) -> list[DataFrame]:
    """Return the result of ``get_series_rows`` as DataFrames with disjoint series.

    If ``series`` is too large to broadcast, rows of non-skewed paths are shuffled once with
    ``repartition_by_path``, however many sets they belong to. Rows of skewed paths stay
    distributed across tasks.
    """
    measurements = to_model_input(data.measurements)
    if numeric_table_fits_broadcast(series, series_count):
        return [_join_series(data, measurements, series, series_count)]
    (measurements, series), skewed = split_by_skew(PATH_ENDPOINTS, measurements, series)
    parts = [
        _join_series_by_window(
            data,
            prefilter_by_keys(measurements, series, series_count, PATH_ENDPOINTS),
            series,
        )
    ]
    if skewed:
        measurements, series = skewed
        parts.append(_join_series(data, measurements, series, series.count()))
    return parts


def count_phases(series: DataFrame) -> DataFrame:
    """Count the series in each set, in total and for each entry of ``PHASE_COUNTS``."""
    phase = F.col("phase")
    return series.groupBy("set_id").agg(
        F.count("*").alias("n_series"),
        *(
            F.count_if(phase.isin(*phases)).alias(name)
            for name, phases in PHASE_COUNTS.items()
        ),
    )


def preview_run(states: DataFrame, registry: DataFrame) -> DataFrame:
    """Count the series each phase would handle, per set in ``registry`` and ``run_mode``."""
    mode_structs = (
        F.struct(
            F.lit(mode.value).alias("run_mode"),
            "n_series",
            *(
                F.expr(name if phases[0] in mode.phases else "0L").alias(name)
                for name, phases in PHASE_COUNTS.items()
            ),
        )
        for mode in Mode
    )
    counts = (
        registry.select("set_id").join(count_phases(states), "set_id", "left").fillna(0)
    )
    return counts.select("set_id", F.inline(F.array(*mode_structs)))


def find_unmatched_rows(data: SetSeries, base: int = HISTORY_LENGTH) -> DataFrame:
    """Return the rows that have no forecast in a set, with their position and a ``reason``.

    The reason is ``warm_up`` for the first ``base`` rows, ``passed`` for rows at or before the
    frontier, and ``waiting`` otherwise. Only ``waiting`` rows can still be matched.
    """
    series = data.ordered()
    linked_keys = data.links().select("measurement_id", "set_id").distinct()
    reason_sql = f"""CASE WHEN pos <= {base} THEN 'warm_up'
                      WHEN NOT ({AFTER_FRONTIER_SQL}) THEN 'passed' ELSE 'waiting' END"""
    return (
        data.for_each_set(data.with_frontiers(series, series.numbered(series.rows)))
        .withColumn("reason", F.expr(reason_sql))
        .join(linked_keys, linked_keys.columns, "left_anti")
    )


def find_late_rows(data: SetSeries, base: int = HISTORY_LENGTH) -> DataFrame:
    """Return new rows older than their frontier, flagging those the next fit still uses."""
    series = data.ordered(after=base - 1)
    # A row belongs to the history windows that end at it or at one of the next ``base - 1`` rows.
    last_window_end = {
        "reach_time": F.lead("unix_time", base - 1).over(series.window),
        "reach_id": F.lead("measurement_id", base - 1).over(series.window),
    }
    in_next_history_sql = (
        "reach_id IS NULL OR (reach_time, reach_id) >= (frontier_time, frontier_id)"
    )
    new_rows = series.rows.withColumns(last_window_end).filter("own AND is_new")
    return (
        data.for_each_set(data.with_frontiers(series, new_rows))
        .filter("unix_time < frontier_time")
        .withColumn("seconds_late", F.expr("frontier_time - unix_time"))
        .withColumn("in_next_history", F.expr(in_next_history_sql))
    )


def flag_late_arrivals(
    staged_tests: DataFrame,
    nodes: DataFrame,
    sets: Sequence[ForecastSet],
    frontiers: DataFrame,
) -> DataFrame:
    """Return one row per staged test and set, with ``is_late`` if it precedes the frontier."""
    arrivals = explode_by_set(with_node_ids(staged_tests, nodes, ENDPOINT_ROLES), sets)
    arrivals = arrivals.selectExpr("*", BLOCK_KEY)
    joined = look_up(
        arrivals, (with_series_key(frontiers), SERIES_KEY), vary="staging_id"
    )
    return joined.withColumn(
        "is_late", F.expr("coalesce(unix_time < frontier_time, false)")
    )


def _join_series(
    data: SetSeries, measurements: DataFrame, series: DataFrame, series_count: int
) -> DataFrame:
    keyed = with_series_key(explode_by_set(measurements, data.sets, data.zone))
    return join_numeric_table(
        keyed, series, series_count, SERIES_KEY, vary="measurement_id"
    )


def _join_series_by_window(
    data: SetSeries, measurements: DataFrame, series: DataFrame
) -> DataFrame:
    """Like ``_join_series``, but use a window to avoid a second shuffle on the full join key."""
    non_path_keys = [name for name in SERIES_KEY if name not in PATH_ENDPOINTS]
    value_columns = [name for name in series.columns if name not in SERIES_KEY]
    series_headers = series.dropna(subset=SERIES_KEY).select(
        *PATH_ENDPOINTS, F.struct(*non_path_keys, *value_columns).alias("_head")
    )
    combined = repartition_by_path(
        measurements.unionByName(series_headers, allowMissingColumns=True)
    )
    header = F.first("_head", ignorenulls=True).over(Window.partitionBy(*SERIES_KEY))
    return (
        with_series_key(explode_by_set(combined, data.sets, data.zone, outer=True))
        .withColumns(
            {name: F.coalesce(f"_head.{name}", name) for name in non_path_keys}
        )
        .withColumn("_series", header)
        .filter("_head IS NULL AND _series IS NOT NULL")
        .select(
            *measurements.columns,
            *non_path_keys,
            *(f"_series.{name}" for name in value_columns),
        )
    )
