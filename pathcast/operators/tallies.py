"""Tallies: mergeable partial aggregates of the per-series state that a forecast step needs.

A tally aggregates a subset of a series' rows or matches. Tallies of disjoint subsets can be merged
in any order. A run therefore adds the tallies of its own rows and matches, including late rows, to
the stored ones and never rescans the archive.

Besides counts and the frontier, a tally holds the ``days`` of the series' rows: one entry per row,
capped at ``depth`` entries per day. A step uses these for partition pruning, to find the date
partitions that hold a frame of up to ``depth`` rows. Days further behind the frontier are dropped.

Faulty runs have linked forecasts but left them pending. Such a pending link counts only until the
series of its forecast, its ``holder``, is ``refitted``, so it is tallied separately. All other
matches are settled.
"""

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import SECONDS_PER_DAY
from pathcast.operators.archive import repartition_by_path
from pathcast.operators.lookup import split_by_skew, fits_broadcast
from pathcast.operators.sets import (
    SetSeries,
    with_series_key,
    sort_key_sql,
    set_attribute,
)
from pathcast.session import materialize_parquet
from pathcast.terms import (
    BLOCK_FROM_KEY,
    PATH,
    PATH_ENDPOINTS,
    SERIES_KEY,
    SHARED_SERIES,
    TIME_ORDER,
)

_PATH_BLOCK_KEY = ("src_id", "dst_id", "block_key")
_FRONTIER_DAY = f"frontier_time DIV {SECONDS_PER_DAY}"
_DAYS_BEFORE_FRONTIER = f"size(filter(days, day -> day < {_FRONTIER_DAY}))"
_TALLY_COLUMN_TYPES = {
    **dict.fromkeys((*SERIES_KEY, "n_rows", "n_new"), "bigint"),
    "newest": "decimal(38, 0)",
    "days": "array<int>",
    **dict.fromkeys(("frontier_time", "frontier_id", "n_matched"), "bigint"),
    "refitted": "boolean",
    "holder": f"struct<{', '.join(f'{name}: bigint' for name in _PATH_BLOCK_KEY)}>",
}
TALLY_DDL = ", ".join(f"{name} {dtype}" for name, dtype in _TALLY_COLUMN_TYPES.items())


def tally_measurements(data: SetSeries, depth: int) -> DataFrame:
    """Compute the tallies of all measurements in ``data``.

    Skewed paths are pre-aggregated before any shuffle. A non-skewed path yields about as many
    aggregates per grouping as it has rows, so in a large table its rows are shuffled instead, once
    for all groupings.
    """
    if fits_broadcast(data.measurements):
        return _tally_row_counts(data, depth)
    (non_skewed,), skewed = split_by_skew(PATH_ENDPOINTS, data.measurements)
    parts = (
        replace(data, measurements=rows)
        for rows in (repartition_by_path(non_skewed), *skewed)
    )
    return reduce(DataFrame.union, (_tally_row_counts(part, depth) for part in parts))


def tally_matches(new_forecasts: DataFrame) -> DataFrame:
    """Compute the tallies of a step's new forecasts, whose matches all follow the earlier ones."""
    matches = with_series_key(new_forecasts).selectExpr(
        *SERIES_KEY,
        "matched_time AS frontier_time",
        "measurement_id AS frontier_id",
        "IF(is_new, 0, 1) AS n_matched",
    )
    frontier_updates = matches.groupBy(*SERIES_KEY).agg(*_match_aggregates())
    return _cast_to_tally_schema(frontier_updates.withColumn("refitted", F.lit(True)))


def of_history(data: SetSeries, counted: SetSeries, depth: int) -> DataFrame:
    """Compute the tallies of the ``counted`` measurements and of every link in ``data``."""
    settled, pending = _tally_links(data)
    return _trim_to_depth(
        _merged(tally_measurements(counted, depth).union(settled)), depth
    ).union(pending)


def get_pending_link_measurements(tallies: DataFrame, data: SetSeries) -> DataFrame:
    """Return the path, time and id of the measurements with a pending link in ``tallies``."""
    pending = tallies.filter("holder IS NOT NULL").selectExpr(
        "*", "frontier_time AS unix_time", "frontier_id AS measurement_id"
    )
    with_archive_id = pending.withColumn(
        "archive_id", set_attribute(data.sets, "archive_id")
    )
    return with_archive_id.select(*PATH, *TIME_ORDER)


def apply_link_changes(
    tallies: DataFrame, before: SetSeries, after: SetSeries, depth: int
) -> tuple[DataFrame, DataFrame]:
    """Return the compacted tallies after links change, and the paths where they may be stale.

    ``before`` and ``after`` only need the measurements whose links changed and those from
    ``get_pending_link_measurements``. Counts can be retracted but a maximum cannot, so a path is
    returned if one of its series has lost its latest settled match.
    """
    (old_settled, _), (new_settled, pending) = _tally_links(before), _tally_links(after)
    base_tallies = tallies.filter("holder IS NULL")
    retractions = _cast_to_tally_schema(
        old_settled.selectExpr(*SERIES_KEY, "-1 AS n_matched")
    )
    updated = _trim_to_depth(
        _merged(base_tallies.union(retractions).union(new_settled)), depth
    ).union(pending)
    join_keys = ["set_id", "frontier_id"]
    removed_matches = old_settled.join(new_settled, join_keys, "left_anti")
    frontiers = base_tallies.groupBy(*SERIES_KEY).agg(*_match_aggregates())
    return (
        updated,
        frontiers.join(removed_matches, join_keys, "semi")
        .select("src_id", "dst_id")
        .distinct(),
    )


def standings(*tallies: DataFrame) -> DataFrame:
    """Merge the active tallies into one row per series. Only the first input may tally links."""
    pending = _cast_to_tally_schema(
        _filter_pending_links(tallies[0]).drop("holder").distinct()
    )
    active = reduce(DataFrame.union, tallies).filter("holder IS NULL").union(pending)
    return _merged(active).selectExpr("*", BLOCK_FROM_KEY)


def compact_tallies(tallies: DataFrame, depth: int) -> DataFrame:
    """Return the fewest tallies that give the same ``standings``, even after more are added."""
    return _trim_to_depth(_merged(tallies.filter("holder IS NULL")), depth).union(
        _filter_pending_links(tallies)
    )


def frame_days(base: int, cycles: int | None) -> Column:
    """Return the days holding a due series' history and next ``cycles`` rows (all if ``None``)."""
    has_frontier = "phase IN ('latest', 'catchup')"
    start = f"IF({has_frontier}, greatest({_DAYS_BEFORE_FRONTIER} - {base - 1}, 0), 0)"
    origin = (
        f"IF({has_frontier}, size(filter(days, day -> day <= {_FRONTIER_DAY})), {base})"
    )
    end = "size(days)" if cycles is None else f"{origin} + {cycles}"
    return F.expr(
        f"array_distinct(slice(slice(days, 1, {end}), {start} + 1, size(days)))"
    )


def _tally_row_counts(data: SetSeries, depth: int) -> DataFrame:
    grouped_by_day = data.rows().groupBy(
        *SHARED_SERIES, F.expr(f"int(unix_time DIV {SECONDS_PER_DAY}) AS day")
    )
    row_counts = (
        grouped_by_day.agg(
            F.count("*").alias("n_rows"),
            F.count_if("is_new").alias("n_new"),
            F.expr(f"max({sort_key_sql(*TIME_ORDER)}) AS newest"),
        )
        .selectExpr("*", f"array_repeat(day, int(least(n_rows, {depth}))) AS days")
        .groupBy(*SHARED_SERIES)
        .agg(*_row_aggregates())
    )
    return _cast_to_tally_schema(data.for_each_set(row_counts))


def _tally_links(data: SetSeries) -> tuple[DataFrame, DataFrame]:
    """Return settled tallies (one per row) and pending tallies (one per row and ``holder``)."""
    matches = materialize_parquet(
        with_series_key(data.matched_rows())
        .groupBy(*SERIES_KEY, *TIME_ORDER)
        .agg(F.bool_and("is_new").alias("is_loose"))
    ).selectExpr(
        "*", "unix_time frontier_time", "measurement_id frontier_id", "1 n_matched"
    )
    holders = (
        with_series_key(data.forecasts.filter("is_new"))
        .join(data.forecast_map, "forecast_id")
        .select("set_id", "measurement_id", F.struct(*_PATH_BLOCK_KEY).alias("holder"))
    )
    pending = matches.filter("is_loose").join(holders, ["set_id", "measurement_id"])
    return _cast_to_tally_schema(matches.filter("NOT is_loose")), _cast_to_tally_schema(
        pending
    )


def _cast_to_tally_schema(rows: DataFrame) -> DataFrame:
    exprs = {
        name: name if name in rows.columns else "NULL" for name in _TALLY_COLUMN_TYPES
    }
    return rows.selectExpr(
        *(
            f"CAST({exprs[name]} AS {dtype}) AS {name}"
            for name, dtype in _TALLY_COLUMN_TYPES.items()
        )
    )


def _row_aggregates() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_new").alias("n_new"),
        F.max("newest").alias("newest"),
        F.sort_array(F.flatten(F.collect_list("days"))).alias("days"),
    ]


def _match_aggregates() -> list[Column]:
    return [
        F.max("frontier_time").alias("frontier_time"),
        F.max(F.struct("frontier_time", "frontier_id"))["frontier_id"].alias(
            "frontier_id"
        ),
        F.sum("n_matched").alias("n_matched"),
    ]


def _merged(tallies: DataFrame) -> DataFrame:
    return tallies.groupBy(*SERIES_KEY).agg(*_row_aggregates(), *_match_aggregates())


def _trim_to_depth(merged: DataFrame, depth: int) -> DataFrame:
    recent_days_sql = (
        f"slice(days, greatest({_DAYS_BEFORE_FRONTIER} - {depth}, 0) + 1, size(days))"
    )
    capped_days_sql = (
        f"filter(days, (day, place) -> NOT day <=> get(days, place - {depth}))"
    )
    trimmed = merged.withColumn("days", F.expr(recent_days_sql))
    return _cast_to_tally_schema(trimmed.withColumn("days", F.expr(capped_days_sql)))


def _filter_pending_links(tallies: DataFrame) -> DataFrame:
    """Return the tallies of links whose forecast is still pending."""
    refitted = tallies.filter("refitted").select(
        "set_id", F.struct(*_PATH_BLOCK_KEY).alias("holder")
    )
    pending = tallies.filter("holder IS NOT NULL").join(
        refitted, ["set_id", "holder"], "left_anti"
    )
    return pending.select(*_TALLY_COLUMN_TYPES)
