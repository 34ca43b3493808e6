"""Estimate the catch-up runs needed to clear backlogs, and build restarts that skip them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.frames import (
    SERIES_ORDER,
    TARGET_COLUMNS,
    collect_latest_points,
)
from pathcast.operators.ordered import number_rows
from pathcast.operators.sets import SetSeries, with_series_key
from pathcast.operators.state import count_backlogs, get_series_rows, series_phases
from pathcast.operators.tallies import frame_days
from pathcast.session import stored_with
from pathcast.terms import HISTORY_LENGTH, BLOCK_FROM_KEY, FORECAST_HORIZON, SERIES_KEY


def backlog_outlook(
    states: DataFrame,
    history_length: int = HISTORY_LENGTH,
    horizon: int = FORECAST_HORIZON,
) -> DataFrame:
    """Count each set's rows awaiting a match, and the catch-up runs needed to clear them.

    ``states`` is the output of ``operators.state.series_states``. A ``runs_needed`` far above 1
    means that the set needs a run that drains the backlog, or a longer horizon.
    """
    backlog_sql = f"IF(n_rows > {history_length}, coalesce(backlog, n_rows - {history_length}), 0)"
    return (
        states.withColumn("waiting", F.expr(backlog_sql))
        .groupBy("set_id")
        .agg(
            F.expr("count_if(waiting > 0) AS n_series_behind"),
            F.expr("sum(waiting) AS n_waiting"),
            F.expr(f"sum(least(waiting, {horizon})) AS n_in_next_run"),
            F.expr(f"(max(waiting) + {horizon - 1}) DIV {horizon} AS runs_needed"),
        )
    )


def find_oversized_backlogs(
    set_series: SetSeries, limit: int, history_length: int = HISTORY_LENGTH
) -> tuple[DataFrame, int]:
    """Return the series whose backlog exceeds ``limit``, with daily counts, and how many there are.

    The series are numbered by ``row_no``. A restart would leave ``n_skipped`` backlog rows
    unmatched and discard ``n_replaced`` pending forecasts. Only series with enough unmatched rows
    are read, and only from the date of their frontier onward.
    """
    key = list(SERIES_KEY)
    lagging_series = series_phases(set_series, history_length).filter(
        f"n_unmatched > {limit} AND has_backlog IS NOT FALSE"
    )
    lagging_series, totals = stored_with(
        lagging_series, n_counted="count_if(has_backlog)"
    )
    catchup_series = lagging_series.filter("has_backlog").withColumn(
        "phase", F.lit("catchup")
    )
    backlog_data = set_series.on_days(catchup_series, frame_days(base=1, cycles=None))
    backlogs = count_backlogs(backlog_data, catchup_series, totals["n_counted"])
    pending_counts = (
        with_series_key(set_series.forecasts.filter("is_new")).groupBy(*key).count()
    )
    oversized = (
        lagging_series.join(backlogs, key, "left")
        .selectExpr(
            *key,
            "days",
            f"coalesce(backlog, n_rows - {history_length}) - 1 AS n_skipped",
        )
        .filter(f"n_skipped >= {limit}")
        .join(pending_counts, key, "left")
        .selectExpr("* EXCEPT (count)", "coalesce(count, 0) AS n_replaced")
    )
    return number_rows(oversized, SERIES_ORDER)


def build_restart_frames(
    set_series: SetSeries,
    series: DataFrame,
    series_count: int,
    history_length: int = HISTORY_LENGTH,
) -> DataFrame:
    """Build one frame per series, with the latest row of the series as its only target.

    ``series`` has ``series_count`` rows and must include the daily counts in ``days``.
    """
    key = ("row_no", *SERIES_KEY)
    recent_data = set_series.on_days(
        series, F.slice(F.reverse("days"), 1, history_length + 1)
    )
    series_rows = get_series_rows(recent_data, series.select(*key), series_count)
    return collect_latest_points(
        series_rows, (*key, "archive_id"), history_length + 1
    ).selectExpr(
        "* EXCEPT (points)",
        BLOCK_FROM_KEY,
        "1L AS run_no",
        "element_at(points, -2).measurement_id AS origin_id",
        "element_at(points, -2).unix_time AS origin_time",
        "slice(points.measure, 1, size(points) - 1) AS history",
        *(
            f"slice(points.{column}, -1, 1) AS {name}"
            for name, column in TARGET_COLUMNS.items()
        ),
    )
