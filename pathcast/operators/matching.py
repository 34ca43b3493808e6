"""Match stored forecasts to the measurements that followed them."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.operators.archive import filter_since_per_archive
from pathcast.operators.lookup import join_numeric_table, with_measurement
from pathcast.operators.ordered import OrderedSeries
from pathcast.operators.sets import (
    SetSeries,
    with_series_key,
    sort_key_sql,
    set_attribute,
)
from pathcast.session import materialize, scratch_scope, stored_with
from pathcast.terms import BLOCK_KEY, SERIES_KEY, SHARED_SERIES


def join_forecasts_to_actuals(
    forecasts: DataFrame, forecast_map: DataFrame, measurements: DataFrame
) -> DataFrame:
    """Inner-join each link to its forecast and ``actual`` value, and add the error as ``miss``."""
    actuals = measurements.selectExpr(
        "measurement_id", "unix_time", "test_date", "coalesce(measure, 0D) AS actual"
    )
    return (
        with_measurement(forecast_map, actuals)
        .filter("unix_time IS NOT NULL")
        .join(forecasts, "forecast_id")
        .withColumn("miss", F.expr("fcast - actual"))
    )


@scratch_scope()
def match_pending(data: SetSeries) -> DataFrame:
    """Return every pending forecast, settled if its ``seq``-th later measurement has arrived.

    This is an as-of join without a range condition. Forecasts are unioned with their series' rows
    and sorted at their ``last_time``. A running count of the rows before each forecast gives its
    target position, and an equi-join fetches the row at that position and its ``matched_time``.
    ``origin_time`` preserves the ``last_time``. Rows before a series' first origin are not sorted,
    and dates before an archive's first origin are not read.
    """
    pending_df = data.forecasts.filter("is_new")
    key = list(SHARED_SERIES)
    origins = data.with_lead(pending_df.filter("last_time IS NOT NULL AND seq > 0"))
    actuals = _rows_after_origins(data, origins).selectExpr(
        *key, "unix_time", "0 AS seq", "measurement_id AS id", "measure AS actual"
    )
    origins = origins.selectExpr(*key, "last_time", "seq", "forecast_id", "NULL")
    series = OrderedSeries(actuals.union(origins), key, ("unix_time", "seq", "id"))
    running_window = series.window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    positioned_df = materialize(
        series.running_count(series.rows, "rows_seen", "seq = 0")
        .withColumn("pos", F.expr("rows_seen + seq"))
        # In an unsliced series, rows past every earlier forecast's target can be dropped early.
        .withColumn(
            "awaited", F.max(F.expr("IF(seq > 0, pos, NULL)")).over(running_window)
        )
        .filter("slice > 0 OR pos <= awaited")
        .selectExpr(*key, "pos", "seq", "id", "actual", "unix_time AS matched_time")
    )
    forecast_positions = positioned_df.filter("seq > 0").selectExpr(
        *key, "pos", "id AS forecast_id"
    )
    actual_positions = (
        positioned_df.filter("seq = 0")
        .drop("seq")
        .withColumnRenamed("id", "measurement_id")
    )
    matches_df = forecast_positions.join(actual_positions, [*key, "pos"]).drop(
        *key, "pos"
    )
    return settle(
        pending_df.withColumnRenamed("last_time", "origin_time").join(
            matches_df, "forecast_id", "left"
        )
    )


def settle(forecasts: DataFrame) -> DataFrame:
    """Set the status columns: only unmatched forecasts have ``is_new`` set and a ``last_time``."""
    return forecasts.withColumns(
        {
            "is_new": F.isnull("measurement_id"),
            "last_time": F.expr("IF(measurement_id IS NULL, origin_time, NULL)"),
        }
    )


def drop_superseded_forecasts(forecasts: DataFrame) -> DataFrame:
    """Keep all settled forecasts, and only the pending ones from each series' latest ``run``."""
    runs_by_series = with_series_key(forecasts.filter("run > 0")).groupBy(*SERIES_KEY)
    latest_pending_df = (
        forecasts.filter("is_new")
        .selectExpr("*", BLOCK_KEY)
        .join(
            runs_by_series.agg(F.max("run").alias("latest_run")),
            list(SERIES_KEY),
            "left",
        )
        .filter("run >= coalesce(latest_run, 0)")
    )
    return forecasts.filter("NOT is_new").union(
        latest_pending_df.select(forecasts.columns)
    )


def _rows_after_origins(data: SetSeries, origins: DataFrame) -> DataFrame:
    """Return the rows of each shared series that follow the earliest of its ``origins``.

    If ``data.tallied`` is available, origins with no later measurement are skipped, so that the old
    origins of inactive series don't prevent date pruning.
    """
    if data.tallied is not None:
        origins = origins.join(
            data.tallied.select(*SERIES_KEY, "newest"), list(SERIES_KEY)
        )
        origins = origins.filter(
            f"newest > {sort_key_sql('last_time', f'{2**63 - 1}L')}"
        )
    first_origins = origins.groupBy(*SHARED_SERIES).agg(
        F.min("last_time").alias("first_origin")
    )
    first_origins, metrics = stored_with(first_origins, count="count(*)")
    by_archive = first_origins.withColumnRenamed("lead_id", "set_id").groupBy(
        set_attribute(data.sets, "archive_id")
    )
    recent_df = filter_since_per_archive(
        data.measurements, dict(by_archive.min("first_origin").collect())
    )
    series_df = replace(data, measurements=recent_df).rows()
    joined_df = join_numeric_table(
        series_df, first_origins, metrics["count"], SHARED_SERIES, vary="measurement_id"
    )
    return joined_df.filter("unix_time > first_origin")
