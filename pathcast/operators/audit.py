"""Detect and repair inconsistencies left in stored forecasts by interrupted or faulty runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import HOUR
from pathcast.operators.lookup import look_up, with_measurement
from pathcast.operators.nodes import with_endpoint_names
from pathcast.operators.report import current_forecasts, with_dated_time
from pathcast.operators.sets import SetSeries
from pathcast.session import materialize
from pathcast.terms import HISTORY_LENGTH, SHARED_SERIES, TIME_ORDER

_FAULT_CONDITIONS = {
    "missing_forecast": "set_id IS NULL",
    "missing_measurement": "set_id IS NOT NULL AND n_links > n_sound",
    "settled_unmatched": "NOT is_new AND coalesce(n_sound, 0) = 0",
    "pending_matched": "is_new AND n_sound > 0",
    "many_measurements": "n_sound > 1",
    "shared_measurement": "shared",
    "unknown_node": "NOT ends_known",
}


def find_integrity_faults(
    forecasts: DataFrame,
    forecast_map: DataFrame,
    measurements: DataFrame,
    nodes: DataFrame,
) -> DataFrame:
    """Return the integrity violations, one row per ``forecast_id`` and ``fault``.

    A link is valid (``sound``) if both its forecast and its measurement exist.
    """
    measurement_ids = measurements.selectExpr("measurement_id", "true AS measured")
    links = materialize(
        with_measurement(forecast_map, measurement_ids)
        .join(forecasts, "forecast_id", "left")
        .selectExpr(
            "forecast_id",
            "measurement_id",
            "set_id",
            "measured AND set_id IS NOT NULL AS sound",
        )
    )
    shared_measurements = (
        links.filter("sound")
        .groupBy("measurement_id", "set_id")
        .agg(F.expr("min(forecast_id) < max(forecast_id) AS shared"))
        .filter("shared")
    )
    link_stats = (
        look_up(
            links,
            (shared_measurements, ["measurement_id", "set_id"]),
            vary="forecast_id",
        )
        .groupBy("forecast_id")
        .agg(
            F.count("*").alias("n_links"),
            F.count_if("sound").alias("n_sound"),
            F.max("shared").alias("shared"),
        )
    )
    faults_sql = ", ".join(
        f"IF({condition}, '{fault}', NULL)"
        for fault, condition in _FAULT_CONDITIONS.items()
    )
    return (
        with_endpoint_names(forecasts, nodes, vary="forecast_id")
        .join(link_stats, "forecast_id", "full")
        .selectExpr("forecast_id", f"explode(array({faults_sql})) AS fault", "set_id")
        .filter("fault IS NOT NULL")
    )


def denormalize_forecasts(set_series: SetSeries) -> DataFrame:
    """Return every stored forecast with its ``measurement_id``, if any, and its ``origin_time``.

    If several measurements are linked, the latest is used. Where settling cleared the origin, it
    is recovered as the row ``seq`` positions before that measurement in the measurement's series.
    """
    latest_links = (
        with_measurement(
            set_series.forecast_map, set_series.measurements.select(*TIME_ORDER)
        )
        .filter("unix_time IS NOT NULL")
        .groupBy("forecast_id")
        .agg(F.max(F.struct(*TIME_ORDER))["measurement_id"].alias("measurement_id"))
    )
    denormalized = materialize(
        set_series.forecasts.join(latest_links, "forecast_id", "left")
    )
    series = set_series.ordered()
    positions = materialize(
        series.numbered(series.rows).select(*SHARED_SERIES, *TIME_ORDER, "pos")
    )
    origins = (
        set_series.with_lead(denormalized.filter("last_time IS NULL"))
        .select("forecast_id", "measurement_id", "lead_id", "seq")
        .join(positions, ["measurement_id", "lead_id"])
        .selectExpr("forecast_id", *SHARED_SERIES, "pos - seq AS pos")
        .join(positions, [*SHARED_SERIES, "pos"])
        .select("forecast_id", "unix_time")
    )
    return (
        denormalized.join(origins, "forecast_id", "left")
        .withColumn("origin_time", F.coalesce("last_time", "unix_time"))
        .drop("unix_time")
    )


def find_unreported_paths(
    archive: DataFrame,
    forecasts: DataFrame,
    forecast_map: DataFrame,
    measurements: DataFrame,
    nodes: DataFrame,
    now: int,
    history_length: int = HISTORY_LENGTH,
    stale_hours: int = 72,
) -> DataFrame:
    """Return the ``archive`` paths missing or stale in one set's report, with the ``reason``."""
    endpoint_cols = ["src_id", "dst_id"]
    path_stats = archive.groupBy(*endpoint_cols).agg(
        F.count("*").alias("n_rows"), F.max("unix_time").alias("newest_time")
    )
    dated_forecasts = with_dated_time(
        current_forecasts(forecasts, endpoint_cols), forecast_map, measurements
    )
    reason_sql = f"""CASE WHEN NOT ends_known THEN 'unknown_node'
                      WHEN dating_id IS NULL THEN IF(n_rows < {history_length}, 'too_short', 'never_forecast')
                      WHEN dated_time IS NULL THEN 'undated'
                      WHEN dated_time < {now - stale_hours * HOUR} THEN 'stale' END"""
    return (
        with_endpoint_names(
            path_stats.join(dated_forecasts, endpoint_cols, "left"), nodes
        )
        .selectExpr(
            *endpoint_cols,
            f"{reason_sql} AS reason",
            "n_rows",
            "newest_time",
            "dated_time",
        )
        .filter("reason IS NOT NULL")
    )
