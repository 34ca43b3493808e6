"""Identify settled forecasts that can be deleted without changing a frontier or a report line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.lookup import semi_join, with_measurement
from pathcast.operators.sets import SetSeries
from pathcast.terms import SERIES, TIME_ORDER


def classify_expiry(data: SetSeries, cutoff: int) -> DataFrame:
    """Return every stored forecast with its ``matched_time``, ``n_links`` and ``outcome``.

    The outcome is the first that applies: ``pending`` (not yet settled), ``undated`` (no linked
    measurement), ``recent`` (matched at or after ``cutoff``), ``newest`` (the latest settled
    forecast of its series), ``unchecked`` (its set is not in ``data``), ``frontier`` (linked to a
    frontier of its set), or otherwise ``expired``.
    """
    link_stats_df = (
        with_measurement(data.forecast_map, data.measurements.select(*TIME_ORDER))
        .groupBy("forecast_id")
        .agg(F.max("unix_time").alias("matched_time"), F.count("*").alias("n_links"))
    )
    latest_settled_df = (
        data.forecasts.filter("NOT is_new")
        .groupBy(*SERIES)
        .agg(F.max("forecast_id").alias("forecast_id"))
        .selectExpr("forecast_id", "true AS is_newest")
    )
    frontiers = data.frontiers().selectExpr("frontier_id AS measurement_id", "set_id")
    frontier_links = semi_join(data.links(), frontiers, vary="forecast_id")
    frontier_links = frontier_links.selectExpr(
        "forecast_id", "true AS holds_frontier"
    ).distinct()
    outcome = (
        F.when(F.col("is_new"), "pending")
        .when(F.isnull("matched_time"), "undated")
        .when(F.col("matched_time") >= cutoff, "recent")
        .when(F.col("is_newest"), "newest")
        .when(
            ~F.col("set_id").isin([forecast_set.set_id for forecast_set in data.sets]),
            "unchecked",
        )
        .when(F.col("holds_frontier"), "frontier")
        .otherwise("expired")
    )
    return (
        data.forecasts.join(link_stats_df, "forecast_id", "left")
        .join(latest_settled_df, "forecast_id", "left")
        .join(frontier_links, "forecast_id", "left")
        .select(
            *data.forecasts.columns, "matched_time", "n_links", outcome.alias("outcome")
        )
        .fillna(0, ["n_links"])
    )
