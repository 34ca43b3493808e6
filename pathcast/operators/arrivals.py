"""Forecasting in arrival order, treating each measurement as a separate run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.frames import collect_latest_points
from pathcast.operators.ordered import OrderedSeries
from pathcast.session import materialize
from pathcast.terms import HISTORY_LENGTH, PATH, TIME_ORDER


def build_arrival_windows(
    df: DataFrame, history_length: int = HISTORY_LENGTH
) -> DataFrame:
    """Build each in-order row's ``window`` from the latest ``history_length`` prior arrivals.

    Arrival order is id order. A row is in order if no earlier arrival on its path has a later
    event time. A late row gets no forecast, but can appear in the windows of subsequent rows.

    No sequential replay is needed. Each in-order row (the ``leader``) starts a group that also
    holds the late rows up to the next in-order one. A late row is older than its leader, so the
    latest ``history_length`` rows always lie within the last ``history_length`` groups, and a
    window frame over those groups is sufficient.
    """
    arrivals = OrderedSeries(df, PATH, ["measurement_id"])
    with_leader = arrivals.running_max(arrivals.rows, "leader", F.struct(*TIME_ORDER))
    with_leader = with_leader.withColumn("leader_id", F.col("leader.measurement_id"))
    arrival_groups = materialize(
        collect_latest_points(with_leader, ("leader_id", *PATH), history_length)
    )

    series = OrderedSeries(arrival_groups, PATH, ["leader_id"], before=history_length)
    preceding_points = F.flatten(
        F.collect_list("points").over(series.window.rowsBetween(-history_length, -1))
    )
    return (
        series.rows.withColumn("earlier", preceding_points)
        .filter(f"own AND size(earlier) >= {history_length}")
        .withColumn(
            "history",
            F.expr(f"slice(sort_array(earlier), -{history_length}, {history_length})"),
        )
        .selectExpr(
            "leader_id AS measurement_id",
            *PATH,
            "element_at(history, -1).measurement_id AS origin_id",
            "history.measure AS window",
            "element_at(points, -1).measure AS actual",
        )
    )
