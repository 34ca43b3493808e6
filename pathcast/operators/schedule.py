"""Data quality checks on test collection, which models cannot do as they only receive values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.operators.lookup import look_up
from pathcast.operators.ordered import OrderedSeries
from pathcast.session import materialize
from pathcast.terms import PATH, TIME_ORDER


def monitor_disagreement(df: DataFrame) -> DataFrame:
    """Summarize, per path, the disagreement between monitors that report in the same second.

    Each such timestamp is a tie, and its spread is ``(max - min) / max`` of the measured values.
    ``df`` must include ``mon_id``.
    """
    timestamp_key = [*PATH, "unix_time"]
    per_monitor = df.groupBy(*timestamp_key, "mon_id").agg(
        F.count("*").alias("n"),
        F.min("measure").alias("low"),
        F.max("measure").alias("high"),
    )
    ties = materialize(
        per_monitor.groupBy(*timestamp_key)
        .agg(
            F.count("*").alias("monitors"),
            F.sum("n").alias("n"),
            F.expr(
                "coalesce(try_divide(max(high) - min(low), max(high)), 0) AS spread"
            ),
        )
        .filter("monitors > 1")
    )
    monitor_counts = (
        per_monitor.join(ties, timestamp_key, "left_semi")
        .groupBy(*PATH)
        .agg(F.count_distinct("mon_id").alias("n_monitors"))
    )
    spread_stats = ties.groupBy(*PATH).agg(
        F.count("*").alias("n_ties"),
        F.sum("n").alias("n_tied_rows"),
        F.avg("spread").alias("mean_spread"),
        F.max("spread").alias("max_spread"),
    )
    return spread_stats.join(monitor_counts, list(PATH))


def find_schedule_gaps(df: DataFrame, factor: int = 3) -> DataFrame:
    """Return the intervals between a path's tests that exceed ``factor`` times its median interval.

    The exact median is computed from a histogram of interval lengths. The distinct lengths sum to
    at most the path's time span, so even a century has under 80,000 bins, regardless of row count.
    """
    series = OrderedSeries(df, PATH, TIME_ORDER, before=1)
    intervals = materialize(
        series.rows.withColumn("gap_start", F.lag("unix_time").over(series.window))
        .filter("own AND unix_time > gap_start")
        .selectExpr(*PATH, "gap_start", "unix_time - gap_start AS gap_seconds")
    )
    path_window = Window.partitionBy(*PATH)
    cumulative_count = F.sum("n").over(path_window.orderBy("gap_seconds"))
    medians = (
        intervals.groupBy(*PATH, "gap_seconds")
        .agg(F.count("*").alias("n"))
        .withColumn("past_middle", 2 * cumulative_count >= F.sum("n").over(path_window))
        .filter("past_middle")
        .groupBy(*PATH)
        .agg(F.min("gap_seconds").alias("usual_seconds"))
    )
    # The median is at least one second, so most intervals of a hot path can be dropped pre-join.
    long_intervals = intervals.filter(f"gap_seconds > {factor}")
    return (
        look_up(long_intervals, (medians, PATH), vary="gap_start")
        .filter(f"gap_seconds > {factor} * usual_seconds")
        .withColumn("gap_end", F.expr("gap_start + gap_seconds"))
    )
