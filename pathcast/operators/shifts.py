"""Detect persistent level shifts in a path, which ten-point forecasts adapt to and so mask."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.lookup import look_up
from pathcast.operators.ordered import OrderedSeries
from pathcast.session import materialize
from pathcast.terms import PATH, TIME_ORDER

# A gain ties with the maximum if it is within this relative tolerance or floating-point noise.
RELATIVE_TIE_TOLERANCE = 1e-9
NOISE_FLOOR = 1e-24


def detect_level_shifts(
    measurements: DataFrame, min_segment_size: int = 10
) -> DataFrame:
    """Return the change point that explains the most variance for each non-constant path.

    Both segments have at least ``min_segment_size`` rows, and ties go to the earliest split.
    ``shift_id`` and ``shift_time`` identify the first row after the split. All gains are derived
    from one running sum of min-max scaled values, so large values do not lose precision.
    """
    value_ranges = measurements.groupBy(*PATH).agg(
        F.min("measure").alias("low"), F.expr("max(measure) - min(measure) AS spread")
    )
    scaled = _with_path_values(measurements, value_ranges).filter("spread > 0")
    scaled = materialize(
        scaled.selectExpr(*measurements.columns, "(measure - low) / spread AS level")
    )
    path_stats = scaled.groupBy(*PATH).agg(
        F.avg("level").alias("mean"), F.expr("var_pop(level) * count(*) AS squares")
    )
    series = OrderedSeries(scaled, PATH, TIME_ORDER)
    running_sums = series.running_sum(
        series.numbered(series.rows), "so_far", F.col("level")
    )
    gain_sql = "pow(so_far - level - n_before * mean, 2) * n_rows / n_before / n_after"
    splits = materialize(
        series.attach(
            running_sums.filter(F.col("n_rows") >= 2 * min_segment_size), path_stats
        ).selectExpr(
            *measurements.columns,
            "pos - 1 AS n_before",
            "n_rows - n_before AS n_after",
            f"IF(least(n_before, n_after) >= {min_segment_size}, {gain_sql} / squares, NULL) AS explained",
        )
    )
    max_explained = splits.groupBy(*PATH).agg(F.max("explained").alias("greatest"))
    best_splits = (
        _with_path_values(splits, max_explained)
        .filter(
            F.col("explained")
            >= F.col("greatest") * (1 - RELATIVE_TIE_TOLERANCE) - NOISE_FLOOR
        )
        .groupBy(*PATH)
        .agg(F.min("n_before").alias("cut"))
    )
    return (
        _with_path_values(splits, best_splits)
        .groupBy(*PATH)
        .agg(
            F.expr("max(measurement_id) FILTER (WHERE n_before = cut) AS shift_id"),
            F.expr("max(unix_time) FILTER (WHERE n_before = cut) AS shift_time"),
            F.expr("count_if(n_before < cut) AS n_before"),
            F.expr("count_if(n_before >= cut) AS n_after"),
            F.expr("avg(measure) FILTER (WHERE n_before < cut) AS mean_before"),
            F.expr("avg(measure) FILTER (WHERE n_before >= cut) AS mean_after"),
            F.expr(
                "least(max(explained) FILTER (WHERE n_before = cut), 1D) AS explained"
            ),
        )
    )


def _with_path_values(df: DataFrame, path_values: DataFrame) -> DataFrame:
    return look_up(df, (path_values, PATH), vary="measurement_id")
