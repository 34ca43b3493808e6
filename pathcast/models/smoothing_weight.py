"""Fit each path's smoothing weight on its full history without loading it into a single task.

With the decay ``d = 1 - alpha``, the one-step errors follow ``e[t] = step[t] + d * e[t - 1]``,
where ``step`` is the first difference. A segment of ``n`` steps with initial error ``x``
therefore has the final error ``last + d**n * x``, and its sum of squared errors is
``sse + 2 * cross * x + (d**2 + ... + d**(2 * n)) * x**2``. These three statistics per weight
summarize a segment exactly. They are computed for short segments in parallel and then merged
by tree aggregation.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.operators.ordered import OrderedSeries
from pathcast.terms import HISTORY_LENGTH, PATH, TIME_ORDER

CANDIDATE_WEIGHTS = tuple(i / 20 for i in range(1, 20))
TIE_TOLERANCE = 1e-9

# Merges segment ``b`` into the preceding segment ``a``. ``x`` and ``y`` are their statistics
# for one weight.
_MERGE_SEGMENTS_SQL = """(a, b) -> struct(
    a.stretch, a.n + b.n AS n, b.final_value,
    zip_with(a.fits, b.fits, (x, y) -> struct(
        x.alpha,
        x.sse + y.sse + 2 * y.cross * x.last + x.last * x.last * pow(1 - x.alpha, 2)
            * (1 - pow(1 - x.alpha, 2 * b.n)) / (1 - pow(1 - x.alpha, 2)) AS sse,
        x.cross + pow(1 - x.alpha, a.n) * (y.cross + x.last * pow(1 - x.alpha, 2)
            * (1 - pow(1 - x.alpha, 2 * b.n)) / (1 - pow(1 - x.alpha, 2))) AS cross,
        y.last + pow(1 - x.alpha, b.n) * x.last AS last)) AS fits)"""


def fit_smoothing_weights(
    df: DataFrame,
    weights: Sequence[float] = CANDIDATE_WEIGHTS,
    min_rows: int = HISTORY_LENGTH,
    fan_in: int = 1024,
) -> DataFrame:
    """Return each path's ``alpha`` with the lowest one-step SSE, and its ``rmse`` and ``fcast``.

    Ties go to the smallest weight. Each aggregation group holds at most ``fan_in`` items.
    """
    series = OrderedSeries(df, PATH, TIME_ORDER, before=1)
    step = F.coalesce(
        F.col("measure") - F.lag("measure").over(series.window), F.lit(0.0)
    )
    segments = (
        series.numbered(series.rows.withColumn("step", step))
        .filter(f"own AND n_rows >= {min_rows}")
        .groupBy(*PATH, F.expr(f"(pos - 1) DIV {fan_in} AS stretch"))
        .agg(
            F.count("*").alias("n"),
            F.max_by("measure", "pos").alias("final_value"),
            F.expr("sort_array(collect_list(struct(pos, step))).step AS steps"),
        )
        .withColumn("fits", _segment_error_stats(F.col("steps"), weights))
    )
    segment_size = fan_in
    while segment_size < series.size:
        segments = (
            segments.groupBy(*PATH, F.expr(f"stretch DIV {fan_in} AS parent"))
            .agg(
                F.expr(
                    "sort_array(collect_list(struct(stretch, n, final_value, fits))) AS parts"
                )
            )
            .selectExpr(
                "*",
                f"aggregate(slice(parts, 2, {fan_in}), parts[0], {_MERGE_SEGMENTS_SQL}) AS merged",
            )
            .selectExpr(
                *PATH,
                "parent AS stretch",
                "merged.n",
                "merged.final_value",
                "merged.fits",
            )
        )
        segment_size *= fan_in
    tied_fits_sql = (
        f"filter(fits, fit -> fit.sse <= least_sse + abs(least_sse) * {TIE_TOLERANCE}D)"
    )
    return (
        segments.selectExpr("*", "array_min(fits.sse) AS least_sse")
        .selectExpr("*", f"array_min({tied_fits_sql}) AS best")
        .selectExpr(
            *PATH,
            "n AS n_rows",
            "best.alpha",
            "sqrt(best.sse / (n - 1)) AS rmse",
            "final_value - (1 - best.alpha) * best.last AS fcast",
        )
    )


def _segment_error_stats(steps: Column, weights: Sequence[float]) -> Column:
    """Compute a segment's ``sse``, ``cross`` and ``last`` per weight, with zero initial error."""
    alpha = np.array(weights, dtype=float)

    def compute_stats(segments: pa.Array) -> pa.Array:
        lengths = segments.value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        values = segments.flatten().to_numpy()
        sse, cross, last = np.zeros((3, len(lengths), len(alpha)))
        for t in range(lengths.max(initial=0)):
            active = np.flatnonzero(lengths > t)
            error = values[offsets[active] + t, None] + (1 - alpha) * last[active]
            sse[active] += error * error
            cross[active] += error * (1 - alpha) ** (t + 1)
            last[active] = error
        columns = (
            np.tile(alpha, len(lengths)),
            sse.ravel(),
            cross.ravel(),
            last.ravel(),
        )
        fits = pa.StructArray.from_arrays(columns, ["alpha", "sse", "cross", "last"])
        return pa.ListArray.from_arrays(np.arange(len(lengths) + 1) * len(alpha), fits)

    schema = "array<struct<alpha: double, sse: double, cross: double, last: double>>"
    return F.arrow_udf(compute_stats, schema)(steps)
