"""Automatic non-seasonal exponential smoothing as Spark column expressions.

Only the parameter search runs in Python, on Arrow batches of windows. Forecasts and prediction
intervals are computed from its result with native column expressions.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.models import ets_search
from pathcast.terms import NORMAL_QUANTILES

# Pickle the search module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(ets_search)

PARAMETERS = ("error_type", "trend_type", "alpha", "beta", "phi", "level0", "trend0")
FIT_DDL = ", ".join(
    [
        "error_type string",
        "trend_type string",
        *(f"{name} double" for name in ets_search.NUMERIC_FIELDS),
    ]
)

INTERVAL_BOUND_EXPRS = {
    f"{side}{coverage}": f"fcast {sign} {quantile}D * sd"
    for coverage, quantile in NORMAL_QUANTILES.items()
    for side, sign in (("lo", "-"), ("hi", "+"))
}

_POINT_FORECAST_EXPR = "level + damped[h - 1] * trend"


def fit(window: Column) -> Column:
    """Return the best model for the window as a struct, or null if the fit fails.

    The struct holds ``PARAMETERS``, the final ``level`` and ``trend``, the one-step error's
    standard deviation ``sigma`` (relative for error type M) and ``aicc`` (null for a perfect fit).
    """
    return F.arrow_udf(ets_search.fit_windows, FIT_DDL)(window)


def ets(window: Column) -> Column:
    """Return the one-step forecast of the best model for the window."""
    model = fit(window)
    return model["level"] + model["phi"] * model["trend"]


def with_fits(windows: DataFrame) -> DataFrame:
    """Replace the ``window`` column with the fitted model's fields and the one-step ``fcast``."""
    return (
        windows.withColumn("fit", fit(F.col("window")))
        .select("*", "fit.*")
        .drop("window", "fit")
        .withColumn("fcast", F.expr("level + phi * trend"))
    )


def with_horizons(fits: DataFrame, horizon: int) -> DataFrame:
    """Explode each fit into one row per step ``h``, with ``fcast``, ``sd`` and interval bounds.

    Variances follow Hyndman, Koehler, Ord and Snyder (2005). An error from ``j`` steps earlier
    propagates with weight ``alpha + beta * damped[j]``. Additive errors have constant variance;
    the variance of multiplicative errors scales with the mean square of their step's forecast.
    """
    steps_expr = f"sequence(1, {horizon})"
    damped_expr = f"transform({steps_expr}, h -> aggregate(sequence(1, h), 0D, (sum, j) -> phi * (1 + sum)))"
    mean_square_expr = (
        f"pow({_POINT_FORECAST_EXPR}, 2) + sigma * sigma * {_carried('earlier')}"
    )
    variance_scales_expr = f"""IF(error_type = 'A', array_repeat(1D, {horizon}),
                   aggregate({steps_expr}, CAST(array() AS ARRAY<DOUBLE>),
                             (earlier, h) -> array_append(earlier, {mean_square_expr})))"""
    return (
        fits.withColumn("damped", F.expr(damped_expr))
        .withColumn("sizes", F.expr(variance_scales_expr))
        .withColumn("h", F.expr(f"explode({steps_expr})"))
        .withColumn("fcast", F.expr(_POINT_FORECAST_EXPR))
        .withColumn("sd", F.expr(f"sigma * sqrt(sizes[h - 1] + {_carried('sizes')})"))
        .withColumns(
            {name: F.expr(bound) for name, bound in INTERVAL_BOUND_EXPRS.items()}
        )
        .drop("damped", "sizes")
    )


def _carried(variance_scales: str) -> str:
    """Build SQL for the variance propagated to step ``h`` from earlier ``variance_scales``."""
    term_expr = "(size, i) -> size * pow(alpha + beta * damped[h - 2 - i], 2)"
    return f"aggregate(transform(slice({variance_scales}, 1, h - 1), {term_expr}), 0D, (sum, x) -> sum + x)"
