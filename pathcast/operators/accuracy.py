"""Accuracy metrics for stored forecasts.

``pairs`` is the output of ``operators.matching.join_forecasts_to_actuals``. Rows with a null
``fcast`` are always excluded.
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.ordered import OrderedSeries
from pathcast.session import materialize
from pathcast.terms import PATH, SET_PATH, TIME_ORDER

ERROR_POOL_KEY = ("set_id", "seq")
BAND_QUANTILES = {
    "lo95": Fraction("0.025"),
    "lo80": Fraction("0.1"),
    "hi80": Fraction("0.9"),
    "hi95": Fraction("0.975"),
}


def accuracy_by_cycle(pairs: DataFrame) -> DataFrame:
    """Compute error metrics per set and ``seq``, plus a per-set rollup labeled ``all``."""
    return (
        pairs.filter("fcast IS NOT NULL")
        .groupingSets([["set_id", "seq"], ["set_id"]], "set_id", "seq")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr("avg(miss) AS bias"),
            F.expr("avg(abs(miss)) AS mae"),
            F.expr("sqrt(avg(miss * miss)) AS rmse"),
            F.expr(
                "avg(coalesce(try_divide(2 * abs(miss), fcast + actual), 0)) AS smape"
            ),
        )
        .withColumn("seq", F.expr("coalesce(string(seq), 'all')"))
        .withColumnRenamed("seq", "cycle_label")
    )


def daily_error_totals(pairs: DataFrame) -> DataFrame:
    """Compute error totals per set and date, as partial aggregates for ``merge_error_totals``."""
    return merge_error_totals(
        pairs.filter("fcast IS NOT NULL").selectExpr(
            "set_id",
            "test_date",
            "1L AS n_pairs",
            "abs(miss) AS total_abs_error",
            "abs(miss) AS max_abs_error",
            "IF(miss > 0, 1L, 0L) AS n_over",
        )
    )


def merge_error_totals(totals: DataFrame) -> DataFrame:
    """Merge partial error totals into one row per set and date."""
    return totals.groupBy("set_id", "test_date").agg(
        F.sum("n_pairs").alias("n_pairs"),
        F.sum("total_abs_error").alias("total_abs_error"),
        F.max("max_abs_error").alias("max_abs_error"),
        F.sum("n_over").alias("n_over"),
    )


def most_accurate_sets(pairs: DataFrame, models: DataFrame) -> DataFrame:
    """Return the registered set with the lowest MAE for each path, and the runner-up's MAE."""
    return (
        pairs.filter("fcast IS NOT NULL")
        .groupBy(*SET_PATH)
        .agg(F.expr("avg(abs(miss)) AS mae"), F.count("*").alias("n_pairs"))
        .join(models, "set_id")
        .groupBy(*PATH)
        .agg(F.expr("sort_array(collect_list(struct(mae, set_id, n_pairs))) AS sets"))
        .selectExpr(
            *PATH,
            "sets[0].set_id AS set_id",
            "sets[0].mae AS mae",
            "sets[0].n_pairs AS n_pairs",
            "bigint(size(sets)) AS n_sets",
            "get(sets, 1).mae AS runner_up_mae",
        )
    )


def find_shortfall_streaks(
    pairs: DataFrame, min_ratio: float = 0.5, min_length: int = 2
) -> DataFrame:
    """Find consecutive measurements below ``min_ratio`` times their latest forecast.

    Streaks are found per set and path using gaps and islands: the rows of a streak share the
    same running count of non-shortfall rows.
    """
    latest_pairs = (
        pairs.filter("fcast IS NOT NULL")
        .groupBy(*SET_PATH, *TIME_ORDER)
        .agg(
            F.max_by("fcast", "forecast_id").alias("fcast"),
            F.max("actual").alias("actual"),
        )
        .withColumn("falls_short", F.expr(f"actual < fcast * {min_ratio}D"))
    )
    series = OrderedSeries(materialize(latest_pairs), SET_PATH, TIME_ORDER)
    return (
        series.running_count(series.rows, "streak", "NOT falls_short")
        .filter("falls_short")
        .groupBy(*SET_PATH, "streak")
        .agg(
            F.min(F.struct(*TIME_ORDER))["measurement_id"].alias("first_id"),
            F.min("unix_time").alias("start_time"),
            F.max("unix_time").alias("end_time"),
            F.count("*").alias("n_pairs"),
            F.expr("sum(actual) / sum(fcast) AS delivered_share"),
        )
        .filter(f"n_pairs >= {min_length}")
        .drop("streak")
    )


def ratio_quantiles(pairs: DataFrame) -> DataFrame:
    """Compute exact ``BAND_QUANTILES`` of actual / settled forecast, per set and ``seq``.

    All pairs fall into a few large groups, so each group is ranked in slices to avoid skew.
    """
    ratios = pairs.filter("NOT is_new AND fcast > 0").selectExpr(
        *ERROR_POOL_KEY, "actual / fcast AS ratio", "map_id"
    )
    series = OrderedSeries(materialize(ratios), ERROR_POOL_KEY, ("ratio", "map_id"))
    quantile_exprs = (
        f"max(IF(pos = (n_rows * {q.numerator} + {q.denominator - 1}) DIV {q.denominator},"
        f" ratio, NULL)) AS {name}"
        for name, q in BAND_QUANTILES.items()
    )
    ranked = series.numbered(series.rows)
    return ranked.groupBy(*ERROR_POOL_KEY).agg(
        F.count("*").alias("n_ratios"), *map(F.expr, quantile_exprs)
    )


def with_error_bands(forecasts: DataFrame, quantiles: DataFrame) -> DataFrame:
    """Add prediction intervals: ``fcast`` times the ``ratio_quantiles`` of its set and ``seq``."""
    return (
        forecasts.join(quantiles, list(ERROR_POOL_KEY), "left")
        .fillna(0, ["n_ratios"])
        .withColumns({name: F.expr(f"fcast * {name}") for name in BAND_QUANTILES})
    )
