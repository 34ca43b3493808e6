"""Backtest models and settings on historical measurements, without needing stored forecasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import UTC_HOUR
from pathcast.models import ets
from pathcast.models.named import get_model
from pathcast.operators.frames import collect_latest_points, preceding_values
from pathcast.operators.ordered import OrderedSeries
from pathcast.terms import HISTORY_LENGTH, PATH, TIME_ORDER


def compare_history_lengths(
    df: DataFrame,
    history_lengths: Sequence[int] = (5, 10, 20, 40),
    models: Sequence[str] = ("mean", "median", "drift"),
) -> DataFrame:
    """Compute one-step error metrics per archive, model and history length (``base``).

    Only rows with enough history for the longest length are targets, so all settings are
    evaluated on the same rows and share a single window pass over the data.
    """
    max_length = max(history_lengths)
    param_grid = [(model, length) for model in models for length in history_lengths]
    series = OrderedSeries(df, PATH, TIME_ORDER, before=max_length)
    targets = (
        series.rows.withColumn("earlier", preceding_values(series.window, max_length))
        .filter(f"own AND size(earlier) = {max_length}")
        .selectExpr(
            "*",
            *(
                f"slice(earlier, -{length}, {length}) AS last_{length}"
                for length in history_lengths
            ),
        )
    )
    errors, scores = [], []
    for i, (model, length) in enumerate(param_grid):
        fcast = F.greatest(get_model(model)(F.col(f"last_{length}")), F.lit(0.0))
        errors.append(F.abs(fcast - F.col("measure")).alias(f"error_{i}"))
        scores.append(
            F.struct(
                F.lit(model).alias("model_name"),
                F.expr(f"{length} AS base"),
                F.expr("count(*) AS n_targets"),
                F.expr(f"avg(error_{i}) AS mae"),
                F.expr(f"sqrt(avg(error_{i} * error_{i})) AS rmse"),
            )
        )
    return (
        targets.select("archive_id", *errors)
        .groupBy("archive_id")
        .agg(F.array(*scores).alias("scores"))
        .selectExpr("archive_id", "inline(scores)")
    )


def compare_groupings(
    df: DataFrame,
    model: str = "smooth",
    history_length: int = HISTORY_LENGTH,
    margin: float = 1.0,
) -> DataFrame:
    """Compare each path's one-step MAE using chronological versus hour-of-day history.

    Both are scored on the rows that have a full history within their hour. ``better`` is
    ``byHour`` only if its MAE is lower by more than ``margin``.
    """

    def compute_errors(
        source_df: DataFrame, key: Sequence[str], error_col: str
    ) -> DataFrame:
        series = OrderedSeries(source_df, key, TIME_ORDER, before=history_length)
        error = F.abs(get_model(model)(F.col("earlier")) - F.col("measure"))
        return (
            series.rows.withColumn(
                "earlier", preceding_values(series.window, history_length)
            )
            .filter(f"own AND size(earlier) = {history_length}")
            .select("measurement_id", *PATH, error.alias(error_col))
        )

    by_time = compute_errors(df, PATH, "by_time").drop(*PATH)
    by_hour = compute_errors(
        df.withColumn("block", F.expr(UTC_HOUR)), (*PATH, "block"), "by_hour"
    )
    return (
        by_hour.join(by_time, "measurement_id")
        .groupBy(*PATH)
        .agg(
            F.count("*").alias("n_targets"),
            F.avg("by_time").alias("mae_by_time"),
            F.avg("by_hour").alias("mae_by_hour"),
        )
        .selectExpr(
            "*",
            f"IF(mae_by_time - mae_by_hour > {margin}D, 'byHour', 'byTime') AS better",
        )
    )


def ets_holdout(
    df: DataFrame, history_length: int = HISTORY_LENGTH, horizon: int = 10
) -> DataFrame:
    """Hold out each path's last ``horizon`` rows and forecast them with ETS.

    The model is fitted on the preceding ``history_length`` rows. The baseline is ``naive``, the
    last training value.
    """
    windows = (
        collect_latest_points(df, PATH, history_length + horizon)
        .filter(f"size(points) = {history_length + horizon}")
        .selectExpr(
            *PATH,
            f"slice(points.measure, 1, {history_length}) AS window",
            f"points[{history_length - 1}].measure AS naive",
            f"slice(points, {history_length + 1}, {horizon}) AS held_out",
        )
    )
    return (
        ets.with_horizons(ets.with_fits(windows), horizon)
        .selectExpr(
            *PATH,
            "h",
            "held_out[h - 1].measurement_id AS measurement_id",
            "held_out[h - 1].measure AS actual",
            "naive",
            *ets.PARAMETERS,
            *ets.INTERVAL_BOUND_EXPRS,
            "IF(fcast < 0, 0D, fcast) AS fcast",
        )
        .selectExpr("*", "abs(fcast - actual) < abs(naive - actual) AS beats_naive")
    )


def holdout_errors(holdout: DataFrame) -> DataFrame:
    """Compute the MAE of the ETS and naive forecasts in ``ets_holdout``, per archive and horizon."""
    return (
        holdout.filter("fcast IS NOT NULL")
        .groupBy("archive_id", "h")
        .agg(
            F.count("*").alias("n_paths"),
            F.expr("avg(abs(fcast - actual)) AS mae_ets"),
            F.expr("avg(abs(naive - actual)) AS mae_naive"),
        )
    )


def interval_coverage(holdout: DataFrame) -> DataFrame:
    """Compute the coverage of each prediction interval in ``ets_holdout``, per archive and horizon."""
    coverage_exprs = (
        F.expr(f"avg(double(actual BETWEEN lo{level} AND hi{level})) AS within{level}")
        for level in ets.NORMAL_QUANTILES
    )
    fitted = holdout.filter("fcast IS NOT NULL")
    return fitted.groupBy("archive_id", "h").agg(
        F.count("*").alias("n_paths"), *coverage_exprs
    )
