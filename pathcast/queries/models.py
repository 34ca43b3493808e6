"""Model fitting queries: automatic exponential smoothing (ETS), smoothing weights and autoregression."""

from pyspark.sql import DataFrame, SparkSession

from pathcast.models import ets
from pathcast.models.smoothing_weight import fit_smoothing_weights
from pathcast.operators import backtests
from pathcast.plans import training
from pathcast.queries.snapshot import open_snapshot, select_columns, snapshot_readings

_PARAMETERS = " ".join(ets.PARAMETERS)


def ets_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the best non-seasonal ETS model to each path's last ten values."""
    fits = training.fit_paths(open_snapshot(spark, data_dir))
    return select_columns(fits, f"archive_id src_id dst_id {_PARAMETERS} aicc fcast")


def ets_horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each path ten steps ahead with 80% and 95% prediction intervals."""
    forecasts = ets.with_horizons(
        training.fit_paths(open_snapshot(spark, data_dir)), horizon=10
    )
    return select_columns(
        forecasts,
        f"archive_id src_id dst_id h {_PARAMETERS} fcast sd lo80 hi80 lo95 hi95",
    )


def ets_next_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four pending forecasts per path and hour of day, each from a separately fitted model."""
    return training.predict_by_hour(open_snapshot(spark, data_dir)).drop(
        "is_new", "base"
    )


def ets_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each path's full forecast history, selecting a model for each window."""
    return training.backfill_paths(open_snapshot(spark, data_dir))


def ets_holdout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest automatic ETS on holdout rows and compare it with a naive last-value baseline."""
    return training.score_holdout(open_snapshot(spark, data_dir)).drop(
        *ets.INTERVAL_BOUND_EXPRS
    )


def ets_interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the holdout coverage of the 80% and 95% prediction intervals for each horizon."""
    return backtests.interval_coverage(
        backtests.ets_holdout(snapshot_readings(spark, data_dir))
    )


def smoothing_weight_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the best smoothing weight for each path over its entire history."""
    fits = fit_smoothing_weights(snapshot_readings(spark, data_dir))
    return select_columns(fits, "archive_id src_id dst_id n_rows alpha rmse fcast")


def pooled_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a ten-lag autoregressive model per archive, pooled across paths, and return its coefficients."""
    return training.train_autoregression(open_snapshot(spark, data_dir))


def node_rate_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each node's effect on transfer rates, fitted jointly across all paths."""
    return training.train_node_factors(open_snapshot(spark, data_dir))
