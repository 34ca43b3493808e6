"""Jobs that fit models to archived measurements and store their parameters and forecasts."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import UTC_HOUR
from pathcast.functions.text import sanitize_rate
from pathcast.models import autoregression, ets, horizons, node_factors
from pathcast.models.named import Model
from pathcast.operators import accuracy, backtests, frames
from pathcast.operators.archive import to_model_input
from pathcast.operators.sets import ForecastSet, set_attribute
from pathcast.plans.forecast_store import read_live_forecasts
from pathcast.plans.reports import read_forecasts_with_actuals
from pathcast.plans.series import load_series
from pathcast.session import observe_aggregates
from pathcast.sources.tables import MEASUREMENTS, Table
from pathcast.sources.warehouse import Warehouse
from pathcast.terms import HISTORY_LENGTH, FORECAST_HORIZON, PATH, SERIES, SHARED_SERIES

log = logging.getLogger(__name__)

_PATH_DDL = "archive_id bigint, src_id bigint, dst_id bigint"
_PARAMETERS_DDL = (
    "error_type string, trend_type string, alpha double, beta double, phi double,"
    " level0 double, trend0 double"
)

ETS_MODELS = Table("ets_models", f"{_PATH_DDL}, {ets.FIT_DDL}, fcast double")
SET_HORIZONS = Table(
    "set_horizons",
    "set_id bigint, src_id bigint, dst_id bigint, block int, seq int, model_name string,"
    f" last_time bigint, {horizons.OUTLOOK_DDL}",
    partition_by=("set_id",),
)
NODE_FACTORS = Table(
    "node_factors",
    "archive_id bigint, node_id bigint, n_out bigint, n_in bigint, send_factor double,"
    " receive_factor double, base_rate double",
)
ETS_PENDING = Table(
    "ets_pending",
    f"{_PATH_DDL}, block int, seq int, last_time bigint, {_PARAMETERS_DDL}, fcast double,"
    " is_new boolean, base int",
)
ETS_BACKFILL = Table(
    "ets_backfill",
    f"{_PATH_DDL}, origin_id bigint, seq int, measurement_id bigint, actual double, {_PARAMETERS_DDL},"
    " fcast double",
    partition_by=("archive_id",),
)
ETS_BACKFILL_MAP = Table(
    "ets_backfill_map",
    "archive_id bigint, origin_id bigint, seq int, measurement_id bigint",
    partition_by=("archive_id",),
)
ETS_HOLDOUT = Table(
    "ets_holdout",
    f"{_PATH_DDL}, h int, measurement_id bigint, actual double, naive double, {_PARAMETERS_DDL},"
    " fcast double, beats_naive boolean, lo80 double, hi80 double, lo95 double, hi95 double",
)
ETS_HOLDOUT_ERRORS = Table(
    "ets_holdout_errors",
    "archive_id bigint, h int, n_paths bigint, mae_ets double, mae_naive double",
)
AUTOREGRESSION_WEIGHTS = Table("autoregression_weights", autoregression.WEIGHTS_DDL)
RATIO_QUANTILES = Table(
    "ratio_quantiles",
    "set_id bigint, seq int, n_ratios bigint, lo95 double, lo80 double, hi80 double, hi95 double",
)


def fit_paths(warehouse: Warehouse, base: int = HISTORY_LENGTH) -> DataFrame:
    """Store and return the best-fitting ETS model for each path's last ``base`` values."""
    latest_frames = frames.latest_frames(_read_model_input(warehouse), PATH, base)
    fits = ets.with_fits(latest_frames.withColumnRenamed("history", "window"))
    return _store_fits(warehouse, ETS_MODELS, fits)


def predict_by_hour(
    warehouse: Warehouse, base: int = HISTORY_LENGTH, cycles: int = FORECAST_HORIZON
) -> DataFrame:
    """Store and return pending forecasts per path and hour of day, fitting an ETS model to each."""
    measurements = _read_model_input(warehouse).withColumn("block", F.expr(UTC_HOUR))
    windows = frames.cycle_windows(
        frames.latest_frames(measurements, (*PATH, "block"), base), base, cycles
    )
    pending = _clamp_forecasts(ets.with_fits(windows)).selectExpr(
        "*", "origin_time AS last_time", "true AS is_new", f"{base} AS base"
    )
    return _store_fits(warehouse, ETS_PENDING, pending)


def backfill_paths(
    warehouse: Warehouse, base: int = HISTORY_LENGTH, cycles: int = FORECAST_HORIZON
) -> DataFrame:
    """Overwrite and return each path's full forecast history, fitting an ETS model per window."""
    origins = frames.backfill_frames(_read_model_input(warehouse), PATH, base, cycles)
    fits = _clamp_forecasts(ets.with_fits(frames.cycle_windows(origins, base, cycles)))
    with warehouse.transaction():
        written = _store_fits(warehouse, ETS_BACKFILL, fits)
        warehouse.replace(
            ETS_BACKFILL_MAP, written.filter("measurement_id IS NOT NULL")
        )
    return written


def score_holdout(
    warehouse: Warehouse, base: int = HISTORY_LENGTH, horizon: int = 10
) -> DataFrame:
    """Forecast each path's held-out rows; store the mean errors and return the forecasts."""
    holdout = backtests.ets_holdout(_read_model_input(warehouse), base, horizon)
    with warehouse.transaction():
        written = _store_fits(warehouse, ETS_HOLDOUT, holdout)
        warehouse.replace(ETS_HOLDOUT_ERRORS, backtests.holdout_errors(written))
    return written


def train_autoregression(warehouse: Warehouse, lags: int = HISTORY_LENGTH) -> DataFrame:
    """Store and return each archive's autoregression weights."""
    weights = autoregression.fit_autoregression(_read_model_input(warehouse), lags)
    return warehouse.replace(AUTOREGRESSION_WEIGHTS, weights)


def load_autoregression(warehouse: Warehouse, archive_id: int) -> Model:
    """Load the archive's trained autoregression model for use with ``register_model``."""
    weights_df = warehouse.read(AUTOREGRESSION_WEIGHTS).filter(
        F.col("archive_id") == archive_id
    )
    weights = [row.weight for row in weights_df.orderBy("lag_no").collect()]
    if not weights:
        raise LookupError(f"no autoregression is stored for archive {archive_id}")
    return autoregression.make_autoregression_model(weights)


def train_node_factors(warehouse: Warehouse) -> DataFrame:
    """Fit, store and return each node's send and receive throughput factors."""
    factors = node_factors.fit_node_factors(warehouse.read(MEASUREMENTS))
    return warehouse.replace(NODE_FACTORS, factors)


def estimate_pairs(warehouse: Warehouse, pairs: DataFrame) -> DataFrame:
    """Add an ``estimate`` from the stored factors to any ``archive_id, src_id, dst_id``."""
    return node_factors.estimate_rates(pairs, warehouse.read(NODE_FACTORS))


def forecast_horizons(
    warehouse: Warehouse,
    sets: Sequence[ForecastSet] | None = None,
    steps: int = horizons.DEFAULT_HORIZONS,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    zone: str = "UTC",
) -> DataFrame:
    """Store and return multi-step forecasts and prediction intervals from each set's model.

    Each cycle is forecast ``steps`` ahead from the latest history of every series with at least
    ``base`` rows. Failing models and sets with a failing clause are logged and do not stop the rest.
    """
    data = load_series(warehouse, sets, zone)
    latest_frames = data.for_each_set(
        frames.latest_frames(data.rows(), SHARED_SERIES, base)
    )
    windows = frames.cycle_windows(latest_frames, base, cycles).select(
        *SERIES,
        "seq",
        set_attribute(data.sets, "model_name").cast("string").alias("model_name"),
        F.col("origin_time").alias("last_time"),
        "window",
    )
    forecasts = horizons.with_horizons(
        windows, {s.model_name for s in data.sets}, steps
    )
    failed_models_expr = "collect_set(IF(model_error IS NULL, NULL, model_name))"
    forecasts, failure_metrics = observe_aggregates(
        forecasts, models=failed_models_expr, cause="min(model_error)"
    )
    written = warehouse.replace(SET_HORIZONS, forecasts, data.set_ids)
    if failure_metrics.get["models"]:
        log.warning(
            "the models %s give null horizons; one cause: %s",
            *failure_metrics.get.values(),
        )
    return written


def add_bands_to_pending_forecasts(warehouse: Warehouse) -> DataFrame:
    """Store each set's error quantiles, and return the pending forecasts with their bounds."""
    pairs = read_forecasts_with_actuals(warehouse)
    quantiles = warehouse.replace(RATIO_QUANTILES, accuracy.ratio_quantiles(pairs))
    return accuracy.with_error_bands(
        read_live_forecasts(warehouse).filter("is_new"), quantiles
    )


def _read_model_input(warehouse: Warehouse) -> DataFrame:
    return to_model_input(warehouse.read(MEASUREMENTS))


def _clamp_forecasts(fits: DataFrame) -> DataFrame:
    return fits.withColumn("fcast", sanitize_rate(F.col("fcast")))


def _store_fits(warehouse: Warehouse, table: Table, fits: DataFrame) -> DataFrame:
    written = warehouse.replace(table, fits)
    if failed_count := written.filter("error_type IS NULL").count():
        log.warning(
            "%d rows of %s are null because their fit failed", failed_count, table.name
        )
    return written
