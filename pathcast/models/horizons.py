"""Multi-step forecast models with prediction intervals.

A horizon model is a NumPy function that takes a matrix of equal-length windows (one per row) and
the steps ``h = [1, 2, ...]``. It runs in a Spark UDTF, on Arrow batches of windows::

    def naive(windows, h):
        sd = windows.std(axis=1, keepdims=True)
        return Outlook.normal(windows[:, -1:], sd * numpy.sqrt(h))

    register_horizon_model("naive", naive)

Forecast sets with that ``model_name`` then get multi-step forecasts, and regular runs store the
first step.
"""

import logging
from collections.abc import Collection

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.udtf import UserDefinedTableFunction

from pathcast.models import ets, outlooks
from pathcast.models.named import batch_model, register_model
from pathcast.models.outlooks import HorizonModel, Outlook

# Pickle the built-in models by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(outlooks)

log = logging.getLogger(__name__)

DEFAULT_HORIZONS = 10
OUTLOOK_DDL = f"h int, {' double, '.join(Outlook._fields)} double, model_error string"

BUILT_IN_MODELS: dict[str, HorizonModel] = {
    "smooth": outlooks.smooth,
    "mean": outlooks.mean,
    "median": outlooks.median,
    "drift": outlooks.drift,
}
USER_MODELS: dict[str, HorizonModel] = {}


def register_horizon_model(name: str, model: HorizonModel) -> None:
    """Register ``model`` under ``name`` for both multi-step and one-step forecasts."""
    first_step = np.ones(1, np.int64)
    register_model(
        name,
        batch_model(
            lambda windows: outlooks.table(model, windows, first_step)[0, :, 0]
        ),
    )
    USER_MODELS[name] = model


def make_horizon_udtf(
    passthrough_schema: StructType, horizons: int = DEFAULT_HORIZONS
) -> UserDefinedTableFunction:
    """Build a UDTF that expands rows with ``model_name`` and ``window`` to one row per step ``h``.

    Columns in ``passthrough_schema`` are copied to each output row. Once registered with
    ``spark.udtf.register``, it can be called from SQL as ``SELECT * FROM name(TABLE(windows))``.
    """
    models = BUILT_IN_MODELS | USER_MODELS
    passthrough_columns = passthrough_schema.names
    steps = np.arange(1, horizons + 1)

    @F.arrow_udtf(
        returnType=StructType(
            [*passthrough_schema.toNullable(), *StructType.fromDDL(OUTLOOK_DDL)]
        )
    )
    class Horizons:
        def eval(self, windows):
            yield outlooks.forecast_batch(models, steps, windows, passthrough_columns)

    return Horizons


def with_horizons(
    windows: DataFrame, model_names: Collection[str], horizons: int = DEFAULT_HORIZONS
) -> DataFrame:
    """Replace each ``window`` with one row per step ``h``, with ``fcast`` and four interval bounds.

    Each row uses the model in its ``model_name``; ``model_names`` lists the values in that column.
    Forecasts are not floored at 0. If a model is unknown, raises or returns non-finite values, the
    window's forecasts are null and ``model_error`` holds the cause; other windows are unaffected.
    """
    if horizons < 1:
        raise ValueError("there must be at least one horizon")
    for name in sorted(set(model_names) - {"ets", *BUILT_IN_MODELS, *USER_MODELS}):
        log.warning(
            "there is no model named %r that gives horizons; they are null", name
        )
    horizon_udtf = make_horizon_udtf(windows.drop("window").schema, horizons)
    if "ets" not in model_names:
        return horizon_udtf(windows.asTable())
    udtf_forecasts = horizon_udtf(windows.filter("model_name <> 'ets'").asTable())
    ets_forecasts = ets.with_horizons(
        ets.with_fits(windows.filter("model_name = 'ets'")), horizons
    )
    model_error = F.when(F.isnull("fcast"), "the fit failed")
    return udtf_forecasts.union(
        ets_forecasts.withColumn("model_error", model_error).select(
            udtf_forecasts.columns
        )
    )
