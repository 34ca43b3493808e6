"""Registry of built-in and user-defined forecast models.

A model is a function from an ``array<double>`` column to the forecast of the next value::

    register_model("last", lambda window: F.element_at(window, -1))
    register_model("upper", batch_model(lambda windows: numpy.percentile(windows, 75, axis=1)))

A forecast set whose ``model_name`` matches a registered model uses that model in every job.
"""

import logging
from collections.abc import Callable, Collection, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.errors import EXPRESSION_ERRORS, summarize_error
from pathcast.functions.text import finite_or_null
from pathcast.models import ets, simple
from pathcast.session import materialize

log = logging.getLogger(__name__)

Model = Callable[[Column], Column]

BUILT_IN_MODELS: dict[str, Model] = {
    "ets": ets.ets,
    "smooth": simple.smooth,
    "mean": simple.mean,
    "median": simple.median,
    "drift": simple.drift,
}
USER_MODELS: dict[str, Model] = {}

# Models that report per-row errors return this struct instead of a plain number.
_RESULT_TYPE = "struct<fcast:double,error:string>"


def register_model(name: str, model: Model) -> None:
    """Register ``model`` under ``name``."""
    if name in BUILT_IN_MODELS:
        raise ValueError(f"{name!r} is a built-in model")
    USER_MODELS[name] = model


def get_model(name: str) -> Model:
    """Return the built-in or registered model with the given name."""
    model = BUILT_IN_MODELS.get(name) or USER_MODELS.get(name)
    if model is None:
        raise ValueError(f"there is no model named {name!r}")
    return model


def python_model(forecast_fn: Callable[[np.ndarray], float]) -> Model:
    """Wrap a function of a single NumPy window as a model. ``batch_model`` is much faster."""
    return batch_model(lambda windows: [forecast_fn(window) for window in windows])


def batch_model(forecast_fn: Callable[[np.ndarray], Sequence[float]]) -> Model:
    """Wrap a function of a matrix of equal-length windows (one per row) as a model.

    If the function raises, it is retried on each window individually. Windows that still fail get
    a null forecast and the error message in ``model_error``.
    """

    def try_forecast(matrix: np.ndarray) -> list[tuple[float | None, str | None]]:
        try:
            return [
                (float(value), None)
                for value, _ in zip(forecast_fn(matrix), matrix, strict=True)
            ]
        except Exception as error:
            if len(matrix) == 1:
                return [(None, f"{type(error).__name__}: {error}")]
            return [try_forecast(window[None])[0] for window in matrix]

    def forecast_batch(windows: pd.Series) -> pd.DataFrame:
        results = (
            pd.DataFrame(
                try_forecast(np.stack(group)), group.index, ["fcast", "error"], object
            )
            for _, group in windows.groupby(windows.map(len))
        )
        return pd.concat(results).sort_index().astype({"fcast": "float64"})

    return lambda window: F.pandas_udf(forecast_batch, _RESULT_TYPE)(window)


def with_forecast(windows: DataFrame, name: str) -> DataFrame:
    """Add ``fcast`` by applying one model to ``window``; raise if the model is unknown."""
    get_model(name)
    named_windows = windows.withColumn("model_name", F.lit(name))
    return with_named_forecasts(named_windows, [name]).drop("model_name", "model_error")


def with_named_forecasts(windows: DataFrame, model_names: Collection[str]) -> DataFrame:
    """Add ``fcast`` by applying the model in each row's ``model_name`` to its ``window``.

    ``model_names`` lists the values in that column. Forecasts are floored at 0. Unknown or failing
    models are reported and yield nulls, with the cause in ``model_error``; others are unaffected.
    """
    user_model_names = sorted(USER_MODELS.keys() & set(model_names))
    for name in sorted(set(model_names) - BUILT_IN_MODELS.keys() - USER_MODELS.keys()):
        log.warning("there is no model named %r; its forecasts are null", name)
    if user_model_names:
        windows = materialize(windows)

    model_name = F.col("model_name")
    window = F.col("window")
    fcast = F.lit(None).cast("double")
    for name in sorted(BUILT_IN_MODELS.keys() & set(model_names)):
        # Spark evaluates Python UDFs even for rows in other branches, so null out their input.
        model_input = F.when(model_name == name, window) if name == "ets" else window
        fcast = F.when(
            model_name == name, BUILT_IN_MODELS[name](model_input)
        ).otherwise(fcast)
    model_error = F.when(~model_name.isin(*BUILT_IN_MODELS), "there is no such model")
    forecasts = windows.where(~model_name.isin(user_model_names))
    forecasts = forecasts.withColumns({"fcast": fcast, "model_error": model_error})
    for name in user_model_names:
        forecasts = forecasts.union(
            _run_isolated(windows.where(model_name == name), name)
        )
    floored = F.expr("IF(fcast < 0, 0D, fcast)")
    return forecasts.withColumn("fcast", finite_or_null(F.col("fcast"))).withColumn(
        "fcast", floored
    )


def _run_isolated(windows: DataFrame, name: str) -> DataFrame:
    """Run a user-defined model in a separate Spark job so a failure doesn't affect other models."""
    try:
        fcast, model_error = USER_MODELS[name](F.col("window")), F.lit(None).cast(
            "string"
        )
        if windows.select(fcast).dtypes[0][1] == _RESULT_TYPE:
            fcast, model_error = fcast["fcast"], fcast["error"]
        forecasts = windows.withColumns(
            {"fcast": fcast.cast("double"), "model_error": model_error}
        )
    except Exception as error:
        return _with_model_error(windows, name, error)
    try:
        return materialize(forecasts)
    except EXPRESSION_ERRORS as error:
        return _with_model_error(windows, name, error)


def _with_model_error(windows: DataFrame, name: str, error: Exception) -> DataFrame:
    log.warning(
        "model %r failed; its forecasts are null: %s", name, summarize_error(error)
    )
    null_fcast = F.lit(None).cast("double")
    return windows.withColumns(
        {"fcast": null_fcast, "model_error": F.lit(summarize_error(error))}
    )
