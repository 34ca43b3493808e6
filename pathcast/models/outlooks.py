"""Executor-side code for ``horizons``: closed-form models and per-batch model dispatch.

Prediction intervals follow Hyndman and Athanasopoulos, *Forecasting: Principles and Practice*.
For a constant window, the forecast and every bound equal that constant exactly.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pathcast.terms import NORMAL_QUANTILES


class Outlook(NamedTuple):
    """Point forecasts and interval bounds, as arrays broadcastable to shape (windows, steps)."""

    fcast: np.ndarray
    lo80: np.ndarray
    hi80: np.ndarray
    lo95: np.ndarray
    hi95: np.ndarray

    @classmethod
    def normal(cls, fcast: np.ndarray, sd: np.ndarray) -> "Outlook":
        """Build prediction intervals assuming normal errors with standard deviation ``sd``."""
        bounds = (
            fcast + sign * z * sd for z in NORMAL_QUANTILES.values() for sign in (-1, 1)
        )
        return cls(fcast, *bounds)


HorizonModel = Callable[[np.ndarray, np.ndarray], Outlook]


def mean(windows: np.ndarray, h: np.ndarray) -> Outlook:
    """Forecast the window mean at every step."""
    first = windows[:, :1]
    return _build_flat_outlook(
        windows, first + (windows - first).mean(axis=1, keepdims=True)
    )


def median(windows: np.ndarray, h: np.ndarray) -> Outlook:
    """Forecast the window median at every step."""
    return _build_flat_outlook(windows, np.median(windows, axis=1, keepdims=True))


def smooth(windows: np.ndarray, h: np.ndarray) -> Outlook:
    """Forecast by simple exponential smoothing with alpha = 0.5, starting from the first value."""
    level, sse = windows[:, :1], 0.0
    for t in range(1, windows.shape[1]):
        error = windows[:, [t]] - level
        level, sse = level + error / 2, sse + error**2
    variance = sse / max(windows.shape[1] - 1, 1)
    return Outlook.normal(level, np.sqrt(variance * (1 + (h - 1) / 4)))


def drift(windows: np.ndarray, h: np.ndarray) -> Outlook:
    """Forecast a random walk with drift: the last value plus ``h`` times the mean change."""
    n_steps = max(windows.shape[1] - 1, 1)
    last = windows[:, -1:]
    slope = (last - windows[:, :1]) / n_steps
    variance = ((np.diff(windows) - slope) ** 2).sum(axis=1, keepdims=True) / max(
        n_steps - 1, 1
    )
    return Outlook.normal(last + h * slope, np.sqrt(variance * h * (1 + h / n_steps)))


def table(model: HorizonModel, windows: np.ndarray, h: np.ndarray) -> np.ndarray:
    """Run ``model`` and return an array indexed by ``Outlook`` field, window and step."""
    shape = len(windows), len(h)
    return np.array(
        [np.broadcast_to(field, shape) for field in Outlook(*model(windows, h))], float
    )


def forecast_batch(
    models: Mapping[str, HorizonModel],
    h: np.ndarray,
    batch: pa.RecordBatch,
    passthrough_columns: Sequence[str],
) -> pa.Table:
    """Return one forecast row per ``window`` and step, batching calls by model and window length."""
    forecasts = np.full((len(Outlook._fields), len(batch), len(h)), np.nan)
    errors = np.full(len(batch), None, object)

    def try_forecast(model: HorizonModel, indices: np.ndarray) -> None:
        try:
            values = (
                batch["window"].take(indices).flatten().to_numpy(False, writable=True)
            )
            forecasts[:, indices] = table(model, values.reshape(len(indices), -1), h)
            errors[indices[~np.isfinite(forecasts[:, indices]).all(axis=(0, 2))]] = (
                "a number is not finite"
            )
        except Exception as error:
            if len(indices) == 1:
                errors[indices] = f"{type(error).__name__}: {error}"
            else:
                for half in np.array_split(indices, 2):
                    try_forecast(model, half)

    group_keys = {
        "name": batch["model_name"],
        "length": batch["window"].value_lengths(),
    }
    groups = pa.table({**group_keys, "row": np.arange(len(batch))}).group_by(
        list(group_keys)
    )
    for name, _, indices in zip(*groups.aggregate([("row", "list")]).columns):
        if name.as_py() in models:
            try_forecast(models[name.as_py()], indices.values.to_numpy())
        else:
            errors[indices.values.to_numpy()] = "there is no such model"

    source_indices = np.repeat(np.arange(len(batch)), len(h))
    failed = np.not_equal(errors, None)[source_indices]
    columns = {name: batch[name].take(source_indices) for name in passthrough_columns}
    columns["h"] = np.tile(h.astype(np.int32), len(batch))
    for name, field in zip(Outlook._fields, forecasts, strict=True):
        columns[name] = pa.array(field.ravel(), mask=failed)
    return pa.table(
        {**columns, "model_error": pa.array(errors, pa.string()).take(source_indices)}
    )


def _build_flat_outlook(windows: np.ndarray, centre: np.ndarray) -> Outlook:
    length = windows.shape[1]
    variance = ((windows - centre) ** 2).sum(axis=1, keepdims=True) / max(length - 1, 1)
    return Outlook.normal(centre, np.sqrt(variance * (1 + 1 / length)))
