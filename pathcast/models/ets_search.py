"""Parameter search for the ``ets`` model, run on executors over batches of windows.

The six non-seasonal models and their likelihood follow Hyndman, Koehler, Snyder and Grose (2002);
model selection by AICc follows Hyndman and Khandakar (2008). Each model is initialised by a grid
search over the smoothing weights, with least-squares initial states, and then refined by damped
Gauss-Newton steps. In all arrays, time is the first axis and windows are the last. Sums over time
use the built-in ``sum``, whose summation order doesn't depend on the batch size.
"""

import itertools

import numpy as np
import pyarrow as pa

ERROR_TYPES = ("A", "M")
TREND_TYPES = ("N", "A", "Ad")
NUMERIC_FIELDS = (
    "alpha",
    "beta",
    "phi",
    "level0",
    "trend0",
    "level",
    "trend",
    "sigma",
    "aicc",
)

# A parameter vector is (alpha, beta_fraction, phi, level0, trend0). ``beta_fraction`` interpolates
# beta between its lower bound and alpha, which reduces the admissible region to box constraints.
MIN_WEIGHT, MAX_WEIGHT = 0.0001, 0.9999
LOWER_BOUNDS = np.array([MIN_WEIGHT, 0.0, 0.8, -np.inf, -np.inf])
UPPER_BOUNDS = np.array([MAX_WEIGHT, 1.0, 0.98, np.inf, np.inf])
FREE_PARAM_INDICES = {"N": [0, 3], "A": [0, 1, 3, 4], "Ad": [0, 1, 2, 3, 4]}

# Starting values of alpha, beta and phi. Beta is capped at alpha.
_ALPHA_GRID = (MIN_WEIGHT, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, MAX_WEIGHT)
GRIDS = {
    "N": (_ALPHA_GRID, (MIN_WEIGHT,), (1.0,)),
    "A": (_ALPHA_GRID, (0.01, 0.3, 1.0), (1.0,)),
    "Ad": ((MIN_WEIGHT, 0.5, MAX_WEIGHT), (0.01, 1.0), (0.8, 0.9, 0.98)),
}

PERFECT_FIT_TOLERANCE = 1e-9
REFINE_STEPS = 8
CONVERGENCE_TOLERANCE = 1e-5
REFINE_AICC_MARGIN = 8.0
WINDOW_BATCH_SIZE = 4096


def fit_windows(windows: pa.Array) -> pa.Array:
    """Return the best model for each window, or null for a null, empty or non-finite window."""
    lengths = windows.value_lengths().fill_null(0).to_numpy()
    offsets = np.cumsum(lengths) - lengths
    flat_values = windows.flatten().to_numpy(zero_copy_only=False)
    results = np.full((2 + len(NUMERIC_FIELDS), len(windows)), np.nan)
    with np.errstate(all="ignore"):
        for length in np.unique(lengths[lengths > 0]):
            grids = {
                trend: _build_grid(length, trend)
                for trend in _get_eligible_trend_types(length)
            }
            same_length = np.flatnonzero(lengths == length)
            for indices in np.array_split(
                same_length, -(-len(same_length) // WINDOW_BATCH_SIZE)
            ):
                results[:, indices] = _select_best_model(
                    flat_values[offsets[indices] + np.arange(length)[:, None]], grids
                )
    failed = ~np.isfinite(results[:-1]).all(axis=0)
    type_codes = np.where(failed, 0, results[:2]).astype(int)
    columns = [
        pa.array(ERROR_TYPES).take(type_codes[0]),
        pa.array(TREND_TYPES).take(type_codes[1]),
    ]
    columns += [pa.array(values, mask=~np.isfinite(values)) for values in results[2:]]
    names = ["error_type", "trend_type", *NUMERIC_FIELDS]
    return pa.StructArray.from_arrays(columns, names, mask=pa.array(failed))


def _get_eligible_trend_types(length: int) -> list[str]:
    """Return the trend types a window is long enough to fit; level-only is always eligible."""
    return [
        trend
        for trend in TREND_TYPES
        if trend == "N" or length > len(FREE_PARAM_INDICES[trend]) + 2
    ]


def _select_best_model(values: np.ndarray, grids: dict) -> np.ndarray:
    """Return the two type codes and ``NUMERIC_FIELDS`` of each window's lowest-AICc model."""
    length, n_windows = values.shape
    # Dividing by a power of two is exact, so the reported parameters reproduce the same errors.
    scale = np.ldexp(0.5, np.frexp(np.abs(values).max(axis=0))[1])
    y = values / scale
    is_nonconstant = (y != y[0]).any(axis=0)
    is_eligible = {"A": is_nonconstant, "M": is_nonconstant & (y > 0).all(axis=0)}
    may_fit_perfectly = _has_geometric_steps(y)

    constant_fit = (0, 0, MIN_WEIGHT, 0, 1, values[0], 0, values[0], 0, 0, np.nan)
    best_fits = np.where(is_nonconstant, np.nan, np.broadcast_arrays(*constant_fit))
    best_aicc = np.full(n_windows, np.inf)
    for trend, (weights, state_map, error_map) in grids.items():
        k = len(FREE_PARAM_INDICES[trend]) + 1
        penalty = (
            2 * k
            + 2 * k * (k + 1) / max(length - k - 1, 1)
            + 2 * length * np.log(scale)
        )
        # Single precision is enough to pick a starting point, and twice as fast.
        grid_errors = (error_map @ y).astype(np.float32)
        for error_type in ERROR_TYPES:
            loss = _compute_loss(y[:, None].astype(np.float32), grid_errors, error_type)
            within_margin = (
                length * np.log(loss.min(axis=0)) + penalty
                < best_aicc + REFINE_AICC_MARGIN
            )
            indices = np.flatnonzero(
                is_eligible[error_type] & (within_margin | may_fit_perfectly)
            )
            if not indices.size:
                continue
            y_subset = y.take(indices, axis=1)
            best_points = loss[:, indices].argmin(axis=0)
            initial_params = np.vstack(
                [
                    weights[:, best_points],
                    sum(state_map[:, :, best_points] * y_subset[:, None]),
                ]
            )
            params = _refine_params(y_subset, initial_params, error_type, trend)
            fields, criterion = _summarize_fit(
                y_subset, scale[indices], params, error_type, trend
            )
            aicc = criterion + penalty[indices]
            improved = aicc < best_aicc[indices]
            best_aicc[indices[improved]] = aicc[improved]
            best_fits[:2, indices[improved]] = [
                [ERROR_TYPES.index(error_type)],
                [TREND_TYPES.index(trend)],
            ]
            best_fits[2:-1, indices[improved]] = fields[:, improved]
            best_fits[-1, indices[improved]] = (
                aicc[improved] if length > k + 1 else np.nan
            )
    return best_fits


def _has_geometric_steps(y: np.ndarray) -> np.ndarray:
    """Check whether first differences have a constant ratio, as in a noiseless damped trend."""
    diffs = np.diff(y, axis=0)
    mismatch = np.abs(diffs[1:-1] ** 2 - diffs[:-2] * diffs[2:])
    return (mismatch <= 10 * PERFECT_FIT_TOLERANCE * np.abs(diffs[1:-1])).all(axis=0)


def _compute_beta(params, trend: str):
    alpha, beta_fraction = params[0], params[1]
    if trend == "N":
        return 0.0
    return np.minimum(MIN_WEIGHT + beta_fraction * (alpha - MIN_WEIGHT), alpha)


def _run_smoothing_filter(y: np.ndarray, params, trend: str):
    """Run the smoothing recursion; return the one-step errors and the final level and trend."""
    alpha, _, phi, level, slope = params
    beta = _compute_beta(params, trend)
    errors = np.empty((len(y), *np.broadcast_shapes(alpha.shape, y[0].shape)))
    for value, error in zip(y, errors, strict=True):
        mean = level if trend == "N" else level + phi * slope
        np.subtract(value, mean, out=error)
        level = mean + alpha * error
        if trend != "N":
            slope = phi * slope + beta * error
    return errors, level, slope


def _build_grid(length: int, trend: str):
    """Return grid weights and the linear maps from a window to its best initial state and errors.

    For fixed weights the errors are linear in the values and the initial state, so filtering
    unit vectors gives a least-squares problem that is solved once for all windows.
    """
    points = {
        (
            alpha,
            (min(beta, alpha) - MIN_WEIGHT) / max(alpha - MIN_WEIGHT, MIN_WEIGHT),
            phi,
        )
        for alpha, beta, phi in itertools.product(*GRIDS[trend])
    }
    weights = np.array(sorted(points)).T
    basis = np.eye(length + 2)
    response = _run_smoothing_filter(
        basis[:length], [*weights[:, :, None], *basis[length:]], trend
    )[0]
    value_response, state_response = np.split(response.swapaxes(0, 1), [length], axis=2)
    state_map = -np.linalg.pinv(state_response) @ value_response
    if trend == "N":
        state_map[:, 1] = 0.0
    error_map = (value_response + state_response @ state_map).swapaxes(0, 1)
    return weights, state_map.T, np.ascontiguousarray(error_map)


def _scale_residuals(y: np.ndarray, errors: np.ndarray, error_type: str) -> np.ndarray:
    """Scale errors so that ``n * log(sum of squares)`` is the criterion for either error type."""
    if error_type == "A":
        return errors
    means = y - errors
    return errors / means * np.exp(sum(np.log(means)) / len(means))


def _compute_loss(y: np.ndarray, errors: np.ndarray, error_type: str) -> np.ndarray:
    """Sum the squared residuals; infinite for a multiplicative model with any negative mean."""
    sse = sum(
        residual * residual for residual in _scale_residuals(y, errors, error_type)
    )
    return np.where(np.isnan(sse), np.inf, sse)


def _refine_params(
    y: np.ndarray, params: np.ndarray, error_type: str, trend: str
) -> np.ndarray:
    """Run Levenberg-Marquardt until each window converges, for at most ``REFINE_STEPS`` steps."""
    damping = np.full(y.shape[1], 1e-3)
    loss = _compute_loss(y, _run_smoothing_filter(y, params, trend)[0], error_type)
    active = np.arange(y.shape[1])
    for _ in range(REFINE_STEPS):
        y_active = y.take(active, axis=1)
        trial = _take_gauss_newton_step(
            y_active, params.take(active, axis=1), damping[active], error_type, trend
        )
        trial_loss = _compute_loss(
            y_active, _run_smoothing_filter(y_active, trial, trend)[0], error_type
        )
        gain = 1 - trial_loss / loss[active]
        improved = gain > 0
        params[:, active[improved]], loss[active[improved]] = (
            trial[:, improved],
            trial_loss[improved],
        )
        damping[active] = np.where(
            improved, damping[active] / 5, np.maximum(damping[active] * 5, 0.2)
        )
        active = active[np.abs(gain) > CONVERGENCE_TOLERANCE]
        if not active.size:
            break
    return params


def _take_gauss_newton_step(
    y: np.ndarray, params: np.ndarray, damping: np.ndarray, error_type: str, trend: str
):
    """Take one damped Gauss-Newton step, holding parameters at an active bound fixed."""
    free, epsilon = FREE_PARAM_INDICES[trend], 1e-7
    lower = LOWER_BOUNDS[free, None]
    upper = UPPER_BOUNDS[free, None]
    perturbations = np.insert(
        epsilon * np.eye(len(params))[:, free, None], 0, 0.0, axis=1
    )
    residuals = _scale_residuals(
        y[:, None],
        _run_smoothing_filter(y, params[:, None] + perturbations, trend)[0],
        error_type,
    )
    jacobian = (residuals[:, 1:] - residuals[:, :1]) / epsilon
    neg_gradient = -sum(jacobian * residuals[:, :1])
    can_move = np.where(neg_gradient > 0, params[free] < upper, params[free] > lower)
    hessian = sum(row[:, None] * row for row in jacobian * can_move)
    diagonal = np.diag_indices(len(free))
    hessian[diagonal] += damping * hessian[diagonal] + 1e-30
    step = np.linalg.solve(hessian.T, (neg_gradient * can_move).T[:, :, None])[
        :, :, 0
    ].T
    trial = params.copy()
    trial[free] = np.clip(params[free] + step, lower, upper)
    return trial


def _summarize_fit(
    y: np.ndarray, scale: np.ndarray, params: np.ndarray, error_type: str, trend: str
):
    """Return unscaled ``NUMERIC_FIELDS`` except AICc, and the criterion (-inf if a perfect fit)."""
    errors, level, slope = _run_smoothing_filter(y, params, trend)
    innovations, sigma_scale = (
        (errors, scale) if error_type == "A" else (errors / (y - errors), 1.0)
    )
    sigma = sigma_scale * np.sqrt(sum(innovations * innovations) / len(y))
    is_perfect_fit = np.abs(errors).max(axis=0) <= PERFECT_FIT_TOLERANCE * np.abs(
        y
    ).max(axis=0)
    criterion = np.where(
        is_perfect_fit, -np.inf, len(y) * np.log(_compute_loss(y, errors, error_type))
    )
    alpha, _, phi, level0, trend0 = params
    states = (scale * state for state in (level0, trend0, level, slope))
    fields = np.broadcast_arrays(
        alpha, _compute_beta(params, trend), phi, *states, sigma
    )
    return np.array(fields), criterion
