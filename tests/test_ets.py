"""Tests for automatic exponential smoothing (ETS) against a plain Python reference implementation."""

import math
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pathcast.models import ets
from pathcast.models.ets_search import fit_windows
from pathcast.plans import training
from pathcast.queries import models as queries
from pathcast.sources.tables import MEASUREMENTS
from tests.support import (
    parametrize_queries,
    frame,
    load_ordered_series,
    to_records,
    append_rows,
    values,
)

PARAMETER_COUNTS = {"N": 3, "A": 5, "Ad": 6}


def fit(*windows):
    return fit_windows(pa.array(windows, pa.list_(pa.float64()))).to_pylist()


def reference_ets_filter(window, alpha, beta, phi, level0, trend0, **_):
    """Return the one-step errors and means, and the final level and trend."""
    level, trend, means = level0, trend0, []
    for y in window:
        means.append(level + phi * trend)
        level = means[-1] + alpha * (y - means[-1])
        trend = phi * trend + beta * (y - means[-1])
    return np.subtract(window, means), np.array(means), level, trend


def aicc_penalty(n, k):
    return 2 * k + 2 * k * (k + 1) / (n - k - 1)


@cache
def best_simple_aicc(window):
    """Grid-search undamped additive models with optimal initial states and return the lowest AICc."""
    n, scores = len(window), []
    for alpha in np.arange(1, 10) / 10:
        for beta, basis_states in ((0.0, [(1, 0)]), (0.01, [(1, 0), (0, 1)])):
            errors = reference_ets_filter(window, alpha, beta, 1, 0, 0)[0]
            design_matrix = np.column_stack(
                [
                    reference_ets_filter([0] * n, alpha, beta, 1, *s)[0]
                    for s in basis_states
                ]
            )
            errors = errors - design_matrix @ np.linalg.lstsq(design_matrix, errors)[0]
            scores.append(
                n * math.log(errors @ errors + 1e-300)
                + aicc_penalty(n, 1 + 2 * len(basis_states))
            )
    return min(scores)


def check_model(window, model):
    """Assert that a model is admissible and no worse than the grid-search baseline.

    Return its AICc, or None for a perfect fit.
    """
    n = len(window)
    k = PARAMETER_COUNTS[model["trend_type"]]
    assert n > k + 1
    assert 0.0001 <= model["alpha"] <= 0.9999
    if model["trend_type"] == "N":
        assert model["beta"] == model["trend0"] == 0
    else:
        assert 0.0001 <= model["beta"] <= model["alpha"]
    assert (
        0.8 <= model["phi"] <= 0.98
        if model["trend_type"] == "Ad"
        else model["phi"] == 1
    )
    assert model["error_type"] == "A" or min(window) > 0

    errors, means, _, _ = reference_ets_filter(window, **model)
    if np.abs(errors).max() <= 1e-9 * max(window):
        return None
    if model["error_type"] == "A":
        criterion = n * math.log(errors @ errors)
    else:
        criterion = (
            n * math.log(((errors / means) ** 2).sum())
            + 2 * np.log(np.abs(means)).sum()
        )
    assert criterion + aicc_penalty(n, k) <= best_simple_aicc(tuple(window)) + 1e-3
    return criterion + aicc_penalty(n, k)


def reference_forecast(window, model, h=1):
    _, _, level, trend = reference_ets_filter(window, **model)
    return level + sum(model["phi"] ** j for j in range(1, h + 1)) * trend


def approx(value):
    return pytest.approx(value, rel=1e-9, abs=1e-6)


def path_of(row):
    return row["archive_id"], row["src_id"], row["dst_id"]


def extract_measures(rows):
    return [y for _, _, y in rows]


@pytest.mark.parametrize("window", [[7.1e8] * 10, [0.0] * 7, [3.0]])
def test_constant_window_gives_constant_forecast(window):
    (model,) = fit(window)
    assert (model["error_type"], model["trend_type"], model["aicc"]) == ("A", "N", None)
    assert (reference_forecast(window, model), model["sigma"]) == (window[0], 0)


@pytest.mark.parametrize("phi", [1, 0.8, 0.87, 0.95])
@pytest.mark.parametrize("n", [8, 9, 10])
def test_noiseless_trend_is_fitted_exactly(phi, n):
    series = [9e8 - 5e7 * sum(phi**j for j in range(t)) for t in range(11)]
    (model,) = fit(series[:n])
    assert (model["trend_type"], model["aicc"]) == ("A" if phi == 1 else "Ad", None)
    assert reference_forecast(series[:n], model) == pytest.approx(series[n], rel=1e-8)


def test_invalid_windows_return_null_without_failing_batch():
    models = fit(
        None, [], [1.0, None, 2.0], [1.0, math.inf, 2.0], [math.inf] * 3, [1.0, 2.0]
    )
    assert [model is None for model in models] == [True] * 5 + [False]


def test_fit_is_independent_of_other_windows_in_batch():
    windows = np.random.default_rng(3).gamma(4, 1e8, (300, 10)).tolist()
    assert fit(*windows)[::20] == [fit(window)[0] for window in windows[::20]]


def test_forecast_scales_with_input():
    windows = np.random.default_rng(4).gamma(9, 1, (50, 10))
    for window, model, scaled_model in zip(windows, fit(*windows), fit(*windows * 1e6)):
        assert reference_forecast(window * 1e6, scaled_model) == pytest.approx(
            reference_forecast(window, model) * 1e6, rel=1e-4
        )


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(0, 10**11).map(float), min_size=7, max_size=10))
def test_fit_is_admissible_and_no_worse_than_baseline(window):
    (model,) = fit(window)
    assert model["aicc"] == pytest.approx(check_model(window, model))


@parametrize_queries(queries.ets_fit)
def test_path_fits(result, snapshot):
    paths = {
        key: rows
        for key, rows in load_ordered_series(snapshot).items()
        if len(rows) >= 10
    }
    fits = to_records(result)
    assert sorted(map(path_of, fits)) == sorted(paths)
    for row in fits:
        window = extract_measures(paths[path_of(row)][-10:])
        assert row["aicc"] == pytest.approx(check_model(window, row))
        assert row["fcast"] == approx(reference_forecast(window, row))


@parametrize_queries(queries.ets_horizons)
def test_horizons(result, snapshot):
    paths = {
        key: rows
        for key, rows in load_ordered_series(snapshot).items()
        if len(rows) >= 10
    }
    forecasts = to_records(result)
    expected_keys = [(path, h) for path in sorted(paths) for h in range(1, 11)]
    assert sorted((path_of(row), row["h"]) for row in forecasts) == expected_keys
    for row in forecasts:
        window = extract_measures(paths[path_of(row)][-10:])
        errors, means, _, _ = reference_ets_filter(window, **row)
        assert row["fcast"] == approx(reference_forecast(window, row, row["h"]))
        if row["error_type"] == "A":
            damping_sums = np.cumsum(row["phi"] ** np.arange(1, row["h"]))
            variance_factor = (
                1 + ((row["alpha"] + row["beta"] * damping_sums) ** 2).sum()
            )
            assert row["sd"] == approx(math.sqrt(np.mean(errors**2) * variance_factor))
        elif row["h"] == 1:
            assert row["sd"] == approx(
                math.sqrt(np.mean((errors / means) ** 2)) * abs(row["fcast"])
            )
        for name, z in {"lo95": -1.959964, "lo80": -1.281552, "hi80": 1.281552}.items():
            assert row[name] == approx(row["fcast"] + z * row["sd"])


def test_multiplicative_intervals_match_monte_carlo_simulation(spark):
    model = {
        "alpha": 0.6,
        "beta": 0.2,
        "phi": 0.9,
        "level": 100.0,
        "trend": 5.0,
        "sigma": 0.15,
    }
    fits = frame(spark, ets.FIT_DDL, [{"error_type": "M", **model}])
    rng = np.random.default_rng(5)
    level = model["level"]
    trend = model["trend"]
    for _, sd in values(ets.with_horizons(fits, 6), "h", "sd"):
        mean = level + model["phi"] * trend
        error = mean * rng.normal(0, model["sigma"], 400_000)
        assert sd == pytest.approx((mean + error).std(), rel=0.01)
        level = mean + model["alpha"] * error
        trend = model["phi"] * trend + model["beta"] * error


@parametrize_queries(queries.ets_next_predictions)
def test_next_predictions(result, snapshot):
    series = load_ordered_series(
        snapshot, "archive_id, src_id, dst_id, unix_time // 3600 % 24"
    )
    forecasts = to_records(result)
    assert len(forecasts) == 4 * sum(len(rows) >= 10 for rows in series.values())
    for row in forecasts:
        rows = series[(*path_of(row), row["block"])][row["seq"] - 11 :]
        check_model(extract_measures(rows), row)
        assert row["fcast"] == approx(
            max(reference_forecast(extract_measures(rows), row), 0)
        )
        assert row["last_time"] == rows[-1][0]


@parametrize_queries(queries.ets_backfill)
def test_backfill(result, snapshot):
    forecasts = to_records(result)
    unchecked = {(row["origin_id"], row["seq"]): row for row in forecasts}
    assert len(unchecked) == len(forecasts)
    for rows in load_ordered_series(snapshot).values():
        for origin in range(10, len(rows) + (len(rows) == 10), 4):
            for seq in range(1, 5):
                row = unchecked.pop((rows[origin - 1][1], seq))
                window = extract_measures(rows[origin - 11 + seq : origin])
                check_model(window, row)
                assert row["fcast"] == approx(max(reference_forecast(window, row), 0))
                target = (
                    rows[origin + seq - 1][1:]
                    if origin + seq <= len(rows)
                    else (None, None)
                )
                assert (row["measurement_id"], row["actual"]) == target
    assert not unchecked


@parametrize_queries(queries.ets_holdout_backtest)
def test_holdout(result, snapshot):
    paths = {
        key: rows
        for key, rows in load_ordered_series(snapshot).items()
        if len(rows) >= 20
    }
    forecasts = to_records(result)
    assert len(forecasts) == 10 * len(paths)
    for row in forecasts:
        rows = paths[path_of(row)]
        window, (_, target_id, actual) = (
            extract_measures(rows[-20:-10]),
            rows[row["h"] - 11],
        )
        check_model(window, row)
        assert row["fcast"] == approx(max(reference_forecast(window, row, row["h"]), 0))
        assert (row["measurement_id"], row["actual"]) == (target_id, actual)
        assert row["naive"] == window[-1]
        assert row["beats_naive"] == (
            abs(row["fcast"] - actual) < abs(window[-1] - actual)
        )


@parametrize_queries(queries.ets_interval_coverage)
def test_interval_coverage(result, snapshot):
    in_interval = defaultdict(list)
    for (archive_id, _, _), rows in load_ordered_series(snapshot).items():
        if len(rows) >= 20:
            window = extract_measures(rows[-20:-10])
            (model,) = fit(window)
            fcast = reference_forecast(window, model)
            sd = model["sigma"] * (1 if model["error_type"] == "A" else abs(fcast))
            abs_error = abs(rows[-10][2] - fcast)
            in_interval[archive_id].append(
                [abs_error <= 1.281552 * sd, abs_error <= 1.959964 * sd]
            )
    coverage = values(result, "h", "archive_id", "n_paths", "within80", "within95")
    first_step = [row[1:] for row in coverage if row[0] == 1]
    assert first_step == [
        (a, len(in_interval[a]), *np.mean(in_interval[a], axis=0))
        for a in sorted(in_interval)
    ]
    assert [within80 <= within95 for *_, within80, within95 in coverage] == [
        True
    ] * 10 * len(in_interval)


def test_ets_outperforms_naive_forecast_on_noisy_paths(warehouse):
    noise = np.random.default_rng(6).normal(9e8, 5e7, 4000)
    append_rows(
        warehouse,
        MEASUREMENTS,
        [(n, 1, n, 1, n % 200, 2, y) for n, y in enumerate(noise)],
    )
    training.score_holdout(warehouse)
    errors = warehouse.read(training.ETS_HOLDOUT_ERRORS)
    assert values(errors.filter("mae_ets < mae_naive"), "n_paths") == [(200,)] * 10


def test_failed_fit_is_logged_without_affecting_other_paths(warehouse, caplog):
    rows = [(n, 1, n, 1, n % 2, 2, math.inf if n == 7 else 5.0) for n in range(20)]
    append_rows(warehouse, MEASUREMENTS, rows)
    fits = training.fit_paths(warehouse)
    assert values(fits, "src_id", "error_type", "fcast") == [
        (0, "A", 5.0),
        (1, None, None),
    ]
    assert "1 rows of ets_models are null" in caplog.text
    assert values(ets.with_horizons(fits, 2).filter("h = 2"), "hi95") == [
        (None,),
        (5.0,),
    ]


def test_fitted_forecasts_are_stored_as_pending_or_linked(warehouse):
    append_rows(
        warehouse,
        MEASUREMENTS,
        [(n, 1, n * 86_400, 1, 1, 2, 5.0, "k", True) for n in range(12)],
    )
    training.backfill_paths(warehouse)
    linked = values(
        warehouse.read(training.ETS_BACKFILL_MAP), "origin_id", "seq", "measurement_id"
    )
    assert linked == [(9, 1, 10), (9, 2, 11)]
    training.predict_by_hour(warehouse)
    pending = values(
        warehouse.read(training.ETS_PENDING), "seq", "is_new", "last_time", "base"
    )
    assert pending == [(seq, True, 11 * 86_400, 10) for seq in (1, 2, 3, 4)]
