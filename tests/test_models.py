"""Tests for named models, smoothing weight fitting and pooled autoregression."""

from collections import defaultdict
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathcast.models import named
from pathcast.models.smoothing_weight import fit_smoothing_weights
from pathcast.plans import training
from pathcast.queries import models as queries
from pathcast.queries.models_sql import BEST_SMOOTHING_WEIGHTS
from pathcast.queries.snapshot import snapshot_readings
from pathcast.sources.tables import MEASUREMENTS
from tests.support import (
    assert_results_equal,
    parametrize_queries,
    frame,
    load_ordered_series,
    to_records,
    run_sql,
    append_rows,
    values,
)


@pytest.fixture(autouse=True)
def forget_registered_models():
    with patch.dict(named.USER_MODELS):
        yield


def forecasts(spark, model_names, *windows):
    rows = [
        (name, index, window)
        for name in model_names
        for index, window in enumerate(windows)
    ]
    forecasts_df = named.with_named_forecasts(
        frame(spark, "model_name string, number int, window array<double>", rows),
        model_names,
    )
    by_model = defaultdict(list)
    for name, _, fcast in values(forecasts_df, "model_name", "number", "fcast"):
        by_model[name].append(fcast)
    return by_model


def test_built_in_models(spark):
    windows = [8.0, 0.0, 2.0, 6.0], [9.0, 5.0, 1.0], [0.1] * 10, [3.0]
    assert forecasts(spark, ["smooth", "mean", "median", "drift"], *windows) == {
        "smooth": [4.5, 4.0, 0.1, 3.0],
        "mean": [4.0, 5.0, 0.1, 3.0],
        "median": [4.0, 5.0, 0.1, 3.0],
        "drift": [6 - 2 / 3, 0.0, 0.1, 3.0],
    }


def test_failing_model_does_not_affect_other_models(spark, caplog):
    user_models = {
        "last": lambda window: F.element_at(window, -1),
        "ratio": named.python_model(lambda window: float(window[0]) / float(window[1])),
        "endless": lambda window: F.lit(float("inf")),
        "unresolvable": lambda window: F.col("no_such_column"),
        "buggy": lambda window: 1 // 0,
        "out_of_range": lambda window: F.element_at(window, 99),
    }
    for name, model in user_models.items():
        named.register_model(name, model)
    failing_models = ["unresolvable", "buggy", "out_of_range", "unknown"]
    assert forecasts(
        spark, [*user_models, "mean", "unknown"], [6.0, 2.0], [4.0, 0.0]
    ) == {
        "mean": [4.0, 2.0],
        "last": [2.0, 0.0],
        "ratio": [3.0, None],
        **dict.fromkeys(["endless", *failing_models], [None, None]),
    }
    assert all(repr(name) in caplog.text for name in failing_models)


def test_batch_model_receives_matrices_and_records_errors_per_window(spark):
    def predict_max(windows):
        if (windows == 0).any():
            raise ValueError("a failed test")
        return windows.max(axis=1)

    named.register_model("upper", named.batch_model(predict_max))
    windows = [[1.0, 5.0], [3.0], [0.0, 1.0], [2.0, 1.0]]
    rows = [(n, "upper", window) for n, window in enumerate(windows)]
    rows = frame(
        spark, "id int, model_name string, window array<double>", rows
    ).coalesce(1)
    assert values(
        named.with_named_forecasts(rows, ["upper"]), "id", "fcast", "model_error"
    ) == [
        (0, 5.0, None),
        (1, 3.0, None),
        (2, None, "ValueError: a failed test"),
        (3, 2.0, None),
    ]


def test_rejects_reserved_and_unknown_model_names(spark):
    with pytest.raises(ValueError, match="built-in"):
        named.register_model("ets", lambda window: window[0])
    with pytest.raises(ValueError, match="no model"):
        named.with_forecast(spark.range(1), "smoth")


def test_merged_segments_match_single_pass_smoothing_fit(
    spark, awkward_snapshot, tiny_slices
):
    weights_df = fit_smoothing_weights(
        snapshot_readings(spark, awkward_snapshot), fan_in=7
    )
    assert_results_equal(
        weights_df, to_records(run_sql(awkward_snapshot, BEST_SMOOTHING_WEIGHTS))
    )


@parametrize_queries(queries.pooled_autoregression)
def test_autoregression_matches_ridge_regression_on_all_examples(result, snapshot):
    examples_by_archive = defaultdict(list)
    for (archive_id, _, _), rows in load_ordered_series(snapshot).items():
        y = np.array([value for _, _, value in rows])
        examples_by_archive[archive_id] += [
            y[t - 10 : t + 1][::-1] / y[t - 10 : t].mean()
            for t in range(10, len(y))
            if y[t - 10 : t].any()
        ]
    expected = []
    for archive_id, examples in examples_by_archive.items():
        if not examples:
            continue
        targets = np.array(examples)[:, 0]
        features = np.array(examples)[:, 1:]
        ridge_system = np.vstack([features, np.eye(10)]), np.append(
            targets, np.zeros(10)
        )
        weights = np.linalg.lstsq(*ridge_system)[0]
        rmse = float(np.sqrt(np.mean((targets - features @ weights) ** 2)))
        common_fields = {
            "archive_id": archive_id,
            "n_examples": len(examples),
            "rmse": rmse,
        }
        for lag_no, weight in enumerate(weights.tolist(), 1):
            expected.append({**common_fields, "lag_no": lag_no, "weight": weight})
    assert_results_equal(result, expected)


def test_trained_autoregression_can_be_registered_as_model(spark, warehouse):
    alternating_rows = [(n, 1, n, 1, 1, 2, [100.0, 300.0][n % 2]) for n in range(2000)]
    append_rows(warehouse, MEASUREMENTS, alternating_rows)
    training.train_autoregression(warehouse)
    named.register_model(
        "pooled", training.load_autoregression(warehouse, archive_id=1)
    )
    predictions = forecasts(
        spark, ["pooled"], [10.0, 30.0] * 5, [30.0, 10.0] * 5, [7.0]
    )
    assert predictions["pooled"] == pytest.approx([10, 30, 7], rel=0.01)
    with pytest.raises(LookupError):
        training.load_autoregression(warehouse, archive_id=2)
