"""Tests for multi-step forecasts with prediction intervals, computed by the horizon UDTF."""

from unittest.mock import patch

import numpy as np
import pytest

from pathcast.models import horizons, named
from pathcast.models.horizons import Outlook, register_horizon_model
from pathcast.operators.sets import ForecastSet
from pathcast.plans import forecasting, training
from tests.support import frame, plan_of, values
from tests.test_series_index import TODAY, measure

WINDOWS_DDL = "number int, model_name string, window array<double>"


@pytest.fixture(autouse=True)
def forget_registered_models():
    with patch.dict(named.USER_MODELS), patch.dict(horizons.USER_MODELS):
        yield


def falling(windows, h):
    if (windows == 13).any():
        raise ValueError("an unlucky value")
    fcast = windows[:, -1:] - 100 * h
    return Outlook(fcast, fcast - 1, fcast + 2, fcast - 3, fcast + 4)


def steps(spark, rows, n_steps=2):
    windows = frame(
        spark, WINDOWS_DDL, [(row_id, *row) for row_id, row in enumerate(rows)]
    ).coalesce(1)
    return horizons.with_horizons(windows, {name for name, _ in rows}, n_steps)


def test_built_in_intervals_match_hand_computed_values(spark):
    forecasts = steps(
        spark,
        [(name, [2.0, 4.0, 9.0]) for name in ("mean", "median", "smooth", "drift")],
    )
    assert "UDTF" in plan_of(forecasts)
    actual = values(
        forecasts.selectExpr("*", "pow((hi95 - fcast) / 1.959964, 2) AS variance"), "*"
    )
    assert [row[3] for row in actual] == [5, 5, 4, 4, 6, 6, 12.5, 16]
    expected_variances = (
        [13 * 4 / 3] * 2 + [14.5 * 4 / 3] * 2 + [20, 25, 4.5 * 1.5, 4.5 * 4]
    )
    assert [row[-1] for row in actual] == pytest.approx(expected_variances)


def test_constant_window_gives_constant_forecast_with_zero_width_intervals(spark):
    forecasts = steps(
        spark,
        [
            (name, [0.1] * n)
            for name in ("ets", *horizons.BUILT_IN_MODELS)
            for n in (1, 7)
        ],
    )
    assert values(forecasts, *Outlook._fields) == [(0.1,) * 5] * 20


def test_model_failure_is_isolated_to_its_window(spark, caplog):
    register_horizon_model("falling", falling)
    register_horizon_model("endless", lambda windows, h: Outlook.normal(1.0, np.inf))
    register_horizon_model(
        "misshapen", lambda windows, h: Outlook.normal(np.ones(9), 0.0)
    )
    rows = [("falling", [1.0, value]) for value in (12.0, 13.0, 14.0)]
    forecasts = steps(
        spark, rows + [(name, [1.0]) for name in ("endless", "misshapen", "unknown")]
    )
    actual = values(
        forecasts.filter("h = 2"), "number", *Outlook._fields, "model_error"
    )
    assert actual[0] == (0, -188, -189, -186, -191, -184, None) and actual[2][1] == -186
    assert actual[1] == (1, *[None] * 5, "ValueError: an unlucky value")
    assert (
        all(row[1:-1] == (None,) * 5 and row[-1] for row in actual[3:])
        and len(actual) == 6
    )
    assert "'unknown'" in caplog.text


def test_udtf_is_callable_from_sql(spark):
    windows = frame(spark, WINDOWS_DDL, [(1, "drift", [1.0, 2.0, 3.0])])
    spark.udtf.register(
        "outlook", horizons.make_horizon_udtf(windows.select("number").schema, 3)
    )
    forecasts = spark.sql("SELECT * FROM outlook(TABLE({windows}))", windows=windows)
    assert values(forecasts, "number", "h", "hi95") == [
        (1, 1, 4.0),
        (1, 2, 5.0),
        (1, 3, 6.0),
    ]


def test_user_model_works_in_horizon_job_and_regular_runs(warehouse, caplog):
    register_horizon_model("falling", falling)
    sets = [ForecastSet(1, "falling", 1, "0"), ForecastSet(2, "falling", 1, "HOUR(")]
    assert training.forecast_horizons(warehouse, sets).isEmpty()
    start_ids = {1: 1, 2: 11, 3: 201}
    measure(
        warehouse,
        [(src, TODAY + n, start_ids[src] + n) for src in start_ids for n in range(10)],
    )

    forecasts = training.forecast_horizons(warehouse, sets, steps=3)
    assert forecasts.count() == 3 * 4 * 3
    one_step_forecasts = forecasts.filter("seq = 1 AND h = 1")
    assert values(one_step_forecasts, "src_id", "fcast") == [
        (1, -90),
        (2, None),
        (3, 110),
    ]
    assert "an unlucky value" in caplog.text and "clause of set 2" in caplog.text
    stored = forecasting.roll(warehouse, "run", sets).filter("seq = 1")
    assert values(stored, "src_id", "fcast") == [(1, 0), (2, None), (3, 110)]
    assert "3 forecasts are null" in caplog.text
