"""Test that incremental steps using the series index match a full replay and skip settled data."""

import random
from dataclasses import replace

import pytest

from pathcast.functions.calendar import SECONDS_PER_DAY, HOUR
from pathcast.operators import state, tallies
from pathcast.operators.sets import ForecastSet
from pathcast.plans import forecasting, series_index
from pathcast.plans.series import load_series
from pathcast.sources.tables import MEASUREMENTS
from pathcast.sources.warehouse import Warehouse
from tests.support import (
    assert_results_equal,
    to_records,
    smooth,
    spark_work,
    append_rows,
    values,
)

TODAY = 20_000 * SECONDS_PER_DAY
CHRONOLOGICAL_SET = ForecastSet(1, "smooth", 1, "0")
HALF_DAY_SET = ForecastSet(2, "smooth", 1, "unix_time DIV 43200 % 2")


def measure(warehouse, rows, is_new=True):
    """Store ``(src_id, unix_time, measurement_id)`` rows, each with its id as its value."""
    measurements = [
        (n, 1, time, 1, src_id, 0, float(n), "k", is_new) for src_id, time, n in rows
    ]
    append_rows(warehouse, MEASUREMENTS, measurements)


def step(warehouse, run_id, sets, **roll_options):
    forecasts = forecasting.roll(
        warehouse, run_id, sets, mode="catchup", **roll_options
    )
    forecasting.mark_processed(warehouse, [1])
    return forecasts


@pytest.fixture
def builds(monkeypatch):
    """Record the set IDs of each index build from full history, one entry per build."""
    built_set_ids = []
    original_of_history = tallies.of_history

    def spy_of_history(data, *args):
        built_set_ids.append(data.set_ids)
        return original_of_history(data, *args)

    monkeypatch.setattr(tallies, "of_history", spy_of_history)
    return built_set_ids


def test_rows_read_do_not_grow_with_processed_history(spark, tmp_path):
    def profile_step(n_days):
        warehouse = Warehouse(spark, str(tmp_path / f"{n_days} days"))
        times = range(TODAY - n_days * SECONDS_PER_DAY, TODAY, 2 * HOUR)
        measure(
            warehouse, [(src, time, time + src) for src in (1, 2, 3) for time in times]
        )
        step(warehouse, "history", [CHRONOLOGICAL_SET], drain=True)
        measure(warehouse, [(1, TODAY, 1), (2, TODAY - 3 * HOUR, 2)])
        with spark_work(spark) as metrics:
            forecasts = step(warehouse, "now", [CHRONOLOGICAL_SET])
        return (
            metrics.rows_read,
            metrics.rows_written,
            metrics.jobs,
            values(forecasts, "origin_id", "fcast"),
        )

    short_profile = profile_step(3)
    long_profile = profile_step(30)
    assert short_profile == long_profile
    assert long_profile[2] <= 30 and len(long_profile[3]) == 8


def test_steps_with_late_rows_and_backlogs_match_reference_replay(
    warehouse, builds, monkeypatch
):
    monkeypatch.setattr(series_index, "WRITES_PER_FOLD", 3)
    rng, rows, frontiers, base, cycles = random.Random(5), [], {}, 4, 2

    def simulate_step(new_rows):
        series = {}
        for src_id, time, n in sorted(rows, key=lambda row: row[1:]):
            for key in ((1, src_id, 0), (2, src_id, time // 43200 % 2)):
                series.setdefault(key, []).append(n)
        for key, ids in series.items():
            has_new = any(n in ids for *_, n in new_rows)
            origin = ids.index(frontiers[key]) + 1 if key in frontiers else base
            if len(ids) >= base and (has_new or origin < len(ids)):
                for seq, target in enumerate([*ids[origin:], None, None][:cycles], 1):
                    fcast = smooth(
                        [float(n) for n in ids[origin - base + seq - 1 : origin]]
                    )
                    frontiers.update({key: target} if target else {})
                    yield *key, seq, ids[origin - 1], fcast, target

    for run in range(4):
        # Skew the data toward path 0, with higher IDs increasingly rare. Any row may be weeks late.
        arrivals = [
            (
                int(rng.expovariate(0.4)),
                TODAY
                + (run * 4 - int(rng.expovariate(0.15))) * SECONDS_PER_DAY
                + rng.randrange(4) * 6 * HOUR,
                len(rows) + n + 1,
            )
            for n in range(150 if run == 0 else 25)
        ]
        rows += arrivals
        measure(warehouse, arrivals)
        roll_options = {"base": base, "cycles": cycles, "drain": run == 1}
        forecasts = step(
            warehouse, f"run {run}", [CHRONOLOGICAL_SET, HALF_DAY_SET], **roll_options
        )
        expected = list(simulate_step(arrivals))
        while roll_options["drain"] and (backlog_forecasts := list(simulate_step([]))):
            expected += backlog_forecasts
        columns = (
            "set_id",
            "src_id",
            "block",
            "seq",
            "origin_id",
            "fcast",
            "measurement_id",
        )
        assert set(values(forecasts, *columns)) == set(expected)
    assert builds == [[1, 2]]
    assert len(warehouse.folders(series_index.TALLIES, [1])) <= 3


def test_index_excludes_links_of_discarded_forecasts(
    warehouse, awkward_snapshot, builds, monkeypatch
):
    monkeypatch.setattr(series_index, "WRITES_PER_FOLD", 2)
    warehouse.adopt(awkward_snapshot)
    for mode in ("catchuponly", "default"):
        forecasting.roll(warehouse, mode, model="mean", mode=mode)
        indexed = load_series(warehouse)
        unindexed = replace(indexed, frontier_index=None, tallied=None)
        phases = state.series_phases(indexed).drop("days")
        assert_results_equal(
            phases, to_records(state.series_phases(unindexed).select(phases.columns))
        )
    assert len(builds) == 1
    assert not any("/forecast" in file for file in phases.inputFiles())


def test_index_is_rebuilt_after_external_write_or_for_longer_history(warehouse, builds):
    measure(warehouse, [(1, TODAY + n * SECONDS_PER_DAY, n) for n in range(1, 13)])
    step(warehouse, "first", [CHRONOLOGICAL_SET])
    measure(
        warehouse,
        [(1, TODAY + n * SECONDS_PER_DAY, n) for n in range(13, 30)],
        is_new=False,
    )
    assert values(step(warehouse, "second", [CHRONOLOGICAL_SET]), "measurement_id")[
        0
    ] == (13,)
    forecasts = forecasting.roll(
        warehouse, "third", [CHRONOLOGICAL_SET], mode="catchup", model="mean", base=15
    )
    assert values(forecasts.filter("seq = 1"), "fcast", "measurement_id") == [(9.0, 17)]
    assert builds == [[1]] * 3


def test_clause_failing_on_new_rows_skips_only_its_own_set(warehouse, caplog):
    failing_set = ForecastSet(3, "smooth", 1, f"0 * (1 DIV (unix_time - {TODAY}))")
    measure(warehouse, [(1, TODAY - n, n) for n in range(2, 13)])
    step(warehouse, "first", [CHRONOLOGICAL_SET, failing_set])
    measure(warehouse, [(1, TODAY, 1)])
    assert set(
        values(step(warehouse, "second", [CHRONOLOGICAL_SET, failing_set]), "set_id")
    ) == {(1,)}
    assert "clause of set 3 cannot be evaluated" in caplog.text
    assert values(
        state.series_phases(load_series(warehouse, [CHRONOLOGICAL_SET])), "n_rows"
    ) == [(12,)]
