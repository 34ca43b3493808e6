"""Tests that settling, expiry and compaction keep the series index valid and avoid unnecessary I/O."""

from dataclasses import replace

import pytest

from pathcast.functions.calendar import SECONDS_PER_DAY, HOUR
from pathcast.operators import matching, state
from pathcast.plans import forecast_store, forecasting
from pathcast.plans.forecast_store import links, read_live_forecasts
from pathcast.plans.maintenance import compact, expire_forecasts
from pathcast.plans.series import load_indexed_series, load_series
from pathcast.queries.snapshot import NOW
from pathcast.sources.tables import (
    FORECAST_MAP,
    FORECASTS,
    MEASUREMENTS,
    MODELS_REGISTRY,
)
from pathcast.sources.warehouse import Warehouse
from tests.support import (
    assert_results_equal,
    to_records,
    reopen_warehouse,
    spark_work,
    stopped_at,
    append_rows,
    values,
)
from tests.test_forecast_store import files
from tests.test_series_index import CHRONOLOGICAL_SET, TODAY, measure, step


def forecast(forecast_id, last_time=None, set_id=1, src_id=1, seq=1):
    """Build a ``FORECASTS`` row, marked as pending if ``last_time`` is given."""
    return (
        forecast_id,
        set_id,
        1.0,
        src_id,
        0,
        last_time,
        0,
        last_time is not None,
        10,
        seq,
    )


def assert_index_is_current(warehouse):
    indexed = load_series(warehouse)
    assert indexed.tallied is not None
    unindexed = replace(indexed, frontier_index=None, tallied=None)
    phases = state.series_phases(indexed).drop("days")
    assert_results_equal(
        phases, to_records(state.series_phases(unindexed).select(phases.columns))
    )


def test_index_stays_current_after_maintenance_on_dirty_data(
    warehouse, awkward_snapshot
):
    warehouse.adopt(awkward_snapshot)
    load_indexed_series(warehouse)
    forecasting.settle_pending(warehouse)
    expire_forecasts(warehouse, NOW)
    assert_index_is_current(warehouse)
    map_ids = values(links(warehouse), "map_id")
    assert len(set(map_ids)) == len(map_ids)

    forecasting.roll(warehouse, "next", model="mean", mode="catchup")
    for table in (MEASUREMENTS, FORECASTS):
        compact(warehouse, table)
    assert_index_is_current(warehouse)


def test_series_falls_back_to_latest_unexpired_match(service):
    measure(
        service,
        [(1, TODAY + n * SECONDS_PER_DAY, n) for n in range(1, 41)],
        is_new=False,
    )
    # The newest settled forecast has the oldest match; the latest match is another path's forecast.
    append_rows(
        service, FORECASTS, [forecast(1), forecast(2), forecast(3, TODAY, src_id=2)]
    )
    append_rows(service, FORECAST_MAP, [(1, 35, 1), (2, 12, 2), (3, 40, 3)])
    load_indexed_series(service)
    outcomes = expire_forecasts(service, TODAY + 50 * SECONDS_PER_DAY)
    assert values(outcomes.filter("outcome = 'expired'"), "forecast_id") == [(1,)]

    measure(service, [(2, TODAY + n, 100 + n) for n in range(10)])
    step(service, "discards the pending forecast", [CHRONOLOGICAL_SET])
    assert load_series(service).tallied is not None
    forecasts = step(service, "goes on", [CHRONOLOGICAL_SET], model="mean").filter(
        "seq = 1"
    )
    assert values(forecasts, "origin_id", "fcast", "measurement_id") == [(12, 7.5, 13)]


def test_expiry_does_not_rewrite_unaffected_partitions(service):
    append_rows(service, MODELS_REGISTRY, [(2, "mean", 1, 1, 1, 4)])
    measure(service, [(1, TODAY + n, n) for n in range(1, 14)])
    forecasting.roll(service, "three matches", [CHRONOLOGICAL_SET])
    forecasting.roll(
        service, "one match", [replace(CHRONOLOGICAL_SET, set_id=2)], cycles=1
    )
    files_before = files(service)

    with stopped_at(FORECASTS):
        expire_forecasts(service, TODAY + 100)
    assert files(reopen_warehouse(service)) == files_before
    expire_forecasts(reopen_warehouse(service), TODAY + 100)
    assert files(service) & files_before == {
        f for f in files_before if "set_id=2/" in f or "of_set=2/" in f
    }
    assert not any(
        "set_id=2/" in f or "of_set=2/" in f for f in files(service) - files_before
    )
    assert values(read_live_forecasts(service), "set_id", "seq") == [
        (1, 3),
        (1, 4),
        (2, 1),
    ]
    assert_index_is_current(service)


def test_match_pending_prunes_dates_before_earliest_matchable_origin(spark, tmp_path):
    def profile_matching(n_days):
        warehouse = Warehouse(spark, str(tmp_path / f"{n_days} days"))
        times = range(TODAY - n_days * SECONDS_PER_DAY, TODAY + 2 * HOUR, HOUR)
        measure(
            warehouse,
            [(2, times[0], 1), *((1, time, time) for time in times)],
            is_new=False,
        )
        pending = (
            forecast(1, TODAY),
            forecast(2, TODAY, seq=2),
            forecast(3, times[0], src_id=2),
        )
        append_rows(warehouse, FORECASTS, pending)
        series_data = load_indexed_series(warehouse, [CHRONOLOGICAL_SET])
        with spark_work(spark) as metrics:
            matches = values(
                matching.match_pending(series_data), "forecast_id", "matched_time"
            )
        return metrics.rows_read, matches

    short_history_result = profile_matching(3)
    long_history_result = profile_matching(30)
    assert short_history_result == long_history_result
    assert long_history_result[1] == [(1, TODAY + HOUR), (2, None), (3, None)]


@pytest.mark.parametrize(("zone", "is_kept"), [("UTC", True), ("Asia/Tokyo", False)])
def test_settle_pending_updates_index_only_for_same_time_zone(service, zone, is_kept):
    measure(service, [(1, TODAY + n, n) for n in range(1, 13)])
    append_rows(
        service, FORECASTS, [forecast(1, TODAY + 10), forecast(2, 2**62, src_id=2)]
    )
    load_indexed_series(service)
    forecasting.settle_pending(service, zone)
    series_data = load_series(service)
    assert (series_data.tallied is not None) == is_kept
    assert values(series_data.frontiers(), "frontier_id", "n_matched") == [(11, 1)]


def test_partitioning_links_does_not_duplicate_them_for_forecast_stored_twice(service):
    measure(service, [(1, TODAY + n, n) for n in range(1, 13)])
    append_rows(service, FORECASTS, [forecast(1, TODAY + 10), forecast(2, set_id=2)])
    append_rows(service, FORECAST_MAP, [(1, 11, 1), (2, 11, 2)])
    forecasting.settle_pending(service)
    forecast_store.remove_sets(service, [2])
    assert values(links(service), "map_id") == [(1,)]
