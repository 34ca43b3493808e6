"""Tests that runs append only their own forecasts and dropping a set leaves other sets untouched."""

import pytest

from pathcast.plans import forecast_store, forecasting, registry
from pathcast.plans.forecast_store import links, read_live_forecasts
from pathcast.plans.maintenance import compact
from pathcast.sources.tables import (
    FORECAST_MAP,
    FORECASTS,
    MODELS_REGISTRY,
    REGISTRY_REQUESTS,
)
from tests.support import (
    assert_results_equal,
    frame,
    reopen_warehouse,
    spark_work,
    stopped_at,
    append_rows,
    values,
)
from tests.test_series_index import CHRONOLOGICAL_SET, TODAY, measure


def files(warehouse):
    return {
        *warehouse.read(FORECASTS).inputFiles(),
        *warehouse.read(FORECAST_MAP).inputFiles(),
    }


def append_path_measurements(warehouse, offsets_by_src):
    """Append a row per source and offset (seconds after ``TODAY``), with ID ``100 * src + offset``."""
    measure(
        warehouse,
        [
            (src, TODAY + n, 100 * src + n)
            for src in offsets_by_src
            for n in offsets_by_src[src]
        ],
    )


def test_refitting_one_series_writes_only_its_rows(spark, warehouse):
    append_path_measurements(warehouse, dict.fromkeys(range(50), range(11)))
    forecasting.roll(warehouse, "all", [CHRONOLOGICAL_SET])
    forecasting.mark_processed(warehouse, [1])
    files_before = files(warehouse)
    other_forecasts = read_live_forecasts(warehouse).filter("src_id <> 7")

    append_path_measurements(warehouse, {7: range(11, 15)})
    with spark_work(spark) as metrics:
        forecasting.roll(warehouse, "one", [CHRONOLOGICAL_SET])
    assert files_before < files(warehouse)
    assert metrics.rows_written < 20
    live_forecasts = read_live_forecasts(warehouse)
    assert_results_equal(live_forecasts.filter("src_id <> 7"), other_forecasts)
    # The three pending forecasts are replaced even though all four new ones are matched immediately.
    assert values(live_forecasts.filter("src_id = 7"), "is_new") == [(False,)] * 5

    assert warehouse.read(FORECASTS).count() == 204
    assert_results_equal(compact(warehouse, FORECASTS).drop("run"), live_forecasts)
    assert_results_equal(read_live_forecasts(warehouse), live_forecasts)


def test_dropping_set_does_not_rewrite_other_partitions(spark, service):
    append_rows(service, MODELS_REGISTRY, [(2, "mean", 1, 1, 1, 4)])
    measure(service, [(1, TODAY + n, n) for n in range(1, 13)])
    forecasting.generate(service, "run")
    files_before = files(service)

    request = (1, "drop_model", "mean", "throughput", "byTime")
    assert registry.drop_sets(
        service, frame(spark, REGISTRY_REQUESTS.ddl, [request])
    ) == [2]
    assert files(service) == {
        file for file in files_before if "set_id=1/" in file or "of_set=1/" in file
    }
    assert (read_live_forecasts(service).count(), links(service).count()) == (4, 2)


def test_snapshot_links_are_partitioned_by_set_only_once(warehouse, awkward_snapshot):
    warehouse.adopt(awkward_snapshot)
    links_with_sets = links(warehouse).join(
        read_live_forecasts(warehouse), "forecast_id", "left"
    )
    forecast_store.remove_sets(warehouse, [1])
    files_before = files(warehouse)
    forecast_store.remove_sets(warehouse, [2])
    assert files(warehouse) < files_before
    expected_links = links_with_sets.filter("set_id IS NULL OR set_id > 2")
    assert values(links(warehouse), "map_id") == values(expected_links, "map_id")


def test_skip_backlog_resumes_series_from_latest_row(warehouse):
    append_path_measurements(warehouse, {1: range(11), 2: range(11)})
    forecasting.roll(warehouse, "start", [CHRONOLOGICAL_SET])
    append_path_measurements(
        warehouse, {1: range(11, 15), 2: range(11, 14), 3: range(14), 4: range(13)}
    )
    forecasting.mark_processed(warehouse, [1])

    with stopped_at(FORECAST_MAP):
        forecasting.skip_backlog(warehouse, "skip", [CHRONOLOGICAL_SET], limit=3)
    for _ in range(2):
        warehouse = reopen_warehouse(warehouse)
        forecasts = forecasting.skip_backlog(
            warehouse, "skip", [CHRONOLOGICAL_SET], limit=3, model="mean"
        )
        columns = "origin_id", "fcast", "measurement_id", "n_skipped", "n_replaced"
        assert values(forecasts.filter("seq = 1"), *columns) == [
            (113, 108.5, 114, 3, 3),
            (312, 307.5, 313, 3, 0),
        ]
    pending = read_live_forecasts(warehouse).filter("is_new AND seq = 2")
    assert values(pending, "src_id", pending.last_time - TODAY) == [
        (1, 13),
        (2, 9),
        (3, 12),
    ]
    assert values(links(warehouse), "measurement_id") == [
        (110,),
        (114,),
        (210,),
        (313,),
    ]
    assert forecasting.skip_backlog(
        warehouse, "again", [CHRONOLOGICAL_SET], limit=3
    ).isEmpty()

    measure(warehouse, [(1, TODAY + 15, 115)])
    forecasts = forecasting.roll(warehouse, "next", [CHRONOLOGICAL_SET])
    assert values(forecasts.filter("seq = 1"), "origin_id", "measurement_id") == [
        (114, 115),
        (409, 410),
    ]
    with pytest.raises(ValueError, match="negative"):
        forecasting.skip_backlog(warehouse, "never", limit=-1)
