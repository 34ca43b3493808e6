"""Tests for forecasting runs: hand-computed results, equivalence between jobs, and restarts."""

from dataclasses import replace
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from pathcast.operators import state
from pathcast.plans import backfill, forecasting, maintenance, reports
from pathcast.plans.forecast_store import read_live_forecasts
from pathcast.plans.registry import list_registered_sets
from pathcast.plans.series import index_frontiers, load_series
from pathcast.plans.series_index import TALLIES
from pathcast.queries import backfill as backfill_queries
from pathcast.queries import forecasting as queries
from pathcast.queries import forecasting_sql
from pathcast.sources import tables
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.tables import FORECAST_MAP, MEASUREMENTS
from tests.support import (
    assert_results_equal,
    parametrize_queries,
    load_ordered_series,
    to_records,
    reopen_warehouse,
    run_sql,
    smooth,
    stopped_at,
    append_rows,
    values,
)

START = 1_704_067_200
MBPS = [
    900,
    920,
    880,
    940,
    910,
    930,
    890,
    950,
    905,
    925,
    915,
    935,
    895,
    945,
    900,
    920,
    910,
]

# (origin_id, seq, forecast in Mbps, matched measurement_id) when the full history is loaded up front.
EXPECTED_FULL_HISTORY = [
    (10, 1, 920.7421875, 11),
    (10, 2, 920.78125, 12),
    (10, 3, 920.625, 13),
    (10, 4, 921.09375, 14),
    (14, 1, 927.8515625, 15),
    (14, 2, 927.890625, 16),
    (14, 3, 927.734375, 17),
    (14, 4, 928.203125, None),
]


def measure(warehouse, row_numbers, archive_id=1):
    """Append the ``MBPS`` values at the given 1-based positions as new hourly measurements."""
    id_offset = 100 * (archive_id - 1)
    measurements = [
        (
            id_offset + n,
            archive_id,
            START + 3600 * (n - 1),
            1,
            1,
            2,
            MBPS[n - 1] * 1e6,
            "k",
            True,
        )
        for n in row_numbers
    ]
    append_rows(warehouse, MEASUREMENTS, measurements)


def outcome(forecasts):
    return values(forecasts, "origin_id", "seq", F.col("fcast") / 1e6, "measurement_id")


def test_incremental_runs_converge_to_backfill(service):
    measure(service, range(1, 18))
    run_results = [outcome(forecasting.generate(service, f"run {n}")) for n in range(3)]
    assert run_results == [EXPECTED_FULL_HISTORY[:4], EXPECTED_FULL_HISTORY[4:], []]
    assert outcome(backfill.rebuild(service, "smooth")) == EXPECTED_FULL_HISTORY

    run_log = values(
        service.read(forecasting.RUN_LOG), "run_id", "n_started", "n_caught_up"
    )
    assert run_log == [("run 0", 1, 0), ("run 1", 0, 1), ("run 2", 0, 0)]
    lines = reports.publish_csv(service, now=1_704_130_200)
    assert values(lines, "line_text") == [("a.example,b.example,928,1.5,0",)]
    direct_report = reports.report_from_measurements(service, now=1_704_130_200)
    assert values(direct_report, "idx", "wrt") == [(928, "1.5")]


def test_forecast_origin_advances_with_each_single_row_batch(service):
    measure(service, range(1, 10))
    for row_number in (10, 11, 12):
        measure(service, [row_number])
        forecasting.roll(service, f"after {row_number}")
    stored = read_live_forecasts(service).join(
        service.read(FORECAST_MAP), "forecast_id", "left"
    )
    row_11_time = START + 10 * 3600
    sorted_rows = values(
        stored, "forecast_id", F.col("fcast") / 1e6, "measurement_id", "last_time"
    )
    assert [row[1:] for row in sorted_rows] == [
        (920.7421875, 11, None),
        (917.890625, 12, None),
        (917.8125, None, row_11_time),
        (918.046875, None, row_11_time),
        (917.8125, None, row_11_time),
    ]


def test_drain_matches_backfill_with_custom_base_and_cycles(service):
    measure(service, range(1, 18))
    drained = forecasting.roll(
        service, "drain", model="drift", base=5, cycles=3, drain=True
    )
    assert outcome(drained) == outcome(
        backfill.rebuild(service, "drift", base=5, cycles=3)
    )
    assert outcome(drained)[:2] == [
        (5, 1, 912.5, 6),
        (5, 2, pytest.approx(910 - 10 / 3), 7),
    ]
    assert values(state.series_states(load_series(service)), "backlog") == [(0,)]
    with pytest.raises(ValueError, match="cycles"):
        backfill.rebuild(service, "drift", base=3, cycles=4)


def test_restarted_run_is_idempotent(service):
    measure(service, range(1, 18))
    for table in (FORECAST_MAP, MEASUREMENTS):
        with stopped_at(table):
            forecasting.generate(reopen_warehouse(service), "2024-01-01T17:45")
        assert service.read(MEASUREMENTS).filter("is_new").count() == 17
    for _ in range(2):
        forecasts = forecasting.generate(reopen_warehouse(service), "2024-01-01T17:45")
        assert outcome(forecasts) == EXPECTED_FULL_HISTORY[:4]
    assert values(read_live_forecasts(service), "forecast_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    assert service.read(FORECAST_MAP).count() == 4
    assert service.read(MEASUREMENTS).filter("is_new").isEmpty()


def test_is_new_flags_are_kept_for_failed_and_disabled_archives(service, caplog):
    append_rows(
        service, tables.ARCHIVES_REGISTRY, [(2, "failing", 1), (3, "disabled", 2)]
    )
    append_rows(
        service,
        tables.GROUPS_REGISTRY,
        [(2, "broken", "1 DIV (unix_time - unix_time)", 0)],
    )
    extra_sets = [
        (2, "mean", 2, 1, 1, 1),
        (3, "mean", 2, 2, 1, 1),
        (4, "mean", 3, 1, 1, 1),
    ]
    append_rows(service, tables.MODELS_REGISTRY, extra_sets)
    for archive_id in (1, 2, 3):
        measure(service, range(1, 12), archive_id)

    forecasts = forecasting.generate(service, "run")
    assert set(values(forecasts, "set_id")) == {(1,), (2,)}
    assert "clause of set 3 cannot be evaluated" in caplog.text
    assert set(values(service.read(MEASUREMENTS).filter("is_new"), "archive_id")) == {
        (2,),
        (3,),
    }


def test_rows_loaded_after_set_has_run_keep_is_new_flag(service):
    measure(service, range(1, 12))
    forecasting.roll(service, "run")
    measure(service, [12])
    forecasting.generate(service, "run")
    assert (
        service.read(MEASUREMENTS).filter("is_new AND measurement_id = 12").count() == 1
    )


def test_catchup_only_run_does_not_ingest_or_clear_flags(service, tmp_path):
    measure(service, range(1, 12))
    partition_dir = tmp_path / "drop/dropped_at=1/archive_id=1"
    partition_dir.mkdir(parents=True)
    (partition_dir / "tests.csv").write_text("1,a,a,b,1,k\n")
    drop_folder = DropFolder(str(tmp_path / "drop"))
    assert forecasting.run_hourly(
        service, drop_folder, "run", mode="catchuponly"
    ).isEmpty()
    assert values(service.read(MEASUREMENTS), "is_new") == [(True,)] * 11
    with pytest.raises(ValueError, match="unknown archives"):
        forecasting.run_hourly(service, drop_folder, "run", archives=["latency"])


def test_rows_with_null_block_form_separate_series(service, tiny_slices):
    append_rows(
        service,
        tables.GROUPS_REGISTRY,
        [(2, "partial", f"IF(unix_time = {START}, 0, NULL)", 0)],
    )
    append_rows(service, tables.MODELS_REGISTRY, [(2, "smooth", 1, 2, 1, 4)])
    null_block_sets = list_registered_sets(service)[1:]
    index_frontiers(service)
    for run_id, row_numbers in (("first", range(1, 13)), ("second", [13])):
        measure(service, row_numbers)
        forecasts = forecasting.roll(service, run_id, null_block_sets)
    assert values(
        forecasts.filter("seq = 1"), "block", "origin_id", "measurement_id"
    ) == [(None, 12, 13)]
    assert read_live_forecasts(service).filter("is_new").count() == 3
    states = state.series_states(load_series(service, null_block_sets))
    assert values(states, "block", "n_rows", "frontier_id") == [
        (None, 12, 13),
        (0, 1, None),
    ]


def test_local_hour_stays_one_series_across_dst_transition(service):
    append_rows(
        service,
        tables.GROUPS_REGISTRY,
        [(2, "byHour", "HOUR(FROM_UNIXTIME(unix_time))", 2)],
    )
    append_rows(service, tables.MODELS_REGISTRY, [(2, "smooth", 1, 2, 1, 4)])
    zone = "America/Chicago"

    def append_9am_measurements(days):
        times = {
            day: datetime(2024, 3, day, 9, tzinfo=ZoneInfo(zone)).timestamp()
            for day in days
        }
        measurements = [
            (day, 1, int(time), 1, 1, 2, 1e6, "k", True) for day, time in times.items()
        ]
        append_rows(service, MEASUREMENTS, measurements)

    def collect_first_matches(forecasts):
        return values(
            forecasts.filter("set_id = 2 AND seq = 1"),
            "block",
            "origin_id",
            "measurement_id",
        )

    append_9am_measurements(range(5, 16))
    index_frontiers(service)
    assert collect_first_matches(forecasting.roll(service, "in UTC")) == []
    for _ in range(2):
        assert collect_first_matches(forecasting.rebuild_forecasts(service, zone)) == [
            (9, 14, 15)
        ]
        assert (
            read_live_forecasts(service).count(),
            service.read(FORECAST_MAP).count(),
        ) == (8, 2)
    append_9am_measurements([16])
    assert collect_first_matches(forecasting.generate(service, "local", zone=zone)) == [
        (9, 15, 16)
    ]
    with pytest.raises(Exception, match="Nowhere/Land"):
        forecasting.roll(service, "lost", zone="Nowhere/Land")


@parametrize_queries(queries.generate_forecasts, queries.hourly_run)
def test_runs_match_reference_sql_except_for_ets_values(
    result, warehouse, snapshot, query
):
    sql, path_columns = {
        queries.generate_forecasts: (
            forecasting_sql.ENABLED_SET_FORECASTS,
            ("src_id", "dst_id"),
        ),
        queries.hourly_run: (
            forecasting_sql.FORECASTS_AFTER_INGEST,
            ("src_ip", "dst_ip"),
        ),
    }[query]

    def sort_by_key(table):
        sort_columns = ("set_id", *path_columns, "block", "seq")
        return sorted(
            to_records(table), key=lambda row: [row[name] for name in sort_columns]
        )

    warehouse.adopt(snapshot)
    ets_set_ids = {
        forecast_set.set_id
        for forecast_set in list_registered_sets(warehouse)
        if forecast_set.model_name == "ets"
    }
    actual = sort_by_key(result)
    expected = sort_by_key(run_sql(snapshot, sql))
    for row, expected_row in zip(actual, expected, strict=True):
        if row["set_id"] in ets_set_ids and expected_row["fcast"] is None:
            assert row["fcast"] >= 0
            row["fcast"] = None
    assert_results_equal(actual, expected)


def test_frontier_index_stays_consistent_and_avoids_scanning_links(
    warehouse, awkward_snapshot
):
    warehouse.adopt(awkward_snapshot)
    index_frontiers(warehouse)
    forecasting.settle_pending(warehouse)
    for run_id, drain in (("step", False), ("drain", True)):
        forecasting.roll(warehouse, run_id, model="mean", mode="catchup", drain=drain)
        indexed = load_series(warehouse)
        unindexed = replace(indexed, frontier_index=None)
        assert_results_equal(indexed.frontiers(), to_records(unindexed.frontiers()))
    assert len(warehouse.folders(TALLIES, [1])) == 3, "rebuilt every time"
    assert not any(
        "/forecast" in file for file in state.series_phases(indexed).inputFiles()
    )


def test_settle_pending_does_not_duplicate_links(warehouse, given_snapshot):
    warehouse.adopt(given_snapshot)
    link_columns = ("forecast_id", "measurement_id")
    links_before = values(warehouse.read(FORECAST_MAP), *link_columns)
    ids_before = values(read_live_forecasts(warehouse), "forecast_id")
    with stopped_at(FORECAST_MAP):
        forecasting.settle_pending(warehouse)
    result = forecasting.settle_pending(warehouse)

    links = warehouse.read(FORECAST_MAP)
    matches = values(result.filter("NOT is_new"), *link_columns)
    assert values(links, *link_columns) == sorted({*links_before, *matches})
    assert links.select("map_id").distinct().count() == links.count()
    forecasts = read_live_forecasts(warehouse)
    assert values(forecasts, "forecast_id") == ids_before
    assert_results_equal(
        forecasts.filter("is_new"), result.filter("is_new").select(forecasts.columns)
    )


def test_incremental_merge_matches_full_rebuild(spark, warehouse, awkward_snapshot):
    warehouse.adopt(awkward_snapshot)
    backfill.initialize_history(warehouse, "smooth")
    changes = backfill.merge_new_rows(warehouse, "smooth")
    assert set(values(changes, "change_kind")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert backfill.merge_new_rows(warehouse, "smooth").isEmpty()

    for _ in range(2):
        backfill.rebuild(warehouse, "smooth", groups={"byTime": "0"})
    merged = warehouse.read(backfill.PATH_HISTORY).drop("window_start_id")
    assert_results_equal(
        merged, warehouse.read(backfill.BACKFILL).select(*merged.columns)
    )
    assert warehouse.read(backfill.BACKFILL_MAP).count() == merged.dropna().count()


def test_denormalization_accounts_for_all_forecasts_and_links(
    warehouse, awkward_snapshot
):
    warehouse.adopt(awkward_snapshot)
    denormalized = maintenance.denormalize_forecast_store(warehouse)
    dropped = warehouse.read(maintenance.DROPPED_FORECASTS)
    assert (
        denormalized.count() + dropped.count() == read_live_forecasts(warehouse).count()
    )
    used_links = denormalized.filter("NOT is_new")
    unused_links = warehouse.read(maintenance.UNUSED_LINKS)
    assert (
        used_links.count() + unused_links.count()
        == warehouse.read(FORECAST_MAP).count()
    )


@parametrize_queries(backfill_queries.rebuild_at_hourly_cadence)
def test_hourly_cadence_rebuild_matches_sequential_replay(result, snapshot):
    expected = []
    for rows in load_ordered_series(snapshot).values():
        frontier, run_time = 10, 2700
        while frontier < len(rows):
            run_time += 3600 * max(0, -((run_time - rows[frontier][0]) // 3600))
            available_rows = [
                row for row in rows[frontier : frontier + 4] if row[0] <= run_time
            ]
            history = [y for _, _, y in rows[frontier - 10 : frontier]]
            expected += [
                (
                    row[1],
                    run_time,
                    rows[frontier - 1][1],
                    seq,
                    smooth(history[seq - 1 :]),
                )
                for seq, row in enumerate(available_rows, 1)
            ]
            frontier, run_time = frontier + len(available_rows), run_time + 3600
    columns = ("measurement_id", "run_time", "origin_id", "seq", "fcast")
    assert values(result, *columns) == sorted(expected)
