"""Test that streaming output is independent of batch boundaries, failures and batch replays."""

import os
from collections import Counter, defaultdict
from functools import partial

import pytest

from pathcast.models.named import BUILT_IN_MODELS
from pathcast.plans import forecasting
from pathcast.queries import streams as queries
from pathcast.queries import streams_sql
from pathcast.queries.snapshot import open_snapshot
from pathcast.sources import tables
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.tables import (
    DROP_LINES,
    FORECAST_MAP,
    FORECASTS,
    MEASUREMENTS,
    NODES,
    STAGED_ROWS,
)
from pathcast.streaming import forecasts, intake
from pathcast.streaming.replay import replay_lines, replay_rows
from pathcast.terms import TEST_KEY
from tests.support import (
    assert_results_equal,
    parametrize_queries,
    frame,
    load_ordered_series,
    to_records,
    reopen_warehouse,
    run_sql,
    smooth,
    stopped_at,
    append_rows,
    values,
)


def reference_rolling_forecasts(data_dir):
    expected = []
    for (archive_id, src_id, dst_id), rows in load_ordered_series(data_dir).items():
        path, history = {
            "archive_id": archive_id,
            "src_id": src_id,
            "dst_id": dst_id,
        }, []
        for time, row_id, actual in sorted(rows, key=lambda row: row[1]):
            if len(history) == 10 and history[-1][0] <= time:
                fcast = smooth([value for _, _, value in history])
                forecast = {
                    "origin_id": history[-1][1],
                    "fcast": fcast,
                    "actual": actual,
                }
                expected.append({"measurement_id": row_id, **path, **forecast})
            history = sorted([*history, (time, row_id, actual)])[-10:]
    return expected


@parametrize_queries(queries.stream_roll)
def test_rolling_forecasts_match_row_by_row_reference(result, snapshot):
    assert_results_equal(result, reference_rolling_forecasts(snapshot))


def test_rolling_forecasts_are_independent_of_batch_boundaries(
    warehouse, awkward_snapshot
):
    df = MEASUREMENTS.snapshot(warehouse.spark, awkward_snapshot)
    replay_rows(df, "measurement_id", partial(forecasts.roll_job, warehouse), waves=4)
    assert_results_equal(
        warehouse.read(forecasts.ROLLED_FORECASTS),
        reference_rolling_forecasts(awkward_snapshot),
    )


def test_served_forecasts_are_independent_of_arrival_order(warehouse, awkward_snapshot):
    df = MEASUREMENTS.snapshot(warehouse.spark, awkward_snapshot)
    hashed_df = df.selectExpr("*", "hash(measurement_id) AS lot")
    replay_rows(hashed_df, "lot", partial(forecasts.serving_job, warehouse), waves=3)
    expected = run_sql(awkward_snapshot, streams_sql.LATEST_HOURLY_FORECASTS)
    assert_results_equal(warehouse.read(forecasts.SERVED_FORECASTS), expected)


def test_batch_is_applied_exactly_once_after_failure_or_replay(
    spark, warehouse, awkward_snapshot, tmp_path
):
    drop = DropFolder(str(tmp_path / "drop"), numbered=True)
    intake.dedup_job(warehouse, drop).drain()
    drop.deliver(DROP_LINES.snapshot(spark, awkward_snapshot))
    with stopped_at(intake.FIRST_DELIVERIES):
        intake.dedup_job(warehouse, drop).drain()
    assert not warehouse.exists(intake.DELIVERY_COUNTS)

    job = intake.dedup_job(reopen_warehouse(warehouse), drop)
    job.drain()
    job.handle_once(drop.read(spark), batch_id=0)
    expected = run_sql(awkward_snapshot, streams_sql.FIRST_DELIVERIES)
    assert_results_equal(
        intake.read_delivered_tests(warehouse).select(*expected.column_names), expected
    )


@parametrize_queries(queries.stream_dedup_with_delay)
def test_bounded_dedup_emits_each_on_time_measurement_once(result, snapshot):
    keys_by_on_time = defaultdict(set)
    for row in to_records(run_sql(snapshot, streams_sql.TEST_LATENESS)):
        keys_by_on_time[row["punctual"]].add(tuple(row[name] for name in TEST_KEY))
    emitted = values(result, *TEST_KEY)
    assert len(emitted) == len(set(emitted))
    assert (
        keys_by_on_time[True]
        <= set(emitted)
        <= keys_by_on_time[True] | keys_by_on_time[False]
    )


def test_bounded_dedup_evicts_expired_state(spark, warehouse):
    lines = spark.range(200).selectExpr(
        "id AS line_id",
        "1L AS archive_id",
        "make_timestamp_ntz(2024, 1, 1, id DIV 50, 0, 0) AS dropped_at",
        "concat(id % 150 * 3600, ',a,b,c,1,k') AS line_text",
    )
    replay_lines(lines, partial(intake.bounded_dedup_job, warehouse), waves=3)
    emitted = values(warehouse.read(intake.RECENT_TESTS), "unix_time")
    assert emitted == [(hour * 3600,) for hour in range(150)]
    state = spark.read.format("statestore").load(
        f"{warehouse.root}/_streams/bounded_dedup"
    )
    assert state.count() <= 6


@parametrize_queries(queries.stream_node_discovery)
def test_discovered_nodes_have_unique_ids_and_match_reference_sql(
    spark, result, snapshot
):
    discovered = to_records(result)
    stored_ids = {
        node_id for (node_id,) in values(NODES.snapshot(spark, snapshot), "node_id")
    }
    assert len({row["node_id"] for row in discovered} - {None}) == len(discovered)
    assert all((row["node_id"] in stored_ids) == row["known"] for row in discovered)
    masked_rows = [
        row if row["known"] else row | {"node_id": None} for row in discovered
    ]
    assert_results_equal(masked_rows, run_sql(snapshot, streams_sql.ADDRESS_ACTIVITY))


def test_discovered_node_id_is_stable_across_batches(spark, warehouse):
    staged_df = frame(
        spark, STAGED_ROWS.ddl, [(1, 1, 10, "z", "z", "z"), (2, 1, 20, "a", "Z ", "")]
    )
    replay_rows(staged_df, "staging_id", partial(intake.node_discovery_job, warehouse))
    nodes = values(
        intake.ACTIVE_NODES.read(warehouse), "node_id", "node_ip", "n_as_source"
    )
    assert nodes == [(1, "z", 2), (2, "a", 0)]


@pytest.fixture
def two_deliveries(spark, awkward_snapshot):
    lines = DROP_LINES.snapshot(spark, awkward_snapshot)
    return lines.filter("hour(dropped_at) < 3"), lines.filter("hour(dropped_at) >= 3")


def test_streaming_service_matches_hourly_batch_runs(
    spark, awkward_snapshot, two_deliveries, tmp_path
):
    stream_warehouse, batch_warehouse = (
        open_snapshot(spark, awkward_snapshot) for _ in range(2)
    )
    stream_drop, batch_drop = (
        DropFolder(str(tmp_path / name)) for name in ("streamed", "scheduled")
    )
    for batch_id, lines in enumerate(two_deliveries):
        stream_drop.deliver(lines)
        batch_drop.deliver(lines)
        if batch_id:
            with stopped_at(FORECAST_MAP):
                intake.service_job(stream_warehouse, stream_drop).drain()
            stream_warehouse = reopen_warehouse(stream_warehouse)
        intake.service_job(stream_warehouse, stream_drop).drain()
        forecasting.run_hourly(batch_warehouse, batch_drop, f"batch-{batch_id}")
    for table in (STAGED_ROWS, NODES, MEASUREMENTS, FORECASTS, FORECAST_MAP):
        assert_results_equal(stream_warehouse.read(table), batch_warehouse.read(table))


@parametrize_queries(queries.stream_hourly_run)
def test_service_query_emits_complete_steps_per_batch(result):
    rows_per_step = Counter(
        values(result, "run_id", "set_id", "src_ip", "dst_ip", "block")
    )
    assert {(step[0], n) for step, n in rows_per_step.items()} == {
        ("batch-0", 4),
        ("batch-1", 4),
    }
    for row in to_records(result):
        assert (
            row["fcast"] >= 0
            if row["model_name"] in BUILT_IN_MODELS
            else row["fcast"] is None
        )
        assert row["matched_time"] is None or row["matched_time"] >= row["origin_time"]


def test_batch_writes_state_only_for_updated_paths(spark, warehouse):
    df = frame(
        spark, MEASUREMENTS.ddl, [(n, 1, n, 1, 1, n % 5, 1.0) for n in range(51)]
    )
    job = forecasts.roll_job(warehouse, None)
    job.handle_once(df.filter("measurement_id < 50"), 0)
    job.handle_once(df.filter("measurement_id = 50"), 1)
    written = spark.read.parquet(warehouse.folders(forecasts.PATH_TAILS.table)[-1])
    assert values(written, "dst_id") == [(0,)]
    assert values(warehouse.read(forecasts.ROLLED_FORECASTS), "origin_id") == [(45,)]


def test_ingest_keeps_first_delivery_regardless_of_file_mtime(warehouse, tmp_path):
    for dropped_at in (1, 2):
        file = tmp_path / f"drop/dropped_at={dropped_at}/archive_id=1/tests.csv"
        file.parent.mkdir(parents=True)
        file.write_text(f"5,a,b,c,{dropped_at},k\n")
        os.utime(file, (0, file.stat().st_mtime - 60 * dropped_at))
    drop = DropFolder(str(tmp_path / "drop"))
    with stopped_at(MEASUREMENTS):
        intake.ingest_job(warehouse, drop).drain()
    intake.ingest_job(reopen_warehouse(warehouse), drop).drain()
    assert values(warehouse.read(MEASUREMENTS), "measurement_id", "measure") == [
        (1, 1.0)
    ]
    assert warehouse.read(NODES).count() == 3


@pytest.mark.parametrize("batches", [[[0, 1, 2]], [[0], [1, 2]], [[1, 2], [0]]])
def test_clause_failing_in_one_batch_excludes_set_from_all_batches(
    spark, warehouse, batches
):
    append_rows(warehouse, tables.STATUSES, [(1, "Enabled")])
    append_rows(warehouse, tables.ARCHIVES_REGISTRY, [(1, "throughput", 1)])
    append_rows(
        warehouse,
        tables.GROUPS_REGISTRY,
        [(1, "a", "0", 0), (2, "b", "100 DIV unix_time", 0)],
    )
    append_rows(
        warehouse, tables.MODELS_REGISTRY, [(n, "mean", 1, n, 1, 1) for n in (1, 2)]
    )
    job = forecasts.lateness_job(warehouse, None)
    for batch_id, times in enumerate(batches):
        staged_rows = [(time, 1, time, "a", "b", "c", "k") for time in times]
        job.handle_once(frame(spark, STAGED_ROWS.ddl, staged_rows), batch_id)
    labelled = forecasts.labelled_arrivals(warehouse)
    assert values(labelled, "set_id", "staging_id") == [(1, 0), (1, 1), (1, 2)]


@pytest.mark.parametrize(
    ("make_job", "source", "outputs"),
    [
        (
            forecasts.roll_job,
            MEASUREMENTS,
            [forecasts.ROLLED_FORECASTS, forecasts.PATH_TAILS.table],
        ),
        (forecasts.serving_job, MEASUREMENTS, [forecasts.SERVED_FORECASTS]),
        (forecasts.lateness_job, STAGED_ROWS, [forecasts.LABELLED_ARRIVALS]),
        (forecasts.accuracy_job, FORECAST_MAP, [forecasts.DAILY_ERRORS]),
        (intake.node_discovery_job, STAGED_ROWS, [intake.ACTIVE_NODES.table]),
        (intake.bounded_dedup_job, DROP_LINES, [intake.RECENT_TESTS]),
    ],
)
def test_mid_batch_failure_commits_nothing_and_recovers_on_restart(
    spark, given_snapshot, tmp_path, make_job, source, outputs
):
    df = source.snapshot(spark, given_snapshot)
    if source is DROP_LINES:
        stream_input = DropFolder(str(tmp_path), numbered=True)
        stream_input.deliver(df.filter("hour(dropped_at) = 0"))
    else:
        df.write.mode("append").parquet(str(tmp_path))
        stream_input = spark.readStream.schema(df.schema).parquet(str(tmp_path))
    baseline, resumed = (open_snapshot(spark, given_snapshot) for _ in range(2))
    with stopped_at(outputs[-1]):
        make_job(resumed, stream_input).drain()
    assert not resumed.exists(outputs[0])
    for warehouse in (baseline, resumed):
        make_job(warehouse, stream_input).drain()
    assert not baseline.read(outputs[0]).isEmpty()
    assert_results_equal(resumed.read(outputs[0]), baseline.read(outputs[0]))
