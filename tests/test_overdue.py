"""Tests that timers report each overdue forecast exactly once across batches and restarts."""

from functools import partial

import pytest

from pathcast.operators.archive import to_model_input
from pathcast.queries import streams, streams_sql
from pathcast.sources.tables import MEASUREMENTS
from pathcast.streaming.overdue import OVERDUE_FORECASTS, overdue_job, downsample_rows
from pathcast.streaming.replay import replay_rows
from tests.support import (
    assert_results_equal,
    frame,
    load_ordered_series,
    reopen_warehouse,
    run_sql,
    smooth,
    stopped_at,
    values,
)


@pytest.fixture
def after(spark, warehouse, tmp_path):
    """Return a function that resumes the job on new rows and returns all alerts so far.

    Each row is a ``(src_id, time, value)`` tuple.
    """
    input_dir = str(tmp_path / "inbox")
    ids = iter(range(1, 1000))

    def resume_job(*rows, lateness=0):
        measurements = [
            (next(ids), 1, time, 0, src_id, 0, value) for src_id, time, value in rows
        ]
        frame(spark, MEASUREMENTS.ddl, measurements).write.mode("append").parquet(
            input_dir
        )
        stream_df = spark.readStream.schema(MEASUREMENTS.ddl).parquet(input_dir)
        overdue_job(
            reopen_warehouse(warehouse),
            stream_df,
            silence=100,
            base=2,
            lateness=lateness,
        ).drain()
        return values(
            warehouse.read(OVERDUE_FORECASTS),
            "src_id",
            "origin_id",
            "due_time",
            "fcast",
        )

    return resume_job


def max_state_history_size(warehouse):
    state_df = warehouse.spark.read.format("statestore").load(
        f"{warehouse.root}/_streams/overdue"
    )
    return state_df.selectExpr("max(size(value.groupState.history))").first()[0]


def test_inactive_path_is_reported_once_across_restarts(warehouse, after):
    assert (
        after((1, 0, 8.0), (1, 0, None), (2, 0, 2.0), (2, 0, 4.0), (3, 100, 1.0)) == []
    )
    assert after((2, 100, 6.0)) == []
    with stopped_at(OVERDUE_FORECASTS):
        after((4, 101, 1.0))
    first_alert = (1, 2, 100, 4.0)
    assert after() == [first_alert]
    assert after((1, 150, 2.0), (1, 900, 2.0)) == [
        first_alert,
        (1, 8, 250, 1.0),
        (2, 6, 200, 5.0),
    ]
    assert max_state_history_size(warehouse) == 2


def test_late_row_closes_gap_or_updates_forecast_history(warehouse, after):
    run_with_lateness = partial(after, lateness=250)
    dense_rows = [(3, time, 1.0) for time in range(1000, 1301)]
    sparse_rows = (
        (1, 1000, 2.0),
        (1, 1010, 2.0),
        (1, 1200, 4.0),
        (2, 1000, 8.0),
        (2, 1090, 2.0),
    )
    assert run_with_lateness(*sparse_rows, *dense_rows) == []
    assert max_state_history_size(warehouse) <= 4 * 3
    alerts = run_with_lateness((1, 1100, 8.0), (2, 1050, 4.0), (3, 1551, 1.0))
    assert [alert[2:] for alert in alerts] == [(1300, 6.0), (1190, 3.0)]
    assert run_with_lateness((2, 1100, 9.0)) == alerts


@pytest.mark.parametrize("lateness", [0, 20_000])
def test_alerts_match_python_reference(spark, warehouse, awkward_snapshot, lateness):
    series = load_ordered_series(awkward_snapshot)
    timeout = 1000
    max_time = max(rows[-1][0] for rows in series.values())
    expected = [
        (rows[i][1], smooth([value for *_, value in rows[i - 9 : i + 1]]))
        for rows in series.values()
        for i in range(9, len(rows))
        if min([*rows, (max_time,)][i + 1][0], max_time - lateness)
        > rows[i][0] + timeout
    ]
    job_factory = partial(overdue_job, warehouse, silence=timeout, lateness=lateness)
    arrival_expr = (
        f"unix_time + pmod(xxhash64(measurement_id), {lateness + 1}) AS arrival"
    )
    delayed_df = MEASUREMENTS.snapshot(spark, awkward_snapshot).selectExpr(
        "*", arrival_expr
    )
    replay_rows(delayed_df, "arrival", job_factory, waves=3)
    assert expected
    assert values(warehouse.read(OVERDUE_FORECASTS), "origin_id", "fcast") == sorted(
        expected
    )


def test_alerts_match_batch_query_for_paths_within_allowed_lateness(
    spark, given_snapshot
):
    lateness = 3 * 86_400
    path_cols = ("archive_id", "src_id", "dst_id")
    too_late_sql = f"""FROM measurements
                   QUALIFY unix_time + {lateness} < max(unix_time) OVER (ORDER BY measurement_id)"""
    finalized_sql = f"""FROM ({streams_sql.OVERDUE_FORECASTS})
                  WHERE due_time + {lateness} < (SELECT max(unix_time) FROM measurements)"""
    late_paths = set(values(run_sql(given_snapshot, too_late_sql), *path_cols))
    alerts = streams.stream_overdue_with_lateness(spark, given_snapshot).toArrow()
    actual, expected = (
        [
            row
            for row in table.to_pylist()
            if tuple(row[name] for name in path_cols) not in late_paths
        ]
        for table in (alerts, run_sql(given_snapshot, finalized_sql))
    )
    assert expected and len(alerts["origin_id"].unique()) == len(alerts)
    assert_results_equal(actual, expected)


def test_hot_path_is_downsampled_before_shuffle(spark):
    path_exprs = (f"1L AS {name}" for name in ("src_id", "dst_id", "archive_id"))
    df = spark.range(300_000, numPartitions=2)
    df = df.selectExpr(
        *path_exprs, "id AS measurement_id", "id % 3000 AS unix_time", "1D AS measure"
    )
    assert downsample_rows(to_model_input(df), silence=1000).count() == 2 * 3 * 11


def test_downsampling_emits_sparse_paths_without_buffering_whole_partition(
    spark, monkeypatch
):
    path_exprs = ("id AS src_id", "1L AS dst_id", "1L AS archive_id")
    df = spark.range(10_000).selectExpr(
        *path_exprs, "id measurement_id", "0L unix_time", "1D measure"
    )
    batch, n_read, n_emitted = df.toPandas(), 0, 0

    def generate_batches():
        nonlocal n_read
        while n_read < 500_000:
            n_read += len(batch)
            yield batch.assign(src_id=batch.src_id + n_read)

    monkeypatch.setattr(
        type(df), "mapInPandas", lambda _df, func, _schema: func(generate_batches())
    )
    for output_batch in downsample_rows(df, silence=1000):
        assert n_read - n_emitted <= 110_000
        n_emitted += len(output_batch)
    assert n_emitted == 500_000
