"""Test that jobs on tables above the broadcast threshold limit shuffles and give equal results."""

from pathlib import Path

import pytest

from pathcast.operators import frames, nodes, tallies
from pathcast.operators.ordered import SLICE_ROWS_SETTING
from pathcast.operators.sets import ForecastSet, SetSeries
from pathcast.plans import forecasting, ingest
from pathcast.plans.maintenance import expire_forecasts
from pathcast.plans.series import index_frontiers
from pathcast.sources import tables
from pathcast.terms import Mode
from tests.support import frame, setting, spark_work, append_rows, values

N_ROWS = 6000
SETS = [
    ForecastSet(set_id, "smooth", 1, clause)
    for set_id, clause in enumerate(("0", "0", "unix_time DIV 86400 % 2"), 1)
]


def use_broadcast_threshold(spark, threshold):
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", str(threshold))


def collect_all_columns(df):
    return values(df, *sorted(df.columns))


@pytest.fixture
def measurements(spark):
    """Return one measurement per day for each of 100 paths."""
    return spark.range(N_ROWS, numPartitions=4).selectExpr(
        "id + 1 AS measurement_id",
        "1L AS archive_id",
        "id DIV 100 * 86400 AS unix_time",
        "id % 5 AS mon_id",
        "id % 100 AS src_id",
        "id % 10 AS dst_id",
        "double(id) AS measure",
        "'k' AS mkey",
        "false AS is_new",
    )


def build_set_series(measurements):
    spark = measurements.sparkSession
    forecast_tables = (tables.FORECASTS, tables.FORECAST_MAP)
    return SetSeries(
        measurements, *(frame(spark, table.ddl, []) for table in forecast_tables), SETS
    )


def test_frames_and_tallies_shuffle_each_row_once_across_sets(spark, measurements):
    series = build_set_series(measurements)
    due = frames.find_due_series(series, Mode.CATCHUP)
    for job in (
        lambda: frames.build_next_frames(series, *due),
        lambda: tallies.tally_measurements(series, 10),
    ):
        with use_broadcast_threshold(spark, -1), spark_work(spark) as metrics:
            actual = collect_all_columns(job())
        assert len(actual) == 400 and actual == collect_all_columns(job())
        assert metrics.rows_shuffled < 1.2 * N_ROWS


def test_frames_and_tallies_handle_skewed_and_null_path_keys(spark, measurements):
    path_exprs = (
        "CASE WHEN src_id > 50 THEN 99 WHEN src_id > 0 THEN src_id END src_id",
        "0L dst_id",
    )
    series = build_set_series(
        measurements.selectExpr("* EXCEPT (src_id, dst_id)", *path_exprs)
    )
    due = frames.find_due_series(series, Mode.CATCHUP)
    for job in (
        lambda: frames.build_next_frames(series, *due),
        lambda: tallies.tally_measurements(series, 10),
    ):
        with use_broadcast_threshold(spark, -1), setting(
            spark, SLICE_ROWS_SETTING, "500"
        ):
            actual = collect_all_columns(job())
        assert actual and actual == collect_all_columns(job())


def test_node_lookup_shuffles_rows_once_for_all_three_roles(spark, measurements):
    nodes_df = frame(spark, tables.NODES.ddl, [(n, 1, f"Host{n}") for n in range(90)])
    ids_df = measurements.selectExpr("* EXCEPT (mon_id)", "nullif(mon_id, 3) AS mon_id")
    address_exprs = (f"' HOST' || {role}_id AS {role}_ip" for role in nodes.ROLES)
    addresses_df = ids_df.selectExpr("archive_id", "unix_time", "mkey", *address_exprs)
    for lookup, input_df in (
        (nodes.with_addresses, ids_df),
        (nodes.with_node_ids, addresses_df),
    ):
        with use_broadcast_threshold(spark, -1), spark_work(spark) as metrics:
            actual = collect_all_columns(lookup(input_df, nodes_df))
        assert len(actual) == N_ROWS and actual == collect_all_columns(
            lookup(input_df, nodes_df)
        )
        assert metrics.rows_shuffled < 1.5 * N_ROWS


def test_mark_processed_does_not_shuffle(spark, warehouse, measurements):
    new_df = measurements.selectExpr("* EXCEPT (is_new)", "true AS is_new")
    warehouse.append(tables.MEASUREMENTS, new_df.filter("measurement_id <= 300"))
    with spark_work(spark) as metrics:
        forecasting.mark_processed(warehouse, [1])
    processed_df = warehouse.read(tables.MEASUREMENTS, tables.OLD_ROWS)
    assert (
        metrics.rows_shuffled,
        processed_df.count(),
        len(processed_df.inputFiles()),
    ) == (0, 300, 3)


def test_draining_backlog_limits_shuffle_and_leaves_no_scratch_files(
    spark, warehouse, measurements
):
    warehouse.append(tables.MEASUREMENTS, measurements)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    files_before = set(scratch_dir.rglob("part-*"))
    with use_broadcast_threshold(spark, -1), spark_work(spark) as metrics:
        forecasts = forecasting.roll(
            warehouse, "all", SETS, mode=Mode.CATCHUP, drain=True
        )
    assert forecasts.filter("NOT is_new").count() == 100 * (50 + 50 + 2 * 20)
    assert set(scratch_dir.rglob("part-*")) <= files_before
    assert metrics.rows_shuffled < 8 * N_ROWS


def test_ingest_shuffles_rows_only_to_assign_ids_and_encode_nodes(spark, warehouse):
    def generate_lines(start, end):
        # Synthetic data: long incompressible keys, with every 50th measurement delivered twice.
        time_expr = "id - IF(id % 50 = 1, 1, 0)"
        mkey_expr = " || ".join(
            f"sha2(string({time_expr}) || '/{n}', 512)" for n in range(8)
        )
        return spark.range(start, end).selectExpr(
            "id AS line_id",
            "1L AS archive_id",
            "TIMESTAMP_NTZ '2024-01-01' AS dropped_at",
            f"concat({time_expr}, ',a,b,c,', id, ',', {mkey_expr}) AS line_text",
        )

    ingest.stage_lines(warehouse, generate_lines(0, 100))
    ingest.archive_staged_rows(warehouse)
    with use_broadcast_threshold(spark, -1), setting(spark, SLICE_ROWS_SETTING, "500"):
        with spark_work(spark) as metrics:
            ingest.stage_lines(warehouse, generate_lines(50, 3000))
            added = ingest.archive_staged_rows(warehouse)
    times = [n for n in range(100, 3000) if n % 50 != 1]
    expected = [
        (measurement_id, time, float(time))
        for measurement_id, time in enumerate(times, 99)
    ]
    assert values(added, "measurement_id", "unix_time", "measure") == expected
    assert metrics.bytes_shuffled < 3 * 1024 * len(times)


@pytest.fixture
def linked(service, measurements):
    """Return a warehouse where one path has settled forecasts for its 11th to 14th measurements."""
    service.append(tables.MEASUREMENTS, measurements)
    seqs = range(1, 5)
    append_rows(
        service,
        tables.FORECASTS,
        [(n, 1, 1.0, 0, 0, None, 0, False, 10, n) for n in seqs],
    )
    append_rows(service, tables.FORECAST_MAP, [(n, 901 + 100 * n, n) for n in seqs])
    return service


def test_index_build_excludes_unlinked_rows_from_join(spark, linked):
    with use_broadcast_threshold(spark, -1), spark_work(spark) as metrics:
        frontiers = index_frontiers(linked)
    assert values(frontiers, "frontier_id", "n_matched") == [(1301, 4)]
    assert metrics.rows_shuffled < 1.2 * N_ROWS


def test_expiry_updates_index_without_reshuffling_archive(spark, linked):
    index_frontiers(linked)
    with use_broadcast_threshold(spark, -1), spark_work(spark) as metrics:
        expire_forecasts(linked, cutoff=12 * 86_400)
    assert values(index_frontiers(linked), "frontier_id", "n_matched") == [(1301, 2)]
    assert metrics.rows_shuffled < 1.2 * N_ROWS
