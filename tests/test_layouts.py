"""Tests for clustered and bucketed table copies: data skipping, shuffles and consistency."""

import re

import pytest
from pyspark.sql import functions as F

from pathcast.operators.lookup import with_measurement
from pathcast.operators.zorder import sort_by_z_order
from pathcast.plans import forecasting, ingest, layouts, reports
from pathcast.plans.maintenance import expire_forecasts
from pathcast.plans.series import load_series
from pathcast.queries import reports_sql, series_sql
from pathcast.queries.snapshot import NOW
from pathcast.sources.tables import FORECAST_MAP, MEASUREMENTS, NODES
from tests.support import (
    assert_results_equal,
    collect_plan_metrics,
    leave,
    plan_of,
    reopen_warehouse,
    run_sql,
    setting,
    stopped_at,
    append_rows,
    values,
)
from tests.test_series_index import CHRONOLOGICAL_SET, TODAY, measure

N_ROWS = 200_000


def generate_skewed_mesh(spark, n_rows):
    """Generate measurements among 500 hosts with sparse IDs, a third of them on one path."""
    host_expr = "IF(id % 3 = 0, {0}, bigint(pow(pmod(hash(id, {0}), 500), 6)))"
    return spark.range(n_rows).selectExpr(
        "id + 1 AS measurement_id",
        "1L AS archive_id",
        "id % 86400 AS unix_time",
        "0L AS mon_id",
        f"{host_expr.format(1)} AS src_id",
        f"{host_expr.format(64)} AS dst_id",
        "1D AS measure",
        "'k' AS mkey",
        "false AS is_new",
    )


def test_lookup_by_source_or_destination_skips_most_row_groups(spark, warehouse):
    measurements_df = warehouse.append(
        MEASUREMENTS, generate_skewed_mesh(spark, N_ROWS)
    )
    append_rows(
        warehouse,
        NODES,
        [(300**6, 1, " Host.A ", None), (1, 1, "busy", "busy.example")],
    )
    layouts.cluster_by_host(warehouse, group_rows=500)
    for id_col, role in (("src_id", "sources"), ("dst_id", "destinations")):
        result_df = layouts.read_host_measurements(
            warehouse, **{role: ["HOST.a", "host.a", "unknown"]}
        )
        (scan,) = (
            metrics
            for node, metrics in collect_plan_metrics(result_df)
            if "Scan parquet [meas" in node
        )
        expected_df = measurements_df.where(F.col(id_col) == 300**6)
        assert values(result_df, "measurement_id") == values(
            expected_df, "measurement_id"
        )
        assert expected_df.count() < scan["numOutputRows"] < N_ROWS / 8


def test_z_order_spreads_skewed_path_across_partitions(spark):
    with (
        setting(spark, "spark.sql.shuffle.partitions", "12"),
        setting(spark, "spark.sql.adaptive.enabled", "false"),
    ):
        clustered_df = sort_by_z_order(
            generate_skewed_mesh(spark, 24_000),
            ["src_id", "dst_id"],
            ["measurement_id"],
        )
        partition_ids = clustered_df.select(
            F.spark_partition_id().alias("task")
        ).toPandas()["task"]
    assert len(partition_ids) == 24_000 and partition_ids.value_counts().max() < 3000


def test_host_lookup_includes_later_loads_and_externally_written_rows(warehouse, drop):
    assert layouts.read_host_measurements(warehouse, ["a"]).isEmpty()
    assert layouts.read_host_measurements(warehouse).isEmpty()
    leave(drop, "5,m,a,a,NULL,k\n6,m,b,a,1,k\n7,a,b,c,1,k\n")
    ingest.ingest(warehouse, drop)
    forecasting.mark_processed(warehouse, [1])
    assert layouts.MEASUREMENTS_BY_HOST.read(warehouse).count() == 3
    result_df = layouts.read_host_measurements(warehouse, ["A"], ["a"])
    expected = [(5, "destination", "a"), (5, "source", "a"), (6, "destination", "b")]
    assert values(result_df, "unix_time", "host_role", "peer_name") == expected

    append_rows(warehouse, MEASUREMENTS, [(99, 1, 8, 0, 1, 0, None, "k", False)])
    result_df = layouts.read_host_measurements(warehouse, sources=["a"], since=6)
    assert values(result_df, "unix_time", "peer_name", "measure") == [(8, None, None)]


def test_bucketed_links_join_measurements_without_shuffle(
    spark, warehouse, tiny_slices
):
    warehouse.append(MEASUREMENTS, generate_skewed_mesh(spark, 6000))
    skewed_key_expr = "IF(id % 2 = 0, 0, IF(id % 4 = 1, 7, id)) AS measurement_id"
    other_exprs = "id AS map_id", "id AS forecast_id", "string(NULL) AS of_set"
    warehouse.append(
        FORECAST_MAP, spark.range(6000).selectExpr(skewed_key_expr, *other_exprs)
    )
    layouts.bucket_by_measurement(warehouse, buckets=6)

    joined_df = with_measurement(
        *layouts.read_links_and_measurements(reopen_warehouse(warehouse))
    )
    assert "SortMergeJoin" in plan_of(joined_df) and "Exchange hash" not in plan_of(
        joined_df
    )
    counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count("unix_time")
    )
    _, sizes, match_counts = zip(*counts_df.collect())
    assert (len(sizes), sum(sizes), sum(match_counts)) == (6, 6000, 3000) and max(
        sizes
    ) < 1200


def test_reports_and_frontiers_do_not_shuffle_bucketed_measurements(
    warehouse, awkward_snapshot, tiny_slices
):
    warehouse.adopt(awkward_snapshot)
    layouts.bucket_by_measurement(warehouse)
    frontiers_df = load_series(warehouse).frontiers()
    dated_df = reports.read_dated_forecasts(
        warehouse, load_series(warehouse).forecasts, ["set_id"]
    )
    for plan in map(plan_of, (frontiers_df, dated_df)):
        bucketed_side = re.search(
            r"(?s).*(Sort \[slot.*?measurements_by_id[^\n]*Bucketed: true)", plan
        )
        assert "Exchange" not in bucketed_side[1]
    expected = run_sql(awkward_snapshot, series_sql.SERIES_FRONTIERS)
    assert_results_equal(frontiers_df.select(expected.column_names), expected)
    expected_lines = run_sql(awkward_snapshot, reports_sql.CSV_LINES)
    assert_results_equal(reports.publish_csv(warehouse, NOW), expected_lines)


def test_bucketed_tables_stay_in_sync_after_interrupted_run(spark, service):
    measure(service, [(1, TODAY + n, n) for n in range(1, 12)])
    layouts.bucket_by_measurement(service, buckets=2)
    latest_df = service.read(MEASUREMENTS).where("measurement_id = 11")
    layouts.append_measurements(
        service, latest_df.withColumn("measurement_id", F.lit(12))
    )
    with stopped_at(forecasting.RUN_LOG):
        forecasting.roll(service, "run", [CHRONOLOGICAL_SET])
    for table in spark.catalog.listTables(pattern="*_by_*"):
        spark.sql(f"DROP TABLE {table.name}")
    forecasting.roll(reopen_warehouse(service), "run", [CHRONOLOGICAL_SET])

    pairs_df = reports.read_forecasts_with_actuals(service)
    assert "links_by_measurement" in plan_of(
        pairs_df
    ) and "measurements_by_id" in plan_of(pairs_df)
    assert values(pairs_df, "seq", "measurement_id") == [(1, 11), (2, 12)]
    expire_forecasts(service, TODAY + 100)
    pairs_df = reports.read_forecasts_with_actuals(service)
    assert "links_by_measurement" in plan_of(pairs_df) and values(pairs_df, "seq") == [
        (2,)
    ]
    append_rows(service, FORECAST_MAP, [(99, 0, 0)])
    assert layouts.LINKS_BY_MEASUREMENT.read(service) is None
    assert values(reports.read_forecasts_with_actuals(service), "seq") == [(2,)]


def test_z_order_requires_one_to_five_columns(spark):
    with pytest.raises(ValueError, match="from 1 to 5"):
        sort_by_z_order(spark.range(1), [], ["id"])
