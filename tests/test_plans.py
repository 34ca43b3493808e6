"""Tests for query plan properties that matter at scale but are not visible in results."""

import re

import pytest
from pyspark.sql import functions as F

from pathcast.operators import archive, deliveries, frames, state
from pathcast.operators.lookup import with_measurement
from pathcast.operators.sets import ForecastSet, SetSeries
from pathcast.plans.maintenance import compact
from pathcast.plans.series import load_series_with_sizes, index_frontiers, load_series
from pathcast.queries.snapshot import open_snapshot, snapshot_readings
from pathcast.sources.tables import DROP_LINES, MEASUREMENTS, STAGED_ROWS
from pathcast.terms import PATH, Mode
from tests.support import collect_plan_metrics, frame, plan_of, setting, append_rows

FRONTIERS_DDL = (
    "set_id bigint, src_id bigint, dst_id bigint, block int, frontier_id bigint,"
    " frontier_time bigint, n_matched bigint"
)


@pytest.fixture
def rows(spark, awkward_snapshot):
    return snapshot_readings(spark, awkward_snapshot)


def test_backfill_shuffles_and_sorts_once_and_prunes_columns(rows):
    plan = plan_of(frames.cycle_windows(frames.backfill_frames(rows, PATH)))
    assert (plan.count("Exchange"), plan.count("Sort ")) == (1, 1)
    assert "mkey" not in plan


def test_frontier_join_reuses_window_shuffle(spark, awkward_snapshot, tiny_slices):
    plan = plan_of(
        state.find_late_rows(load_series(open_snapshot(spark, awkward_snapshot)))
    )
    assert len(re.findall(r"Sort \[.*unix_time", plan)) == 1
    assert not re.search("Cartesian|NestedLoop|SinglePartition|ShuffledHashJoin", plan)


def build_forecast_step(spark, n_idle):
    """Build one series with a large backlog and ``n_idle`` fully processed series of 20 rows."""
    ids_df = spark.range(5000, numPartitions=2).union(
        spark.range(5000, 5000 + 20 * n_idle)
    )
    measurements_df = ids_df.selectExpr(
        "id AS measurement_id",
        "id AS unix_time",
        "1L AS archive_id",
        "IF(id < 5000, 0, id DIV 20) AS src_id",
        "0L AS dst_id",
        "1D AS measure",
        "false AS is_new",
    )
    frontiers = [
        (0, 99),
        *((src_id, 20 * src_id + 19) for src_id in range(250, 250 + n_idle)),
    ]
    index_df = frame(
        spark,
        FRONTIERS_DDL,
        [(1, src_id, 0, 0, end, end, 1) for src_id, end in frontiers],
    )
    return SetSeries(
        measurements_df, None, None, [ForecastSet(1, "mean", 1, "0")], index_df
    )


def count_shuffled_rows(df):
    return sum(
        metrics.get("shuffleRecordsWritten", 0)
        for _, metrics in collect_plan_metrics(df)
    )


def test_forecast_step_shuffles_only_rows_near_due_frontiers(spark):
    shuffled_counts = [
        count_shuffled_rows(
            frames.build_next_frames(
                series, *frames.find_due_series(series, Mode.CATCHUP)
            )
        )
        for series in (build_forecast_step(spark, 0), build_forecast_step(spark, 200))
    ]
    assert 0 < shuffled_counts[0] == shuffled_counts[1] < 100


def test_idle_series_are_not_shuffled_above_broadcast_threshold(spark):
    series = build_forecast_step(spark, 2000)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined_df = frames.build_next_frames(
            series, *frames.find_due_series(series, Mode.CATCHUP)
        )
        # The due series has 5,000 rows; the idle series have 40,000 in total.
        assert 5000 <= count_shuffled_rows(joined_df) < 5500
        assert joined_df.collect()[0].history_ids == list(range(90, 100))


def test_series_sizes_are_aggregated_before_shuffle(spark, awkward_snapshot):
    sizes_df = load_series(open_snapshot(spark, awkward_snapshot)).sizes()
    assert count_shuffled_rows(sizes_df) == sizes_df.count()
    assert "Sort" not in plan_of(sizes_df)


def test_indexed_forecast_step_scans_archive_twice(spark, given_snapshot, monkeypatch):
    warehouse = open_snapshot(spark, given_snapshot)
    index_frontiers(warehouse)
    checkpoint_plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def checkpoint_spy(df):
        checkpoint_plans.append(plan_of(df, "formatted"))
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", checkpoint_spy)
    series = load_series_with_sizes(warehouse)
    final_plan = plan_of(
        frames.build_next_frames(series, *frames.find_due_series(series, Mode.CATCHUP)),
        "formatted",
    )
    assert "".join([*checkpoint_plans, final_plan]).count("measurements.parquet") == 2
    assert "Partial" in final_plan


def test_latest_rows_are_selected_before_shuffle(rows):
    plan = plan_of(frames.latest_frames(rows, PATH))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)
    assert plan.count("Exchange") == 1


def test_each_line_is_parsed_once(spark, awkward_snapshot):
    parsed_df = deliveries.parse_lines(DROP_LINES.snapshot(spark, awkward_snapshot))
    assert plan_of(deliveries.first_deliveries(parsed_df)).count("from_csv") == 1


def test_since_filter_prunes_partitions(spark, awkward_snapshot):
    compacted_df = compact(open_snapshot(spark, awkward_snapshot), MEASUREMENTS)
    plan = plan_of(archive.since(compacted_df, 1, 1_711_324_800), "formatted")
    assert re.search(
        r"PartitionFilters: .*archive_id#\w+ = 1.*test_date#\w+ >= 2024-03-25", plan
    )
    assert "GreaterThanOrEqual(unix_time,1711324800)" in plan


def test_skewed_links_are_spread_across_partitions_without_aqe(spark, tiny_slices):
    ids_df = spark.range(20_000, numPartitions=8)
    links_df = ids_df.selectExpr(
        "id AS forecast_id", "IF(id % 10 = 1, id, 0) AS measurement_id"
    )
    measurements_df = ids_df.filter("id > 0").selectExpr(
        "id AS measurement_id", "id AS unix_time"
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        joined_df = with_measurement(links_df, measurements_df)
        counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
            F.count("*"), F.count("unix_time")
        )
        _, sizes, match_counts = zip(*counts_df.collect())
    assert (sum(sizes), sum(match_counts)) == (20_000, 2000)
    assert max(sizes) < 10_000


def test_load_prunes_staging_partitions_to_incoming_dates(spark, warehouse):
    processed_rows = [
        (day, 1, day * 86_400, "a", "b", "c", "k", 1.0, False) for day in range(5)
    ]
    append_rows(warehouse, STAGED_ROWS, processed_rows)
    incoming_df = frame(spark, "unix_time bigint", [(3 * 86_400 + 7,)])
    plan = plan_of(
        archive.filter_by_test_dates(warehouse.read(STAGED_ROWS), incoming_df),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*test_date#\w+ = 1970-01-04", plan)
