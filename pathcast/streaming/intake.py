"""Streaming jobs for incoming tests: ingestion, deduplication and node discovery.

A test may be redelivered after any delay. Jobs that must detect arbitrarily late duplicates look
them up in a date-partitioned table, reading only the batch's dates, rather than holding every
test ever seen in streaming state.

The two jobs that load files into the archive also remove them from the drop folder, so listing it
stays cheap no matter how many files have been loaded.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.calendar import HOUR, UTC_DATE
from pathcast.operators import deliveries, nodes
from pathcast.operators.archive import filter_by_test_dates
from pathcast.plans import forecasting, ingest
from pathcast.plans.ids import with_new_ids
from pathcast.plans.journal import ChangeLog, keep_latest_by
from pathcast.session import materialize
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.tables import NODES, Table
from pathcast.sources.warehouse import Warehouse
from pathcast.streaming.batches import StreamJob
from pathcast.terms import HISTORY_LENGTH, FORECAST_HORIZON, TEST_KEY

_TEST_KEY_DDL = "archive_id bigint, unix_time bigint, mon_ip string, src_ip string, dst_ip string, mkey string"

FIRST_DELIVERIES = Table(
    "first_deliveries",
    f"{_TEST_KEY_DDL}, line_id bigint, measure double, test_date date",
    partition_by=("test_date",),
    derived={"test_date": UTC_DATE},
    rebalance=True,
)
DELIVERY_COUNTS = Table(
    "delivery_counts",
    f"{_TEST_KEY_DDL}, line_id bigint, measure double, n_deliveries bigint",
)
RECENT_TESTS = Table("recent_tests", _TEST_KEY_DDL)
_ADDRESS_KEY = ("archive_id", "node_ip")
ACTIVE_NODES = ChangeLog(
    Table(
        "active_nodes",
        "archive_id bigint, node_ip string, node_id bigint, known boolean, n_as_monitor bigint,"
        " n_as_source bigint, n_as_destination bigint, first_time bigint, last_time bigint,"
        " batch_id bigint",
    ),
    keep_latest_by(_ADDRESS_KEY),
)


def ingest_job(warehouse: Warehouse, drop: DropFolder) -> StreamJob:
    """Load new tests and their nodes from each incoming file directly into the archive."""

    def process_batch(lines_df: DataFrame, _batch_id: int) -> None:
        ingest.archive_lines(warehouse, drop.with_line_ids(lines_df))
        drop.retire_emptied_folders(warehouse.spark)

    return StreamJob(
        warehouse,
        "ingest",
        drop.read_stream(warehouse.spark, retiring=True),
        process_batch,
    )


def service_job(
    warehouse: Warehouse,
    drop: DropFolder,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    zone: str = "UTC",
) -> StreamJob:
    """Run the full pipeline per batch: ingestion, then a catch-up step for each enabled set."""

    def process_batch(lines_df: DataFrame, batch_id: int) -> None:
        ingest.stage_lines(warehouse, drop.with_line_ids(lines_df))
        ingest.archive_staged_rows(warehouse)
        forecasting.generate(
            warehouse, f"batch-{batch_id}", base=base, cycles=cycles, zone=zone
        )
        drop.retire_emptied_folders(warehouse.spark)

    return StreamJob(
        warehouse,
        "service",
        drop.read_stream(warehouse.spark, retiring=True),
        process_batch,
    )


def dedup_job(warehouse: Warehouse, drop: DropFolder) -> StreamJob:
    """Deduplicate tests into ``FIRST_DELIVERIES`` and record their delivery counts per batch."""

    def process_batch(lines_df: DataFrame, _batch_id: int) -> None:
        parsed_df = deliveries.parse_lines(drop.with_line_ids(lines_df))
        tests_df = warehouse.append(
            DELIVERY_COUNTS, deliveries.first_deliveries(parsed_df)
        )
        existing_df = filter_by_test_dates(warehouse.read(FIRST_DELIVERIES), tests_df)
        warehouse.append(
            FIRST_DELIVERIES, tests_df.join(existing_df, list(TEST_KEY), "left_anti")
        )

    return StreamJob(
        warehouse, "dedup", drop.read_stream(warehouse.spark), process_batch
    )


def read_delivered_tests(warehouse: Warehouse) -> DataFrame:
    """Read the tests deduplicated by ``dedup_job``, each with its total ``n_deliveries``."""
    grouped_counts = warehouse.read(DELIVERY_COUNTS).groupBy(*TEST_KEY)
    totals_df = grouped_counts.agg(F.sum("n_deliveries").alias("n_deliveries"))
    return warehouse.read(FIRST_DELIVERIES).join(totals_df, list(TEST_KEY))


def bounded_dedup_job(
    warehouse: Warehouse, drop: DropFolder, delay: int = 6 * HOUR
) -> StreamJob:
    """Deduplicate tests into ``RECENT_TESTS``, bounding state with a ``delay``-second watermark.

    A test at least ``delay`` seconds behind the newest one may be dropped. The job aggregates
    instead of using ``dropDuplicates``, so bursts of duplicates are combined before the shuffle.
    """
    tests_df = (
        deliveries.parse_lines(drop.read_stream(warehouse.spark))
        .filter("NOT refused")
        # Use the end of the second as event time, or the initial watermark of 0 would drop time 0.
        .withColumn("ended_at", F.expr("timestamp_seconds(unix_time + 1)"))
        .withColumn("batch_time", F.current_timestamp())
        .withWatermark("ended_at", f"{delay} seconds")
        .groupBy("ended_at", *TEST_KEY)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_first"))
    )

    def process_batch(updates_df: DataFrame, _batch_id: int) -> None:
        warehouse.append(RECENT_TESTS, updates_df.filter("is_first"))

    return StreamJob(
        warehouse, "bounded_dedup", tests_df, process_batch, output_mode="update"
    )


def node_discovery_job(warehouse: Warehouse, tests: DataFrame) -> StreamJob:
    """Upsert each address in a stream of tests into ``ACTIVE_NODES``, with its activity and id.

    An address with no matching node is assigned a reserved id that stays stable across batches.
    """
    key_cols = list(_ADDRESS_KEY)

    def process_batch(activity_df: DataFrame, batch_id: int) -> None:
        assigned_ids_df = ACTIVE_NODES.read(warehouse).selectExpr(
            *key_cols, "node_id AS given_id"
        )
        enriched_df = materialize(
            activity_df.join(
                nodes.build_address_lookup(warehouse.read(NODES)), key_cols, "left"
            )
            .join(assigned_ids_df, key_cols, "left")
            .withColumn("known", F.isnotnull("node_id"))
            .withColumn("node_id", F.coalesce("node_id", "given_id"))
        )
        new_nodes_df = with_new_ids(
            warehouse, enriched_df.filter("node_id IS NULL"), "node_id", key_cols
        )
        updates_df = enriched_df.filter("node_id IS NOT NULL").unionByName(new_nodes_df)
        ACTIVE_NODES.record(
            warehouse, updates_df.withColumn("batch_id", F.lit(batch_id))
        )

    return StreamJob(
        warehouse,
        "node_discovery",
        nodes.address_activity(tests),
        process_batch,
        "update",
    )
