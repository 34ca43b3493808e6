"""Queries that ingest tests from drop files into the archive and audit rejected or skipped lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.functions.calendar import SECONDS_PER_DAY
from pathcast.operators import archive, deliveries
from pathcast.operators.nodes import with_addresses
from pathcast.plans import ingest, layouts
from pathcast.plans.ids import reserve_ids
from pathcast.plans.maintenance import compact
from pathcast.plans.registry import get_archive_ids
from pathcast.queries.snapshot import (
    MAIN_ARCHIVE,
    NOW,
    decode_node_ids,
    open_snapshot,
    select_columns,
    create_drop_folder,
)
from pathcast.session import new_scratch_path
from pathcast.sources.drop_files import write_archive_files
from pathcast.sources.tables import (
    ARCHIVES_REGISTRY,
    DROP_LINES,
    MEASUREMENTS,
    NODES,
    STAGED_ROWS,
)

WATCHLIST_HOSTS = ("198.51.100.78", "10.0.0.5", "2001:DB8:A00:7::C0")


def load_staging_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the drop files into staging and return the first delivery of each test not already staged."""
    new_rows = ingest.load_files(
        open_snapshot(spark, data_dir), create_drop_folder(spark, data_dir)
    )
    return new_rows.drop("test_date")


def load_archive_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one plain-text file per archive, by archive name, and return the updated staging table."""
    warehouse = open_snapshot(spark, data_dir)
    last_existing_id = reserve_ids(warehouse, "measurement_id", 0)
    files = write_archive_files(
        DROP_LINES.snapshot(spark, data_dir), new_scratch_path(spark)
    )
    for archive_name, archive_id in get_archive_ids(warehouse).items():
        if archive_id in files:
            ingest.load_file(warehouse, files[archive_id], archive_name)
    staged = warehouse.read(STAGED_ROWS).join(
        warehouse.read(ARCHIVES_REGISTRY), "archive_id"
    )
    return select_columns(
        staged.withColumn("added", F.col("staging_id") > last_existing_id),
        "archive_name staging_id unix_time mon_ip src_ip dst_ip mkey measure is_new added",
    )


def insert_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert a node for each staged address new to its archive and return all nodes, flagging new ones."""
    warehouse = open_snapshot(spark, data_dir)
    existing_nodes = warehouse.read(NODES)
    new_nodes = ingest.add_nodes(warehouse, warehouse.read(STAGED_ROWS))
    nodes = existing_nodes.withColumn("added", F.lit(False)).union(
        new_nodes.withColumn("added", F.lit(True))
    )
    return nodes.drop("needs_name")


def name_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill in missing node names from the resolver log, falling back to the address."""
    warehouse = open_snapshot(spark, data_dir)
    looked_up_nodes = ingest.name_nodes(warehouse).selectExpr(
        "node_id", "true AS looked_up"
    )
    nodes = warehouse.read(NODES).drop("needs_name")
    return nodes.join(looked_up_nodes, "node_id", "left").fillna(False, ["looked_up"])


def update_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move new staging rows with known addresses into the archive and return the full archive."""
    warehouse = open_snapshot(spark, data_dir)
    ingest.update_archive(warehouse)
    return warehouse.read(MEASUREMENTS).drop("test_date")


def ingest_drop_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest drop files and new staging rows into the archive and return the inserted measurements."""
    warehouse = open_snapshot(spark, data_dir)
    return decode_node_ids(
        warehouse, ingest.ingest(warehouse, create_drop_folder(spark, data_dir))
    )


def read_archive_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition measurements by metric and date, then read the main archive's last week with node names."""
    warehouse = open_snapshot(spark, data_dir)
    archive_id = get_archive_ids(warehouse).get(MAIN_ARCHIVE)
    recent_measurements = archive.since(
        compact(warehouse, MEASUREMENTS), archive_id, NOW - 7 * SECONDS_PER_DAY
    )
    enriched_measurements = with_addresses(recent_measurements, warehouse.read(NODES))
    return select_columns(
        enriched_measurements.withColumnsRenamed(
            {"src_name": "source", "dst_name": "destination"}
        ),
        "measurement_id unix_time test_date mon_ip src_ip dst_ip source destination measure mkey",
    )


def lookup_host_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the archive by source and destination and return all tests involving ``WATCHLIST_HOSTS``."""
    measurements = layouts.read_host_measurements(
        open_snapshot(spark, data_dir), WATCHLIST_HOSTS, WATCHLIST_HOSTS
    )
    return select_columns(
        measurements,
        "measurement_id host_role host_id host_ip peer_id peer_name archive_id unix_time measure",
    )


def quarantine_drop_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines and return them along with lines whose invalid measure is replaced."""
    lines = create_drop_folder(spark, data_dir).read(spark)
    parsed, _ = ingest.parse_and_quarantine(open_snapshot(spark, data_dir), lines)
    return select_columns(
        parsed.filter("reason IS NOT NULL"),
        "line_id archive_id reason refused line_text",
    )


def drop_file_load_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each drop file's lines by outcome: rejected, already staged, duplicate or loaded."""
    return ingest.log_load(
        open_snapshot(spark, data_dir), DROP_LINES.snapshot(spark, data_dir)
    )


def conflicting_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tests redelivered with a different measure, which a load silently ignores."""
    parsed = deliveries.parse_lines(DROP_LINES.snapshot(spark, data_dir))
    return select_columns(
        deliveries.find_conflicting_deliveries(parsed),
        "archive_id unix_time mon_ip src_ip dst_ip mkey n_lines n_values kept_value latest_value",
    )
