"""Queries that apply the snapshot's pending requests to its registries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.operators.registry import count_stored_per_set
from pathcast.plans import registry
from pathcast.plans.forecast_store import links, read_live_forecasts
from pathcast.queries.snapshot import open_snapshot, select_columns
from pathcast.sources.tables import (
    ARCHIVES_REGISTRY,
    GROUPS_REGISTRY,
    MODELS_REGISTRY,
    REGISTRY_REQUESTS,
    STATUSES,
)


def register_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new metrics as enabled archives and return all archives, with request IDs for new ones."""
    warehouse = open_snapshot(spark, data_dir)
    new_archives = registry.add_archives(
        warehouse, REGISTRY_REQUESTS.snapshot(spark, data_dir)
    )
    archives = warehouse.read(ARCHIVES_REGISTRY).join(
        warehouse.read(STATUSES), "status_id", "left"
    )
    return select_columns(
        _with_request_id(archives, new_archives, "archive_id"),
        "archive_id archive_name status_name request_id",
    )


def register_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new groups and return all groups, with request IDs for new ones."""
    warehouse = open_snapshot(spark, data_dir)
    new_groups = registry.add_groups(
        warehouse, REGISTRY_REQUESTS.snapshot(spark, data_dir)
    )
    return _with_request_id(warehouse.read(GROUPS_REGISTRY), new_groups, "group_id")


def register_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register new forecast sets and return all sets with enabled flags, plus request IDs for new ones."""
    warehouse = open_snapshot(spark, data_dir)
    new_sets = registry.add_sets(warehouse, REGISTRY_REQUESTS.snapshot(spark, data_dir))
    return select_columns(
        _with_request_id(registry.catalog(warehouse), new_sets, "set_id"),
        "set_id model_name archive_id group_id status_name ranking enabled request_id",
    )


def check_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested set is registered and enabled, with its stored forecast counts."""
    requests = REGISTRY_REQUESTS.snapshot(spark, data_dir)
    return registry.check_sets(open_snapshot(spark, data_dir), requests)


def drop_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the requested sets and return removed and remaining forecast and link counts for every set."""
    warehouse = open_snapshot(spark, data_dir)
    sets = warehouse.read(MODELS_REGISTRY)
    counts_before = count_stored_per_set(
        read_live_forecasts(warehouse), links(warehouse)
    )
    dropped_set_ids = registry.drop_sets(
        warehouse, REGISTRY_REQUESTS.snapshot(spark, data_dir)
    )
    counts_after = count_stored_per_set(
        read_live_forecasts(warehouse), links(warehouse)
    )
    return (
        sets.select("set_id", F.col("set_id").isin(dropped_set_ids).alias("dropped"))
        .join(counts_before, "set_id", "left")
        .join(
            counts_after.toDF("set_id", "forecasts_left", "links_left"),
            "set_id",
            "left",
        )
        .fillna(0)
        .selectExpr(
            "set_id",
            "dropped",
            "n_forecasts - forecasts_left AS forecasts_removed",
            "n_links - links_left AS links_removed",
            "forecasts_left",
            "links_left",
        )
    )


def _with_request_id(
    entries: DataFrame, new_entries: DataFrame, id_column: str
) -> DataFrame:
    return entries.join(new_entries.select(id_column, "request_id"), id_column, "left")
