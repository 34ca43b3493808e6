"""Jobs that administer archives, groups and forecast sets.

Each job takes requests with the ``registry_requests`` schema and ignores request types handled by
other jobs. All archives and sets share the same tables, so a new one is immediately readable and
starts out empty.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators import registry
from pathcast.operators.groups import collect_registry
from pathcast.operators.sets import ForecastSet, collect_sets
from pathcast.plans import forecast_store, series_index
from pathcast.plans.ids import reserve_ids, with_new_ids
from pathcast.sources.tables import (
    ARCHIVES_REGISTRY,
    GROUPS_REGISTRY,
    MODELS_REGISTRY,
    NODES,
    STATUSES,
    Table,
)
from pathcast.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REFUSED_REQUESTS = Table(
    "refused_requests", "request_id bigint, registry string, refusal string"
)


def create_registry_tables(warehouse: Warehouse) -> None:
    """Create the status, registry and node tables if they don't exist."""
    with warehouse.transaction():
        if not warehouse.exists(STATUSES):
            values_sql = f"VALUES (1, '{registry.ENABLED}'), (2, '{registry.DISABLED}')"
            warehouse.append(
                STATUSES, warehouse.spark.sql(values_sql).toDF(*STATUSES.schema.names)
            )
        for table in (ARCHIVES_REGISTRY, GROUPS_REGISTRY, MODELS_REGISTRY, NODES):
            if not warehouse.exists(table):
                warehouse.append(table, warehouse.read(table))


def catalog(warehouse: Warehouse) -> DataFrame:
    """Return the registered sets with their names, grouping clause and enabled flag."""
    tables = (MODELS_REGISTRY, ARCHIVES_REGISTRY, GROUPS_REGISTRY, STATUSES)
    return registry.build_set_catalog(*map(warehouse.read, tables))


def list_registered_sets(warehouse: Warehouse) -> list[ForecastSet]:
    """Return all registered sets, regardless of status."""
    return collect_sets(catalog(warehouse))


def find_set(
    warehouse: Warehouse, model_name: str, archive_name: str, group_name: str
) -> ForecastSet | None:
    """Return the set with exactly these names, or ``None`` if there is no match."""
    for fset in list_registered_sets(warehouse):
        if (fset.model_name, fset.archive_name, fset.group_name) == (
            model_name,
            archive_name,
            group_name,
        ):
            return fset
    log.warning(
        "no set has the model %r, archive %r and group %r",
        model_name,
        archive_name,
        group_name,
    )
    return None


def get_archive_ids(warehouse: Warehouse) -> dict[str, int]:
    """Return a mapping from exact archive name to archive id."""
    rows = collect_registry(warehouse.read(ARCHIVES_REGISTRY))
    return {row.archive_name: row.archive_id for row in rows}


def add_archives(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Register new archives as enabled and return them with their originating ``request_id``."""
    with warehouse.transaction():
        create_registry_tables(warehouse)
        validated = registry.validate_archive_requests(requests)
        new_entries = registry.select_new_entries(
            validated, warehouse.read(ARCHIVES_REGISTRY), "archive_name"
        )
        new_entries = new_entries.join(warehouse.read(STATUSES), "status_name")
        return _register_entries(
            warehouse, ARCHIVES_REGISTRY, "archive_id", validated, new_entries
        )


def add_groups(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Register new groups and return them with their originating ``request_id``."""
    with warehouse.transaction():
        validated = registry.validate_group_requests(requests)
        new_entries = registry.select_new_entries(
            validated, warehouse.read(GROUPS_REGISTRY), "group_name"
        )
        return _register_entries(
            warehouse, GROUPS_REGISTRY, "group_id", validated, new_entries
        )


def add_sets(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Register new forecast sets and return them with their originating ``request_id``."""
    with warehouse.transaction():
        validated = registry.validate_set_requests(
            requests, warehouse.read(ARCHIVES_REGISTRY), warehouse.read(GROUPS_REGISTRY)
        )
        existing = warehouse.read(MODELS_REGISTRY)
        new_entries = registry.select_new_entries(
            validated, existing, "model_name", ("archive_id", "group_id")
        )
        new_entries = new_entries.join(warehouse.read(STATUSES), "status_name")
        return _register_entries(
            warehouse, MODELS_REGISTRY, "set_id", validated, new_entries
        )


def check_sets(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Report whether each requested set exists and is enabled, and how much data it has stored."""
    forecasts = forecast_store.read_live_forecasts(warehouse)
    return registry.resolve_check_requests(requests, catalog(warehouse), forecasts)


def drop_sets(warehouse: Warehouse, requests: DataFrame) -> list[int]:
    """Atomically delete the requested sets with their forecasts and links; return the set ids."""
    with warehouse.transaction():
        requested_sets = registry.sets_to_drop(requests, catalog(warehouse))
        set_ids = [row.set_id for row in collect_registry(requested_sets)]
        if set_ids:
            # Record the id high-water mark first so that ids of deleted rows are not reused.
            reserve_ids(warehouse, "forecast_id", 0)
            with series_index.dropping_sets(warehouse, set_ids):
                forecast_store.remove_sets(warehouse, set_ids)
            remaining_sets = warehouse.read(MODELS_REGISTRY).filter(
                ~F.col("set_id").isin(set_ids)
            )
            warehouse.replace(MODELS_REGISTRY, remaining_sets)
    return set_ids


def _register_entries(
    warehouse: Warehouse,
    table: Table,
    id_column: str,
    validated: DataFrame,
    new_entries: DataFrame,
) -> DataFrame:
    """Insert ``new_entries`` with newly assigned ids and record the rejected requests."""
    rejected = validated.filter("refusal IS NOT NULL").withColumn(
        "registry", F.lit(table.name)
    )
    new_rejections = rejected.join(
        warehouse.read(REFUSED_REQUESTS), REFUSED_REQUESTS.schema.names, "left_anti"
    )
    warehouse.append(REFUSED_REQUESTS, new_rejections)
    for reason, count in rejected.groupBy("refusal").count().collect():
        log.warning("%d requests for %s are refused: %s", count, table.name, reason)
    added = with_new_ids(warehouse, new_entries, id_column, ["request_id"])
    warehouse.append(table, added)
    return added
