"""Allocate surrogate ids that no stored row uses or references."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.ordered import number_rows
from pathcast.session import collect_aggregates
from pathcast.sources import tables
from pathcast.sources.warehouse import Warehouse

# The columns that hold each kind of id. Foreign keys are included so that a dangling reference
# to a deleted row never resolves to a new row that reuses its id.
_ID_COLUMNS_BY_KIND = {
    "measurement_id": {
        tables.STAGED_ROWS: "staging_id",
        tables.MEASUREMENTS: "measurement_id",
        tables.FORECAST_MAP: "measurement_id",
    },
    "node_id": {
        tables.NODES: "node_id",
        tables.MEASUREMENTS: "greatest(mon_id, src_id, dst_id)",
        tables.FORECASTS: "greatest(src_id, dst_id)",
    },
    "forecast_id": {
        tables.FORECASTS: "forecast_id",
        tables.FORECAST_MAP: "forecast_id",
    },
    "map_id": {tables.FORECAST_MAP: "map_id"},
    "archive_id": {
        tables.ARCHIVES_REGISTRY: "archive_id",
        tables.STAGED_ROWS: "archive_id",
        tables.MEASUREMENTS: "archive_id",
    },
    "group_id": {tables.GROUPS_REGISTRY: "group_id"},
    "set_id": {tables.MODELS_REGISTRY: "set_id", tables.FORECASTS: "set_id"},
}


def reserve_ids(warehouse: Warehouse, kind: str, count: int) -> int:
    """Reserve ``count`` consecutive ids and return the id just before them.

    The tables are scanned only on first use; after that a high-water mark tracks the last id.
    """
    if warehouse.mark(f"last {kind}") is None:
        update_id_high_water_mark(warehouse, kind)
    last_id = warehouse.mark(f"last {kind}")
    warehouse.set_mark(f"last {kind}", last_id + count)
    return last_id


def update_id_high_water_mark(
    warehouse: Warehouse,
    kind: str,
    overrides: Mapping[tables.Table, DataFrame] | None = None,
) -> None:
    """Raise the high-water mark to the largest id in the stored tables or their ``overrides``."""
    dfs_by_table = {
        table: warehouse.read(table) for table in _ID_COLUMNS_BY_KIND[kind]
    } | dict(overrides or {})
    id_dfs = (
        dfs_by_table[table].selectExpr(f"{sql} AS id")
        for table, sql in _ID_COLUMNS_BY_KIND[kind].items()
    )
    max_id = collect_aggregates(
        reduce(DataFrame.union, id_dfs), id="greatest(max(id), 0)"
    )["id"]
    warehouse.set_mark(f"last {kind}", max(max_id, warehouse.mark(f"last {kind}") or 0))


def with_new_ids(
    warehouse: Warehouse, df: DataFrame, kind: str, order_by: Sequence[str]
) -> DataFrame:
    """Materialize ``df`` and add a ``kind`` column of new ids, assigned in ``order_by`` order."""
    numbered, count = number_rows(df, order_by)
    last_id = reserve_ids(warehouse, kind, count)
    return numbered.withColumn(kind, F.col("row_no") + last_id).drop("row_no")
