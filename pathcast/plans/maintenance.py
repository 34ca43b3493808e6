"""Table maintenance jobs that reorganise stored data without generating forecasts."""

from collections.abc import Collection, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators import merging
from pathcast.operators.audit import denormalize_forecasts
from pathcast.operators.expiry import classify_expiry
from pathcast.operators.lookup import prefilter_by_keys
from pathcast.operators.sets import SetSeries
from pathcast.plans import forecast_store, layouts, series_index
from pathcast.plans.ids import update_id_high_water_mark, reserve_ids
from pathcast.plans.series import load_series
from pathcast.session import scratch_scope, stored_with
from pathcast.sources.tables import (
    FORECAST_DDL,
    FORECAST_MAP,
    FORECASTS,
    MEASUREMENTS,
    NODES,
    OLD_ROWS,
    STAGED_ROWS,
    Table,
)
from pathcast.sources.warehouse import Warehouse

ROW_ID_COLUMNS = {
    NODES: "node_id",
    MEASUREMENTS: "measurement_id",
    FORECASTS: "forecast_id",
    FORECAST_MAP: "map_id",
}

FOLDED_FORECASTS = Table(
    "folded_forecasts",
    "forecast_id bigint, set_id bigint, src_id bigint, dst_id bigint, block int, seq int,"
    " fcast double, measurement_id bigint, is_new boolean, origin_time bigint",
    partition_by=("set_id",),
)
DROPPED_FORECASTS = Table("dropped_forecasts", FORECAST_DDL)
UNUSED_LINKS = Table(
    "unused_links", "map_id bigint, measurement_id bigint, forecast_id bigint"
)


def compact(warehouse: Warehouse, table: Table) -> DataFrame:
    """Compact a table into a single folder, preserving its layout, and return it.

    This merges the small folders written by many runs and removes any dependency on a snapshot.
    Forecasts and their links are rewritten together, dropping superseded pending rows. The series
    index and the copies in other layouts stay valid.
    """
    with layouts.same_measurements(warehouse), series_index.same_series(warehouse):
        if table in (FORECASTS, FORECAST_MAP):
            live_forecasts = forecast_store.read_live_forecasts(warehouse)
            with layouts.LINKS_BY_MEASUREMENT.kept(warehouse):
                forecast_store.overwrite_all(
                    warehouse, live_forecasts, forecast_store.links(warehouse)
                )
        else:
            warehouse.replace(table, warehouse.read(table))
    return warehouse.read(table)


def prune_staging(warehouse: Warehouse, before: int) -> None:
    """Delete archived staging rows older than ``before``. The archive still rejects duplicates."""
    with warehouse.transaction():
        retained = warehouse.read(STAGED_ROWS, OLD_ROWS).filter(
            F.col("unix_time") >= before
        )
        warehouse.replace(STAGED_ROWS, retained, OLD_ROWS)


def denormalize_forecast_store(warehouse: Warehouse) -> DataFrame:
    """Write and return a denormalized forecast table with matches, corrected flags and origins.

    Settled forecasts without a measurement go to ``DROPPED_FORECASTS``, and links that the table
    doesn't use go to ``UNUSED_LINKS``.
    """
    with warehouse.transaction():
        data = load_series(warehouse)
        valid = denormalize_forecasts(data).filter(
            "is_new OR measurement_id IS NOT NULL"
        )
        valid = valid.withColumn("is_new", F.isnull("measurement_id"))
        denormalized = warehouse.replace(FOLDED_FORECASTS, valid)
        dropped = data.forecasts.join(denormalized, "forecast_id", "left_anti")
        unused_links = data.forecast_map.join(
            denormalized, ["forecast_id", "measurement_id"], "left_anti"
        )
        warehouse.replace(DROPPED_FORECASTS, dropped)
        warehouse.replace(UNUSED_LINKS, unused_links)
    return denormalized


def expire_forecasts(warehouse: Warehouse, cutoff: int, zone: str = "UTC") -> DataFrame:
    """Delete settled forecasts matched before ``cutoff``, and their links, unless still needed.

    Return every previously stored forecast with its outcome; see ``classify_expiry``. Only sets
    with expired forecasts are rewritten, and the next step can still resume from the series index.
    """
    with warehouse.transaction():
        data = load_series(warehouse, zone=zone)
        outcomes, metrics = stored_with(
            classify_expiry(data, cutoff),
            set_ids="collect_set(IF(outcome = 'expired', set_id, NULL))",
        )
        if set_ids := metrics["set_ids"]:
            # Record the id high-water marks first so that ids of deleted rows are not reused.
            for id_column in ("forecast_id", "map_id"):
                reserve_ids(warehouse, id_column, 0)
            _remove_expired(
                warehouse, data, set_ids, outcomes.filter("outcome = 'expired'")
            )
    return outcomes


def merge_duplicate_nodes(
    warehouse: Warehouse, extra_rows: Mapping[Table, DataFrame] | None = None
) -> DataFrame:
    """Merge nodes that differ only in spelling, remap references to them and return the changes.

    ``extra_rows`` holds additional rows for the tables in ``ROW_ID_COLUMNS``, for example from a
    second loader. They are included in the merge unless their id already exists.
    """
    with warehouse.transaction():
        rows_by_table = {table: warehouse.read(table) for table in ROW_ID_COLUMNS}
        rows_by_table[FORECASTS] = forecast_store.read_live_forecasts(
            warehouse
        ).withColumn("run", F.lit(0))
        for table, incoming in (extra_rows or {}).items():
            new_rows = incoming.join(
                rows_by_table[table], ROW_ID_COLUMNS[table], "left_anti"
            )
            rows_by_table[table] = rows_by_table[table].unionByName(
                table.conform(new_rows)
            )
        for id_column in ROW_ID_COLUMNS.values():
            update_id_high_water_mark(warehouse, id_column, rows_by_table)

        nodes = merging.merge_nodes(rows_by_table[NODES])
        measurements = merging.remap_measurements(rows_by_table[MEASUREMENTS], nodes)
        forecasts = merging.remap_forecasts(rows_by_table[FORECASTS], nodes)
        links = merging.remap_links(rows_by_table[FORECAST_MAP], measurements)
        is_canonical = F.isnull("merged_into")
        warehouse.replace(NODES, nodes.filter(is_canonical))
        warehouse.replace(MEASUREMENTS, measurements.filter(is_canonical))
        forecast_store.overwrite_all(warehouse, forecasts, links.filter(is_canonical))

    endpoint_columns = {"src_id": "src_id", "dst_id": "dst_id"}
    change_summaries = (
        merging.summarize_changes(nodes, "node", "node_id"),
        merging.summarize_changes(
            measurements,
            "measurement",
            "measurement_id",
            mon_id="mon_id",
            **endpoint_columns,
        ),
        merging.summarize_changes(
            forecasts, "forecast", "forecast_id", **endpoint_columns
        ),
        merging.summarize_changes(links, "link", "map_id", linked_id="measurement_id"),
    )
    return reduce(DataFrame.union, change_summaries)


@scratch_scope()
def _remove_expired(
    warehouse: Warehouse, data: SetSeries, set_ids: Collection[int], expired: DataFrame
) -> None:
    links = data.forecast_map.join(expired, "forecast_id", "semi").select(
        "measurement_id"
    )
    ids, metrics = stored_with(links.distinct(), count="count(*)")
    candidates = prefilter_by_keys(
        data.measurements, ids, metrics["count"], ids.columns
    )
    with series_index.changing_links(
        warehouse, data, set_ids, candidates.join(ids, ids.columns)
    ):
        forecast_store.remove_forecasts(warehouse, set_ids, expired)
