"""Storage for forecasts and their links, partitioned by set and run.

Runs are append-only: each adds its own partitions and supersedes a series' pending forecasts by
writing newer ones. Only the pending rows from a series' latest run are valid. Dropping a set drops
its partitions. Read forecasts with ``read_live_forecasts``; ``overwrite_all`` purges the superseded
ones.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.lookup import anti_join
from pathcast.operators.matching import drop_superseded_forecasts
from pathcast.plans.layouts import LINKS_BY_MEASUREMENT
from pathcast.session import scratch_scope
from pathcast.sources.tables import FORECAST_MAP, FORECASTS, UNKNOWN_SET
from pathcast.sources.warehouse import Warehouse

_RUN_COUNT_MARK = "runs since the forecasts were rewritten"


def read_live_forecasts(
    warehouse: Warehouse, set_ids: Collection[int] | None = None
) -> DataFrame:
    """Read the settled and non-superseded pending forecasts of the given sets (default: all)."""
    forecasts = warehouse.read(FORECASTS, set_ids)
    return (
        drop_superseded_forecasts(forecasts)
        if warehouse.mark(_RUN_COUNT_MARK)
        else forecasts
    ).drop("run")


def links(warehouse: Warehouse, set_ids: Collection[int] | None = None) -> DataFrame:
    """Read all links, or only those of the given sets plus those not yet assigned to a set."""
    partitions = None if set_ids is None else [UNKNOWN_SET, *map(str, set_ids)]
    return warehouse.read(FORECAST_MAP, partitions).drop("of_set")


def append_run(
    warehouse: Warehouse, forecasts: DataFrame, new_links: DataFrame
) -> None:
    """Append ``forecasts``, superseding their series' pending ones, and links with a ``set_id``."""
    with warehouse.transaction():
        run_number = (warehouse.mark(_RUN_COUNT_MARK) or 0) + 1
        warehouse.append(FORECASTS, forecasts.withColumn("run", F.lit(run_number)))
        warehouse.set_mark(_RUN_COUNT_MARK, run_number)
        assigned_links = new_links.withColumn("of_set", F.col("set_id").cast("string"))
        with LINKS_BY_MEASUREMENT.kept(warehouse) as append_to_copy:
            append_to_copy(warehouse.append(FORECAST_MAP, assigned_links))


def overwrite_all(
    warehouse: Warehouse, forecasts: DataFrame, all_links: DataFrame
) -> None:
    """Overwrite all stored forecasts and links."""
    with warehouse.transaction():
        written = warehouse.replace(FORECASTS, _as_single_run(forecasts))
        warehouse.set_mark(_RUN_COUNT_MARK, 0)
        warehouse.replace(
            FORECAST_MAP,
            _with_set_partition(all_links, written).hint("rebalance", "of_set"),
        )


def remove_forecasts(
    warehouse: Warehouse, set_ids: Collection[int], to_delete: DataFrame
) -> None:
    """Rewrite the given sets without the forecasts in ``to_delete`` and their links.

    Other sets are unaffected, except for the link repartitioning described in ``remove_sets``.
    """
    with LINKS_BY_MEASUREMENT.kept(warehouse), scratch_scope():
        partitions, to_delete = [*map(str, set_ids)], to_delete.select("forecast_id")
        link_rows = warehouse.read(FORECAST_MAP, partitions)
        if (
            assigned_links := _repartition_unassigned_links(warehouse, to_delete)
        ) is not None:
            link_rows, partitions = link_rows.union(
                assigned_links.select(link_rows.columns)
            ), [UNKNOWN_SET, *partitions]
        retained = link_rows.join(to_delete, "forecast_id", "left_anti").hint(
            "rebalance", "of_set"
        )
        warehouse.replace(FORECAST_MAP, retained, partitions)
        retained = anti_join(
            read_live_forecasts(warehouse, set_ids), to_delete, to_delete.columns
        )
        warehouse.replace(FORECASTS, _as_single_run(retained), set_ids)


def remove_sets(warehouse: Warehouse, set_ids: Collection[int]) -> None:
    """Drop the partitions of the given sets without rewriting the files of other sets.

    Only links imported from a snapshot have no assigned set. If any of them belongs to a dropped
    set, all of them are moved to their sets' partitions in a one-time migration.
    """
    with LINKS_BY_MEASUREMENT.kept(warehouse):
        dropped_partitions = [*map(str, set_ids)]
        if (
            assigned_links := _repartition_unassigned_links(
                warehouse, warehouse.read(FORECASTS, set_ids)
            )
        ) is None:
            warehouse.replace(
                FORECAST_MAP, warehouse.read(FORECAST_MAP, []), dropped_partitions
            )
        else:
            retained = assigned_links.filter(
                ~F.col("of_set").isin(dropped_partitions)
            ).hint("rebalance", "of_set")
            warehouse.replace(
                FORECAST_MAP, retained, [UNKNOWN_SET, *dropped_partitions]
            )
        warehouse.replace(FORECASTS, warehouse.read(FORECASTS, []), set_ids)


def _as_single_run(forecasts: DataFrame) -> DataFrame:
    return forecasts.withColumn("run", F.lit(0)).hint("rebalance", "set_id")


def _repartition_unassigned_links(
    warehouse: Warehouse, forecasts: DataFrame
) -> DataFrame | None:
    """Return all unassigned links with their set partition, if any references ``forecasts``."""
    unassigned_links = links(warehouse, set_ids=[])
    if unassigned_links.join(forecasts, "forecast_id", "semi").isEmpty():
        return None
    return _with_set_partition(unassigned_links, warehouse.read(FORECASTS))


def _with_set_partition(link_rows: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Add the ``of_set`` partition column to each link, based on its forecast's set."""
    set_partition = F.coalesce(F.col("set_id").cast("string"), F.lit(UNKNOWN_SET))
    # Deduplicate by id, because settling writes a forecast again under a later run.
    set_lookup = forecasts.groupBy("forecast_id").agg(F.min("set_id").alias("set_id"))
    joined = link_rows.drop("set_id").join(set_lookup, "forecast_id", "left")
    return joined.withColumn("of_set", set_partition)
