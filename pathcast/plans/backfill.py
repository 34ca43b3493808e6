"""Jobs that backfill full forecast histories. A forecast is keyed by its origin and ``seq``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from pathcast.operators import backfill
from pathcast.operators.archive import to_model_input
from pathcast.operators.lookup import semi_join
from pathcast.operators.matching import settle
from pathcast.session import materialize
from pathcast.sources.tables import MEASUREMENTS, Table
from pathcast.sources.warehouse import Warehouse
from pathcast.terms import HISTORY_LENGTH, FORECAST_HORIZON, PATH

BACKFILL = Table(
    "backfill",
    "group_name string, archive_id bigint, src_id bigint, dst_id bigint, block int,"
    " origin_id bigint, seq int, fcast double, measurement_id bigint, is_new boolean",
    partition_by=("archive_id", "group_name"),
)
BACKFILL_MAP = Table(
    "backfill_map",
    "group_name string, archive_id bigint, origin_id bigint, seq int, measurement_id bigint",
    partition_by=("archive_id", "group_name"),
)
PATH_HISTORY = Table(
    "path_history",
    "archive_id bigint, src_id bigint, dst_id bigint, origin_id bigint, seq int,"
    " window_start_id bigint, fcast double, measurement_id bigint",
)


def rebuild(
    warehouse: Warehouse,
    model: str,
    groups: Mapping[str, str] = backfill.STANDARD_GROUPS,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
    zone: str = "UTC",
) -> DataFrame:
    """Overwrite the backfill and its map for each archive and grouping; return the forecasts."""
    measurements = to_model_input(warehouse.read(MEASUREMENTS))
    with warehouse.transaction():
        forecasts = settle(
            backfill.backfill_groups(measurements, model, groups, base, cycles, zone)
        )
        written = warehouse.replace(BACKFILL, forecasts)
        warehouse.replace(BACKFILL_MAP, written.filter("NOT is_new"))
    return written


def initialize_history(
    warehouse: Warehouse,
    model: str,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
) -> None:
    """Write the chronological forecast history of the already processed measurements."""
    measurements = to_model_input(warehouse.read(MEASUREMENTS).filter("NOT is_new"))
    warehouse.replace(
        PATH_HISTORY, backfill.path_history(measurements, model, base, cycles)
    )


def merge_new_rows(
    warehouse: Warehouse,
    model: str,
    base: int = HISTORY_LENGTH,
    cycles: int = FORECAST_HORIZON,
) -> DataFrame:
    """Incrementally update the history with the new measurements and return the changes.

    Only paths with a new row are recomputed. A late-arriving row shifts all subsequent origins,
    so the changes can include deletes.
    """
    with warehouse.transaction():
        measurements = to_model_input(warehouse.read(MEASUREMENTS), "is_new")
        stored_history = warehouse.read(PATH_HISTORY)
        affected_paths = measurements.filter("is_new").select(*PATH)
        recomputed_history = backfill.path_history(
            measurements, model, base, cycles, having="is_new"
        )
        stale_history = semi_join(stored_history, affected_paths, vary="origin_id")
        changes = materialize(backfill.diff_history(stale_history, recomputed_history))
        warehouse.replace(PATH_HISTORY, backfill.apply_changes(stored_history, changes))
    return changes
