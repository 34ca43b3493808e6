"""Merge-on-read state tables: each run appends its changes instead of rewriting every row."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.sources.tables import Table
from pathcast.sources.warehouse import Warehouse

WRITES_PER_COMPACTION = 24


@dataclass(frozen=True)
class ChangeLog:
    """An unpartitioned ``table`` of changes, which ``merge`` reduces to one row per key."""

    table: Table
    merge: Callable[[DataFrame], DataFrame]

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current state, with one row per key."""
        rows = warehouse.read(self.table)
        return self.merge(rows) if len(warehouse.folders(self.table)) > 1 else rows

    def record(self, warehouse: Warehouse, changes: DataFrame) -> None:
        """Append ``changes``, which must have one row per key, and periodically compact the log."""
        with warehouse.transaction():
            warehouse.append(self.table, changes)
            if len(warehouse.folders(self.table)) > WRITES_PER_COMPACTION:
                warehouse.replace(self.table, self.read(warehouse))


def keep_latest_by(key: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a ``merge`` function that keeps the row with the highest ``batch_id`` per key."""

    def merge(rows: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*rows.columns), "batch_id").alias("newest")
        return rows.groupBy(*key).agg(latest_row).select("newest.*")

    return merge
