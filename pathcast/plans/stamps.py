"""Staleness detection for derived tables, based on a fingerprint of their sources."""

import hashlib
import json
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pathcast.sources.tables import Table
from pathcast.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DerivedTableMetadata:
    """Metadata for a derived table, invalidated when any of its ``sources`` changes.

    ``sources`` maps each table to the partitions to track, or ``None`` for all. A job that also
    updates the derived table should modify the sources inside ``kept``. Any other change is safe
    but triggers a rebuild.
    """

    name: str
    sources: Mapping[Table, Collection | None]

    def read(self, warehouse: Warehouse) -> dict | None:
        """Return the stored metadata, or ``None`` if it is missing or stale."""
        fingerprint, metadata = json.loads(warehouse.mark(self.name) or "[null, null]")
        return (
            metadata
            if metadata is not None and fingerprint == self._basis(warehouse)
            else None
        )

    def write(self, warehouse: Warehouse, metadata: dict) -> None:
        """Store the metadata with the current source fingerprint, marking the table up to date."""
        warehouse.set_mark(self.name, json.dumps([self._basis(warehouse), metadata]))

    @contextmanager
    def kept(self, warehouse: Warehouse) -> Iterator[dict | None]:
        """Yield the metadata and write it back with any edits; yield ``None`` if it is invalid."""
        with warehouse.transaction():
            metadata = self.read(warehouse)
            yield metadata
            if metadata is not None:
                self.write(warehouse, metadata)

    def _basis(self, warehouse: Warehouse) -> str:
        digest = hashlib.sha256()
        for table, partitions in self.sources.items():
            folders = [
                f.removeprefix(warehouse.root)
                for f in warehouse.folders(table, partitions)
            ]
            digest.update(
                repr((folders, partitions or warehouse.version(table))).encode()
            )
        return digest.hexdigest()
