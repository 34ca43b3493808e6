"""Optional copies of the archive and links, optimized for queries that cannot prune by date.

``MEASUREMENTS_BY_HOST`` is clustered by source and destination. ``MEASUREMENTS_BY_ID`` and
``LINKS_BY_MEASUREMENT`` are co-bucketed, so joining them needs no shuffle. Once a copy is built,
loads and runs append to it within their own commits. Any other change to its source makes the copy
stale, and it is not used until it is rebuilt.
"""

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators import archive
from pathcast.operators.lookup import find_hot_measurement_ids, with_slots
from pathcast.operators.zorder import sort_by_z_order
from pathcast.plans.stamps import DerivedTableMetadata
from pathcast.session import parallelism, with_setting
from pathcast.sources.files import Folder
from pathcast.sources.tables import FORECAST_MAP, MEASUREMENTS, NODES, Table
from pathcast.sources.warehouse import Warehouse
from pathcast.terms import TIME_ORDER

_MEASUREMENT_COLUMNS_DDL = (
    "measurement_id bigint, archive_id bigint, unix_time bigint, src_id bigint, dst_id bigint,"
    " measure double"
)


class TableCopy(ABC):
    """A copy of a ``source`` table with a different physical layout."""

    def __init__(self, name: str, ddl: str, source: Table):
        self.table, self.source = Table(name, ddl), source
        self._stamp = DerivedTableMetadata(f"layout of {name}", {source: None})

    def read(self, warehouse: Warehouse) -> DataFrame | None:
        """Return the copy, or ``None`` if it is stale or has not been built."""
        metadata = self._stamp.read(warehouse)
        return None if metadata is None else self._read(warehouse, metadata)

    def build(self, warehouse: Warehouse, **metadata) -> DataFrame:
        """Rebuild the copy from the full source with the given settings and return it."""
        with warehouse.transaction():
            self._write(warehouse, metadata, warehouse.read(self.source), anew=True)
            self._stamp.write(warehouse, metadata)
        return self._read(warehouse, metadata)

    @contextmanager
    def kept(self, warehouse: Warehouse) -> Iterator[Callable[[DataFrame], None]]:
        """Keep the copy in sync across a block that passes added rows to the yielded callback."""
        added_batches = []
        with self._stamp.kept(warehouse) as metadata:
            yield added_batches.append
            for rows in added_batches if metadata is not None else ():
                self._write(warehouse, metadata, rows, anew=False)

    @abstractmethod
    def _read(self, warehouse: Warehouse, metadata: dict) -> DataFrame: ...

    @abstractmethod
    def _write(
        self, warehouse: Warehouse, metadata: dict, rows: DataFrame, anew: bool
    ) -> None: ...


class _PathClusteredCopy(TableCopy):
    """A copy Z-ordered by source and destination, with ``group_rows`` rows per Parquet row group."""

    def _read(self, warehouse: Warehouse, metadata: dict) -> DataFrame:
        return warehouse.read(self.table)

    def _write(
        self, warehouse: Warehouse, metadata: dict, rows: DataFrame, anew: bool
    ) -> None:
        clustered = sort_by_z_order(
            self.table.conform(rows), ("src_id", "dst_id"), TIME_ORDER
        )
        with with_setting(
            warehouse.spark, "parquet.block.row.count.limit", metadata["group_rows"]
        ):
            (warehouse.replace if anew else warehouse.append)(self.table, clustered)


class _BucketedCopy(TableCopy):
    """A catalog table with ``buckets`` buckets on its first column and one partition per write.

    The table is external and is re-registered by any session that needs it. Only committed writes
    are read, so files left by an interrupted write are ignored.
    """

    def _read(self, warehouse: Warehouse, metadata: dict) -> DataFrame:
        name = self._declared(warehouse, metadata)
        partition_specs = " ".join(
            f"PARTITION (write = '{write_id}')" for write_id in metadata["writes"]
        )
        warehouse.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
        return (
            warehouse.spark.table(name)
            .filter(F.col("write").isin(metadata["writes"]))
            .drop("write")
        )

    def _write(
        self, warehouse: Warehouse, metadata: dict, rows: DataFrame, anew: bool
    ) -> None:
        metadata.setdefault("writes", []).append(uuid.uuid4().hex)
        if "slot" in self.table.schema.names:
            rows = with_slots(rows, metadata["busy_ids"])
        bucketed = self.table.conform(rows).repartition(
            metadata["buckets"], self.table.schema.names[0]
        )
        bucketed = bucketed.withColumn("write", F.lit(metadata["writes"][-1]))
        bucketed.write.insertInto(self._declared(warehouse, metadata))

    def _declared(self, warehouse: Warehouse, metadata: dict) -> str:
        name = f"{self.table.name}_{metadata['writes'][0]}"
        bucket_key = self.table.schema.names[0]
        warehouse.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {name} ({self.table.ddl}, write string) USING parquet
                PARTITIONED BY (write) LOCATION {{path}}
                CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {metadata["buckets"]} BUCKETS""",
            path=Folder(warehouse.spark, f"{warehouse.root}/bucketed/{name}").uri,
        )
        return name


MEASUREMENTS_BY_HOST = _PathClusteredCopy(
    "measurements_by_host",
    f"{_MEASUREMENT_COLUMNS_DDL}, mon_id bigint, mkey string",
    MEASUREMENTS,
)
MEASUREMENTS_BY_ID = _BucketedCopy(
    "measurements_by_id", f"{_MEASUREMENT_COLUMNS_DDL}, test_date date", MEASUREMENTS
)
LINKS_BY_MEASUREMENT = _BucketedCopy(
    "links_by_measurement",
    "slot bigint, map_id bigint, measurement_id bigint, forecast_id bigint",
    FORECAST_MAP,
)


def append_measurements(warehouse: Warehouse, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to the archive and its copies, and return them as stored."""
    with (
        MEASUREMENTS_BY_HOST.kept(warehouse) as append_to_host_copy,
        MEASUREMENTS_BY_ID.kept(warehouse) as append_to_id_copy,
    ):
        added = warehouse.append(MEASUREMENTS, rows)
        append_to_host_copy(added)
        append_to_id_copy(added)
    return added


@contextmanager
def same_measurements(warehouse: Warehouse) -> Iterator[None]:
    """Keep the archive's copies valid across a block that changes only its flags or file layout."""
    with MEASUREMENTS_BY_HOST.kept(warehouse), MEASUREMENTS_BY_ID.kept(warehouse):
        yield


def cluster_by_host(warehouse: Warehouse, group_rows: int = 100_000) -> DataFrame:
    """Build ``MEASUREMENTS_BY_HOST``. A host lookup reads about ``sqrt(n)`` of ``n`` row groups."""
    return MEASUREMENTS_BY_HOST.build(warehouse, group_rows=str(group_rows))


def read_host_measurements(
    warehouse: Warehouse,
    sources: Collection[str] = (),
    destinations: Collection[str] = (),
    since: int | None = None,
) -> DataFrame:
    """Return the tests sent or received by the given addresses.

    Reads the host-clustered copy, building it first if it is missing or stale. See
    ``operators.archive.filter_by_hosts``.
    """
    rows = MEASUREMENTS_BY_HOST.read(warehouse)
    rows = cluster_by_host(warehouse) if rows is None else rows
    recent = rows if since is None else rows.filter(F.col("unix_time") >= since)
    return archive.filter_by_hosts(recent, warehouse.read(NODES), sources, destinations)


def bucket_by_measurement(warehouse: Warehouse, buckets: int | None = None) -> None:
    """Build both bucketed copies, salting links to hot ids across all buckets to avoid skew."""
    buckets = buckets or parallelism(warehouse.spark)
    with warehouse.transaction():
        MEASUREMENTS_BY_ID.build(warehouse, buckets=buckets)
        hot_ids = find_hot_measurement_ids(warehouse.read(FORECAST_MAP))
        LINKS_BY_MEASUREMENT.build(warehouse, buckets=buckets, busy_ids=hot_ids)


def read_links_and_measurements(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Return both sides of the link-to-measurement join, using bucketed copies where available.

    The links may include orphans whose forecast no longer exists.
    """
    copies = (
        (copy, copy.read(warehouse))
        for copy in (LINKS_BY_MEASUREMENT, MEASUREMENTS_BY_ID)
    )
    return tuple(
        warehouse.read(copy.source) if rows is None else rows for copy, rows in copies
    )
