"""Parquet tables with atomic multi-table transactions.

Spark cannot update Parquet in place, and overwriting a folder loses data if the job fails midway.
Every write therefore goes to a new folder, and a numbered JSON commit file, written last, lists
the folders that make up each table. Nothing is ever deleted; ``unused_folders`` lists what a
retention policy may remove. A warehouse supports only one writer at a time.
"""

import copy
import json
import uuid
from collections.abc import Collection, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathcast.session import use_small_partitions
from pathcast.sources.files import Folder
from pathcast.sources.tables import SERVICE_TABLES, Table

COMMITS_DIR = "_commits"


@dataclass
class _TableManifest:
    """The data folders and optional base snapshot that make up a table.

    ``superseded`` lists the overwritten partitions, which are filtered out of the snapshot on read.
    """

    folders: list[str] = field(default_factory=list)
    snapshot: str | None = None
    superseded: list = field(default_factory=list)
    version: int = 0


class Warehouse:
    """The tables under one root folder. A table that was never written reads as empty.

    A new warehouse can be bootstrapped from a ``snapshot`` folder, which is neither copied nor
    modified. Nothing is written under the root until a job makes a change.
    """

    def __init__(self, spark: SparkSession, root: str, snapshot: str | None = None):
        self.spark = spark
        self._files = Folder(spark, root)
        self.root = self._files.path
        self._tables = self._tables_of(snapshot) if snapshot else {}
        self._marks: dict[str, int | str] = {}
        self._commit = 0
        self._in_transaction = False
        self._in_place: dict[Table, Column] = {}

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all changes in the block atomically. A nested transaction joins the outer one."""
        if self._in_transaction:
            yield
            return
        self._refresh()
        previous_state = copy.deepcopy((self._tables, self._marks))
        self._in_transaction = True
        try:
            yield
            if (self._tables, self._marks) != previous_state:
                self._write_commit()
        except BaseException:
            self._tables, self._marks = previous_state
            raise
        finally:
            self._in_transaction = False

    @contextmanager
    def in_place(self, table: Table, condition: Column | bool = True) -> Iterator[None]:
        """Within the block, write rows matching ``condition`` without the ``rebalance`` shuffle.

        Use this for rows that are already clustered by partition, or that span so few partitions
        that every task can afford to open a file in each.
        """
        previous_conditions, self._in_place = self._in_place, {
            **self._in_place,
            table: F.lit(condition),
        }
        try:
            yield
        finally:
            self._in_place = previous_conditions

    def adopt(self, data_dir: str) -> None:
        """Commit a snapshot folder as the initial state, so later sessions need not specify it."""
        manifests = self._tables_of(data_dir)
        with self.transaction():
            if self._tables:
                raise ValueError(f"{self.root} already holds tables")
            self._tables = manifests

    def read(self, table: Table, partitions: Collection | None = None) -> DataFrame:
        """Read the current version of the table. Later changes don't affect the DataFrame.

        ``partitions`` are values of the first partition column. When given, all other partitions
        are pruned without listing their folders.
        """
        manifest = self._content(table)
        folders = self.folders(table, partitions)
        if manifest.snapshot is None:
            return self._scan(table, folders)
        snapshot_df = table.snapshot(self.spark, manifest.snapshot)
        if manifest.superseded:
            snapshot_df = snapshot_df.filter(
                ~F.col(table.partition_by[0]).isin(manifest.superseded)
            )
        if partitions is not None:
            snapshot_df = snapshot_df.filter(
                F.col(table.partition_by[0]).isin(list(partitions))
            )
        return snapshot_df.union(self._scan(table, folders)) if folders else snapshot_df

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and return its rows, read back from the written files."""
        with self.transaction():
            new_folders = self._write(table, df)
            self._edit(table).folders += new_folders
        return self._scan(table, self._paths(table, new_folders))

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection | None = None
    ) -> DataFrame:
        """Drop all of the table's rows, or only the given ``partitions``, then append ``df``."""
        with self.transaction():
            manifest = self._edit(table)
            if partitions is None:
                manifest.folders, manifest.snapshot, manifest.superseded = [], None, []
            else:
                manifest.folders = [
                    f for f in manifest.folders if not _in_partitions(f, partitions)
                ]
                manifest.superseded = sorted({*manifest.superseded, *partitions})
            return self.append(table, df)

    def mark(self, name: str) -> int | str | None:
        """Return a commit metadata value, such as the last assigned id or last processed batch."""
        self._refresh()
        return self._marks.get(name)

    def set_mark(self, name: str, value: int | str) -> None:
        """Store a commit metadata value, to be read with ``mark``."""
        with self.transaction():
            self._marks[name] = value

    def exists(self, table: Table) -> bool:
        """Return whether the table has been written or registered from a snapshot."""
        self._refresh()
        return table.name in self._tables

    def version(self, table: Table) -> int:
        """Return the number of the commit that last changed the table."""
        return self._content(table).version

    def folders(self, table: Table, partitions: Collection | None = None) -> list[str]:
        """Return the table's current data folders, optionally limited to ``partitions``."""
        all_folders = self._content(table).folders
        return self._paths(
            table,
            [folder for folder in all_folders if _in_partitions(folder, partitions)],
        )

    def unused_folders(self) -> list[str]:
        """List folders from overwritten or uncommitted writes. Call only when no job is running."""
        self._refresh()
        unused = []
        for name, manifest in self._tables.items():
            referenced = set(manifest.folders)
            partitioned_writes = {
                folder.split("/")[0] for folder in referenced
            } - referenced
            for write_dir in self._files.names(name):
                candidates = (
                    self._partitions(name, write_dir)
                    if write_dir in partitioned_writes
                    else [write_dir]
                )
                unused += [
                    f"{self.root}/{name}/{folder}"
                    for folder in candidates
                    if folder not in referenced
                ]
        return unused

    def _tables_of(self, data_dir: str) -> dict[str, _TableManifest]:
        snapshot = Folder(self.spark, data_dir)
        file_names = snapshot.names()
        tables = [
            table for table in SERVICE_TABLES if f"{table.name}.parquet" in file_names
        ]
        if not tables:
            raise FileNotFoundError(f"no service tables in {data_dir}")
        return {table.name: _TableManifest(snapshot=snapshot.uri) for table in tables}

    def _content(self, table: Table) -> _TableManifest:
        self._refresh()
        return self._tables.get(table.name, _TableManifest())

    def _edit(self, table: Table) -> _TableManifest:
        manifest = self._tables.setdefault(table.name, _TableManifest())
        manifest.version = self._commit + 1
        return manifest

    def _write(self, table: Table, df: DataFrame) -> list[str]:
        """Write to a new folder and return it, or its top-level partitions if partitioned."""
        write_dir = f"write={self._commit + 1:08d}-{uuid.uuid4().hex[:12]}"
        df = table.conform(df)
        with use_small_partitions(self.spark) if table.rebalance else nullcontext():
            df = self._rebalanced(table, df) if table.rebalance else df
            writer = df.write.format(table.format).partitionBy(*table.partition_by)
            writer.save(f"{self.root}/{table.name}/{write_dir}")
        return (
            self._partitions(table.name, write_dir)
            if table.partition_by
            else [write_dir]
        )

    def _rebalanced(self, table: Table, df: DataFrame) -> DataFrame:
        if table not in self._in_place:
            return df.hint("rebalance", *table.partition_by)
        skip_shuffle = self._in_place[table].eqNullSafe(True)
        return (
            df.filter(~skip_shuffle)
            .hint("rebalance", *table.partition_by)
            .union(df.filter(skip_shuffle))
        )

    def _partitions(self, table_name: str, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{partition}"
            for partition in self._files.names(f"{table_name}/{write_dir}")
        ]

    def _paths(self, table: Table, folders: list[str]) -> list[str]:
        return [f"{self.root}/{table.name}/{folder}" for folder in folders]

    def _scan(self, table: Table, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.range(0).limit(0).select().to(table.schema)
        reader = self.spark.read.format(table.format).schema(table.ddl)
        df = reader.load(folders, basePath=f"{self.root}/{table.name}")
        return df.selectExpr(*table.schema.names)

    def _refresh(self) -> None:
        if self._in_transaction or not self._files.exists(
            _commit_file_path(self._commit + 1)
        ):
            return
        # Commit numbers are contiguous, so exponential search finds the latest without a listing.
        step = 1
        while step:
            if self._files.exists(_commit_file_path(self._commit + step)):
                self._commit, step = self._commit + step, 2 * step
            else:
                step //= 2
        state = json.loads(self._files.read_text(_commit_file_path(self._commit)))
        self._tables = {
            name: _TableManifest(**manifest)
            for name, manifest in state["tables"].items()
        }
        self._marks = state["marks"]

    def _write_commit(self) -> None:
        manifests = {name: asdict(manifest) for name, manifest in self._tables.items()}
        commit_json = json.dumps({"tables": manifests, "marks": self._marks}, indent=1)
        self._files.create_text(_commit_file_path(self._commit + 1), commit_json)
        self._commit += 1


def _in_partitions(folder: str, partitions: Collection | None) -> bool:
    """Return whether a folder belongs to one of ``partitions``. ``None`` matches every folder."""
    if partitions is None:
        return True
    partition_values = (
        value if isinstance(value, str) else str(value).lower() for value in partitions
    )
    return unquote(folder.rpartition("=")[2]) in partition_values


def _commit_file_path(commit_number: int) -> str:
    return f"{COMMITS_DIR}/{commit_number:08d}.json"
