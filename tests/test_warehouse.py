"""Tests that warehouse commits are atomic across tables and never delete files on disk."""

from pathlib import Path
from unittest.mock import Mock, patch

import pytest

from pathcast.plans import journal
from pathcast.plans.maintenance import compact
from pathcast.session import use_utc, new_scratch_path, get_shared_folder
from pathcast.sources.files import Folder
from pathcast.sources.tables import FORECASTS, STAGED_ROWS, Table
from pathcast.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    assert_results_equal,
    frame,
    reopen_warehouse,
    append_rows,
    values,
)

UNPARTITIONED_TABLE = Table("plain", "id bigint, note string")
PARTITIONED_TABLE = Table(
    "split", "id bigint, part int, note string", partition_by=("part",)
)


def test_unwritten_table_reads_as_empty_with_schema(warehouse):
    df = warehouse.read(PARTITIONED_TABLE)
    assert df.dtypes == [("id", "bigint"), ("part", "int"), ("note", "string")]
    assert df.isEmpty()


def test_aborted_transaction_rolls_back(warehouse):
    append_rows(warehouse, UNPARTITIONED_TABLE, [(1, "kept")])
    with pytest.raises(Stopped), warehouse.transaction():
        warehouse.replace(
            UNPARTITIONED_TABLE,
            frame(warehouse.spark, UNPARTITIONED_TABLE.ddl, [(2, "lost")]),
        )
        append_rows(warehouse, PARTITIONED_TABLE, [(2, 0, "lost")])
        warehouse.set_mark("progress", 1)
        assert values(warehouse.read(UNPARTITIONED_TABLE), "id") == [(2,)]
        assert values(reopen_warehouse(warehouse).read(UNPARTITIONED_TABLE), "id") == [
            (1,)
        ]
        raise Stopped
    for reader in (warehouse, reopen_warehouse(warehouse)):
        assert values(reader.read(UNPARTITIONED_TABLE), "id", "note") == [(1, "kept")]
        assert not reader.exists(PARTITIONED_TABLE)
        assert reader.mark("progress") is None


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.transaction():
        warehouse.set_mark("writer", 1)
        reopen_warehouse(warehouse).set_mark("writer", 2)
    assert warehouse.mark("writer") == 2


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    append_rows(
        warehouse, PARTITIONED_TABLE, [(1, 0, "old"), (2, 0, "old"), (3, 1, "old")]
    )
    replaced_folder, untouched_folder = warehouse.folders(PARTITIONED_TABLE)
    updates_df = frame(
        spark, PARTITIONED_TABLE.ddl, [(1, 0, "old"), (2, 0, "new"), (4, 2, "new")]
    )
    warehouse.replace(PARTITIONED_TABLE, updates_df, partitions=[0, 2])
    result_df = warehouse.read(PARTITIONED_TABLE)
    assert values(result_df, "id", "note") == [
        (1, "old"),
        (2, "new"),
        (3, "old"),
        (4, "new"),
    ]
    assert untouched_folder in warehouse.folders(PARTITIONED_TABLE)
    assert warehouse.unused_folders() == [replaced_folder]
    assert Path(replaced_folder).exists()


def test_warehouse_writes_do_not_modify_source_snapshot(
    spark, warehouse, given_snapshot
):
    snapshot_df = STAGED_ROWS.snapshot(spark, given_snapshot)
    warehouse.adopt(given_snapshot)
    warehouse.replace(STAGED_ROWS, snapshot_df.limit(0), partitions=[True])
    assert_results_equal(
        reopen_warehouse(warehouse).read(STAGED_ROWS), snapshot_df.filter("NOT is_new")
    )
    assert_results_equal(
        compact(warehouse, STAGED_ROWS), snapshot_df.filter("NOT is_new")
    )
    assert all(
        warehouse.root in file for file in warehouse.read(STAGED_ROWS).inputFiles()
    )
    assert not snapshot_df.filter("is_new").isEmpty()
    with pytest.raises(ValueError, match="already holds"):
        warehouse.adopt(given_snapshot)


def test_reading_snapshot_writes_no_files(spark, given_snapshot, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), snapshot=given_snapshot)
    with warehouse.transaction():
        assert not warehouse.read(FORECASTS).isEmpty()
    assert not list(tmp_path.iterdir())
    warehouse.set_mark("progress", 1)
    assert (
        reopen_warehouse(warehouse).read(FORECASTS).count()
        == warehouse.read(FORECASTS).count()
    )


def test_finds_latest_commit_without_directory_listing(warehouse):
    for version in range(1, 12):
        warehouse.set_mark("progress", version)
        with patch.object(Folder, "names", side_effect=AssertionError):
            assert reopen_warehouse(warehouse).mark("progress") == version


def test_change_log_returns_latest_rows_and_compacts_writes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(journal, "WRITES_PER_COMPACTION", 2)
    change_log = journal.ChangeLog(
        Table("notes", "id int, batch_id int"), journal.keep_latest_by(["id"])
    )
    for batch_id, expected_folder_count in enumerate([1, 2, 1, 2]):
        changes_df = frame(
            spark, change_log.table.ddl, [(9, batch_id), (batch_id, batch_id)]
        )
        change_log.record(warehouse, changes_df)
        assert len(warehouse.folders(change_log.table)) == expected_folder_count
    assert values(change_log.read(warehouse), "id", "batch_id") == [
        *zip(range(4), range(4)),
        (9, 3),
    ]


def test_adopt_rejects_folder_without_tables(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError):
        warehouse.adopt(str(tmp_path / "nowhere"))


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_dir_is_required_only_on_cluster(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session)
    session.sparkContext.master = "local[2]"
    assert Path(get_shared_folder(session)).parent == tmp_path


def test_use_utc_persists_in_dataframe_and_restores_session_timezone(spark):
    with use_utc(spark):
        utc_df = spark.range(1).selectExpr(
            "id", "hour(timestamp_seconds(id)) AS inside"
        )
    assert utc_df.selectExpr("inside", "hour(timestamp_seconds(id))").first() == (0, 5)
