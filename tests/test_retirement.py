"""Test that drop files are moved exactly once, only after being loaded, and are never deleted."""

from pathlib import Path
from unittest.mock import patch

import pytest

from pathcast.plans import ingest
from pathcast.sources.drop_files import DropFolder, move_loaded_files
from pathcast.sources.files import Folder
from pathcast.sources.tables import MEASUREMENTS, STAGED_ROWS
from pathcast.streaming.intake import ingest_job
from tests.support import (
    Stopped,
    leave,
    reopen_warehouse,
    spark_work,
    stopped_at,
    values,
)


def read_csv_contents(folder):
    return sorted(file.read_text() for file in Path(folder).rglob("*.csv"))


def read_delivery_log(warehouse):
    return values(
        warehouse.read(ingest.DELIVERY_LOG),
        "run_id",
        "archive_id",
        "n_lines",
        "n_added",
    )


def test_files_are_moved_after_commit_and_can_be_redelivered(warehouse, drop):
    leave(drop, "1,a,b,c,1,k\n\n1,a,b,c,2,k\n")
    leave(drop, "", archive_id=2)
    with stopped_at(STAGED_ROWS):
        ingest.load_files(warehouse, drop, run_id="stopped")
    assert len(read_csv_contents(drop.path)) == 2

    ingest.load_files(warehouse, drop, run_id="first")
    assert not list(Path(drop.path).iterdir())
    leave(drop, "1,a,b,c,3,k\n")
    leave(drop, "9,still,being,uploaded,1,k\n", name="_more.csv")
    ingest.load_files(warehouse, drop, run_id="second")
    paths_before = sorted(Path(warehouse.root).rglob("*"))
    ingest.load_files(warehouse, drop, run_id="idle")

    assert sorted(Path(warehouse.root).rglob("*")) == paths_before
    assert read_delivery_log(warehouse) == [
        ("first", 1, 3, 1),
        ("first", 2, 0, 0),
        ("second", 1, 1, 0),
    ]
    assert values(warehouse.read(STAGED_ROWS), "measure") == [(1.0,)]
    assert read_csv_contents(drop.path) == ["9,still,being,uploaded,1,k\n"]
    assert len(read_csv_contents(f"{drop.path}-retired")) == 3


def test_failure_between_commit_and_move_causes_no_duplicates_or_data_loss(
    warehouse, drop
):
    leave(drop, "1,a,b,c,1,k\nbroken\n")
    with patch.object(Folder, "move", side_effect=Stopped), pytest.raises(Stopped):
        ingest.load_files(warehouse, drop, run_id="first")
    leave(drop, "2,a,b,c,1,k\n", name="later.csv")
    ingest.load_files(reopen_warehouse(warehouse), drop, run_id="second")
    assert read_delivery_log(warehouse) == [("first", 1, 2, 1), ("second", 1, 1, 1)]
    assert warehouse.read(ingest.QUARANTINE).count() == 1
    assert not read_csv_contents(drop.path)


def test_file_arriving_during_move_stays_in_drop_folder(spark, drop):
    leave(drop, "loaded")
    (files,), original_move = drop.waiting(spark, None, 10), Folder.move

    def add_file_then_move(folder, *args):
        if folder.path == drop.path:
            leave(drop, "unseen", name="racing.csv")
        original_move(folder, *args)

    with patch.object(Folder, "move", add_file_then_move):
        move_loaded_files(spark, drop.path, files, drop.new_retirement())
    assert (
        read_csv_contents(drop.path),
        read_csv_contents(f"{drop.path}-retired"),
    ) == (["unseen"], ["loaded"])


def test_listing_skips_loaded_files_and_finds_late_file(spark, tmp_path):
    drop = DropFolder(str(tmp_path / "drop"), retired=str(tmp_path / "drop/_done"))
    for i in range(2000):
        leave(drop, "", dropped_at=1000 - i // 100, name=f"{i}.csv")
    batches = list(drop.waiting(spark, None, at_once=950))
    assert [len(files) for files in batches] == [1000, 1000]
    assert batches[0][0].path.startswith("dropped_at=981/")
    for files in batches:
        move_loaded_files(spark, drop.path, files, drop.new_retirement())

    leave(drop, "late", dropped_at=990)
    with patch.object(
        Folder, "files", autospec=True, side_effect=Folder.files
    ) as files_spy:
        ((late_file,),) = drop.waiting(spark, None, at_once=950)
    assert (late_file.path, files_spy.call_count) == (
        "dropped_at=990/archive_id=1/tests.csv",
        1,
    )


def test_file_backlog_is_loaded_in_ordered_batches(warehouse, drop):
    leave(drop, "1,a,b,c,2,k\n2,a,b,c,2,k\n", dropped_at=10)
    leave(drop, "1,a,b,c,1,k\n", dropped_at=9)
    added = ingest.load_files(warehouse, drop, files_at_once=1)
    assert values(added, "staging_id", "unix_time", "measure") == [
        (1, 1, 1.0),
        (2, 2, 2.0),
    ]


def test_stream_moves_loaded_files_when_next_batch_starts(warehouse, drop):
    for unix_time, dropped_at in enumerate((20, 30, 10)):
        leave(drop, f"{unix_time},a,b,c,1,k\n", dropped_at=dropped_at)
        ingest_job(warehouse, drop).drain()
    assert values(warehouse.read(MEASUREMENTS), "unix_time") == [(0,), (1,), (2,)]
    assert (
        len(read_csv_contents(drop.path)),
        len(read_csv_contents(f"{drop.path}-retired")),
    ) == (1, 2)
    assert not Path(drop.path, "dropped_at=20").exists()


def test_ingest_avoids_count_actions_and_cleans_up_scratch_tables(
    spark, warehouse, drop
):
    leave(drop, "1,a,b,c,1,k\n")
    ingest.ingest(warehouse, drop)
    leave(drop, "2,a,b,d,1,k\nbroken\n")
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(scratch_dir.glob("pathcast-*"))
    dataframe_cls = type(spark.range(0))
    with (
        patch.multiple(
            dataframe_cls, collect=None, count=None, isEmpty=None, toArrow=None
        ),
        spark_work(spark) as metrics,
    ):
        added = ingest.ingest(warehouse, drop)
    assert added.count() == 1
    assert metrics.jobs <= 30
    assert set(scratch_dir.glob("pathcast-*")) == paths_before
