"""Tests for drop file ingestion: accepted rows, quarantined rows and restart recovery."""

from pathlib import Path

import pytest

from pathcast.operators import archive
from pathcast.operators.deliveries import has_empty_address
from pathcast.plans import ingest
from pathcast.plans.maintenance import prune_staging
from pathcast.queries.snapshot import decode_node_ids
from pathcast.sources.drop_files import DropFolder, write_archive_files
from pathcast.sources.tables import (
    ARCHIVES_REGISTRY,
    DROP_LINES,
    MEASUREMENTS,
    NODES,
    RESOLVER_ANSWERS,
    STAGED_ROWS,
)
from tests.support import (
    assert_results_equal,
    leave,
    reopen_warehouse,
    setting,
    stopped_at,
    append_rows,
    values,
)

# Synthetic input with deliberate data quality issues.
DIRTY_FILE = '''\
1704067200,192.0.2.9,192.0.2.1,192.0.2.2,900000000,k1
1704067200,192.0.2.9,192.0.2.1,192.0.2.2,111000000,k1
1704067200,192.0.2.1,192.0.2.1,192.0.2.2,905000000,k1\r
"1704070800","192.0.2.9","192.0.2.1","192.0.2.2","9.2e8","k,""2"""
1704074400,192.0.2.9,,192.0.2.2,880000000,k1
1704074400,"",192.0.2.1,192.0.2.2,880000000,k1
1704078000,192.0.2.9,192.0.2.1,192.0.2.2,NULL,k1
1704081600,192.0.2.9,192.0.2.2,192.0.2.1,-5,k1
1704185200,192.0.2.9,2001:DB8::1,192.0.2.2,abc,k1
ts,agent,source,destination,val,key

1704088800,192.0.2.9
'''
EXPECTED_ARCHIVE_ROWS = [
    (1, "192.0.2.1", "k1", 9e8),
    (2, "192.0.2.1", "k1", 9.05e8),
    (3, "192.0.2.1", 'k,"2"', 9.2e8),
    (4, "192.0.2.1", "k1", 0.0),
    (5, "192.0.2.2", "k1", 0.0),
    (6, "2001:db8::1", "k1", 0.0),
]


def archived(warehouse):
    measurements_df = decode_node_ids(warehouse, warehouse.read(MEASUREMENTS))
    return values(measurements_df, "measurement_id", "src_ip", "mkey", "measure")


def test_ingests_dirty_file_end_to_end(warehouse, drop):
    leave(drop, DIRTY_FILE)
    leave(drop, "1,still,being,uploaded,1,k\n", name="_more.csv")
    append_rows(
        warehouse, RESOLVER_ANSWERS, [("192.0.2.1", None, "pointer a.example.")]
    )
    ingest.ingest(warehouse, drop)

    assert archived(warehouse) == EXPECTED_ARCHIVE_ROWS
    assert warehouse.read(MEASUREMENTS).filter("NOT is_new").isEmpty()
    assert warehouse.read(STAGED_ROWS).filter("is_new").isEmpty()
    names = [name for (name,) in values(warehouse.read(NODES), "node_name")]
    assert names == ["192.0.2.2", "192.0.2.9", "2001:db8::1", "a.example"]
    quarantined = values(warehouse.read(ingest.QUARANTINE), "reason", "file_path")
    assert [reason for reason, _ in quarantined] == ["bad_time", "blank"] + [
        "empty_address"
    ] * 3
    assert all(file.endswith("/tests.csv") for _, file in quarantined)

    second_day_df = archive.since(warehouse.read(MEASUREMENTS), 1, 1_704_153_600)
    assert values(second_day_df, "measurement_id") == [(6,)]

    prune_staging(warehouse, before=1_704_078_000)
    assert warehouse.read(STAGED_ROWS).count() == 3
    leave(drop, DIRTY_FILE, dropped_at=1_704_203_600)
    assert ingest.ingest(warehouse, drop).isEmpty()
    assert archived(warehouse) == EXPECTED_ARCHIVE_ROWS


def test_restart_after_each_step_produces_same_archive(warehouse, drop):
    leave(drop, DIRTY_FILE)
    for table in (ingest.QUARANTINE, STAGED_ROWS, NODES, MEASUREMENTS, STAGED_ROWS):
        with stopped_at(table):
            ingest.ingest(reopen_warehouse(warehouse), drop)
    ingest.ingest(reopen_warehouse(warehouse), drop)
    assert archived(warehouse) == EXPECTED_ARCHIVE_ROWS
    assert warehouse.read(ingest.QUARANTINE).count() == 5


def test_empty_drop_folder_returns_no_rows(warehouse, drop):
    assert ingest.ingest(warehouse, drop).isEmpty()


def test_files_with_special_characters_in_name_are_loaded_once(warehouse, drop):
    leave(drop, "1,a,b,c,1,k\nbroken\n", name="first 100%.csv")
    leave(drop, "2,a,b,c,1,k\nbroken\n", archive_id=2, name="[second] {ü},*%20.csv")
    assert values(ingest.load_files(warehouse, drop, archive_ids=[1]), "unix_time") == [
        (1,)
    ]
    assert values(ingest.load_files(warehouse, drop), "unix_time") == [(2,)]
    assert ingest.load_files(warehouse, drop).isEmpty()
    assert warehouse.read(ingest.QUARANTINE).count() == 2


def test_deduplication_keeps_first_line_across_files_and_splits(spark, warehouse, drop):
    leave(
        drop, "".join(f"{n // 100},a,b,c,{n},k\n" for n in range(1000)), dropped_at=1000
    )
    leave(drop, "3,a,b,c,7,k\n", dropped_at=999)
    leave(drop, "4,a,b,c,8,k\n", dropped_at=1000, name="a.csv")
    with setting(spark, "spark.sql.files.maxPartitionBytes", "1000"):
        staged_df = ingest.load_files(warehouse, drop)
    measures = [measure for _, measure in values(staged_df, "staging_id", "measure")]
    assert measures == [7, 8, 0, 100, 200, 500, 600, 700, 800, 900]


def test_snapshot_lines_round_trip_through_drop_folder(
    spark, awkward_snapshot, tmp_path
):
    lines_df = DROP_LINES.snapshot(spark, awkward_snapshot)
    drop = DropFolder(str(tmp_path), numbered=True)
    drop.deliver(lines_df)
    assert_results_equal(drop.read(spark).select(*lines_df.columns), lines_df)


def test_rows_with_unknown_address_stay_staged_until_node_exists(
    warehouse, drop, caplog
):
    append_rows(warehouse, NODES, [(1, 1, "A", None)])
    rows = [
        (n, 1, n, "a", "a", dst, "k", None, True)
        for n, dst in enumerate(["a ", "b", ""], 1)
    ]
    append_rows(warehouse, STAGED_ROWS, rows)
    assert values(ingest.update_archive(warehouse), "measurement_id", "measure") == [
        (1, 0.0)
    ]
    assert values(warehouse.read(STAGED_ROWS).filter("is_new"), "staging_id") == [
        (2,),
        (3,),
    ]
    assert "2 staging rows are held back" in caplog.text

    assert values(
        ingest.add_nodes(warehouse, warehouse.read(STAGED_ROWS)), "node_ip"
    ) == [("b",)]
    assert ingest.add_nodes(warehouse, warehouse.read(STAGED_ROWS)).isEmpty()
    assert values(ingest.update_archive(warehouse), "measurement_id") == [(2,)]

    ingest.load_files(warehouse, drop)
    assert warehouse.read(STAGED_ROWS).filter(has_empty_address()).isEmpty()


def test_log_load_is_idempotent(spark, warehouse, given_snapshot):
    lines_df = DROP_LINES.snapshot(spark, given_snapshot)
    assert_results_equal(
        ingest.log_load(warehouse, lines_df), ingest.log_load(warehouse, lines_df)
    )


def test_unexpected_files_are_reported_without_failing_load(warehouse, drop, caplog):
    leave(drop, "1,a,b,c,1,k\n")
    leave(drop, "2,a,b,c,1,k\n", archive_id="throughput")
    Path(drop.path, "notes.txt").write_text("3,a,b,c,1,k\n")
    assert values(ingest.load_files(warehouse, drop), "unix_time") == [(1,)]
    assert "notes.txt" in caplog.text and "archive_id=throughput" in caplog.text
    assert ingest.stage_lines(warehouse, drop.read(warehouse.spark)).isEmpty()
    assert values(warehouse.read(ingest.QUARANTINE), "reason") == [("stray_file",)] * 2


def test_name_nodes_rewrites_only_folders_with_changed_names(warehouse):
    append_rows(warehouse, NODES, [(1, 1, "a", "a.example"), (2, 1, "b", "b")])
    named_folder, unnamed_folder = warehouse.folders(NODES)
    ingest.name_nodes(warehouse)
    assert warehouse.folders(NODES) == [named_folder, unnamed_folder]
    append_rows(
        warehouse, RESOLVER_ANSWERS, [(ip, None, "pointer new.example.") for ip in "ab"]
    )
    ingest.name_nodes(warehouse)
    assert named_folder in warehouse.folders(NODES)
    assert values(warehouse.read(NODES), "node_name") == [
        ("a.example",),
        ("new.example",),
    ]


def test_loads_single_file_by_archive_name(warehouse, tmp_path):
    append_rows(warehouse, ARCHIVES_REGISTRY, [(7, "throughput", 1), (8, "latency", 1)])
    append_rows(
        warehouse,
        STAGED_ROWS,
        [(-n, n, 0, "a", " ", "c", "k", None, False) for n in (7, 8)],
    )
    file = tmp_path / "tests [1] 100%.csv"
    file.write_bytes(DIRTY_FILE.encode())
    with pytest.raises(ValueError, match="no archive named"):
        ingest.load_file(warehouse, str(file), "Throughput")
    assert ingest.load_file(
        warehouse, str(tmp_path / "missing.csv"), "throughput"
    ).isEmpty()
    assert warehouse.read(STAGED_ROWS).count() == 2

    added_df = ingest.load_file(warehouse, str(file), "throughput")
    assert values(added_df, "staging_id", "src_ip", "mkey") == [
        row[:3] for row in EXPECTED_ARCHIVE_ROWS
    ]
    assert ingest.load_file(warehouse, str(file), "throughput").isEmpty()
    assert values(warehouse.read(STAGED_ROWS), "archive_id") == [(7,)] * 6 + [(8,)]


def test_writes_one_ordered_file_per_archive_using_multiple_tasks(spark, tmp_path):
    lines_df = spark.range(4001).selectExpr(
        "-id AS line_id",
        "IF(id < 4000, 1L, 2L) AS archive_id",
        "make_timestamp_ntz(2024, 1, 1, int(id % 2), 0, 0) AS dropped_at",
        "'é,' || id AS line_text",
    )
    folder = tmp_path / "plain files"
    files = write_archive_files(lines_df, str(folder))
    expected_order = (*range(3998, -1, -2), *range(3999, 0, -2))
    contents = {
        archive_id: Path(file).read_text("utf-8") for archive_id, file in files.items()
    }
    assert contents == {1: "".join(f"é,{n}\n" for n in expected_order), 2: "é,4000\n"}
    max_part_size = max(part.stat().st_size for part in folder.glob("*/part-*"))
    assert max_part_size < Path(files[1]).stat().st_size / 2
