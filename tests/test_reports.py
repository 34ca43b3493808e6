"""Tests for the report files published to downstream consumers."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from pathcast.plans import reports
from pathcast.plans.registry import list_registered_sets
from pathcast.queries.reports_sql import CSV_LINES, JSON_ELEMENTS
from pathcast.queries.snapshot import NOW
from tests.support import to_records, run_sql, setting


@pytest.fixture(params=[reports.LINES_PER_FILE, 7], ids=["one file", "several files"])
def service(request, spark, warehouse, awkward_snapshot, monkeypatch):
    monkeypatch.setattr(reports, "LINES_PER_FILE", request.param)
    warehouse.adopt(awkward_snapshot)
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        yield warehouse


def files_by_set(warehouse, table):
    return {
        int(folder.rpartition("=")[2]): sorted(Path(folder).glob("part-*"))
        for folder in warehouse.folders(table)
    }


def read_files_text(files):
    return "".join(file.read_text(encoding="utf-8") for file in files)


def test_csv_files_contain_latest_report_in_line_order(service, awkward_snapshot):
    reports.publish_csv(service, NOW - 9000)
    reports.publish_csv(service, NOW)
    expected = {}
    for row in to_records(run_sql(awkward_snapshot, f"{CSV_LINES} ORDER BY line_no")):
        expected.setdefault(row["set_id"], []).append(row["line_text"])
    written = files_by_set(service, reports.CSV_REPORTS)
    assert {
        set_id: read_files_text(files).splitlines() for set_id, files in written.items()
    } == expected
    assert (max(map(len, written.values())) > 1) == (reports.LINES_PER_FILE == 7)


def test_publishes_one_valid_json_document_per_set(service, awkward_snapshot):
    reports.publish_json(service, NOW)
    elements = to_records(run_sql(awkward_snapshot, f"{JSON_ELEMENTS} ORDER BY pos"))
    written = files_by_set(service, reports.JSON_REPORTS)
    sets = list_registered_sets(service)
    assert (
        written.keys()
        == {fset.set_id for fset in sets}
        > {row["set_id"] for row in elements}
    )
    for fset in sets:
        (document,) = written[fset.set_id]
        assert json.loads(document.read_bytes()) == {
            "name": f"Forecast indexes - Archive: {fset.archive_name} - Grouping: {fset.group_name}",
            "rows": [
                row["row_json"] for row in elements if row["set_id"] == fset.set_id
            ],
        }


def test_set_report_is_written_in_line_order_to_its_own_partition(service):
    for grouping in ("byHour", "byTime", "byHour"):
        report = reports.generate_set_report(service, "throughput", grouping, NOW)
    written = files_by_set(service, reports.SET_REPORTS)
    assert len(service.folders(reports.SET_REPORTS)) == len(written) == 2
    line_numbers = [
        n for file in written[2] for n in pq.read_table(file)["line_no"].to_pylist()
    ]
    assert line_numbers == list(range(1, report.count() + 1))
    assert reports.generate_set_report(
        service, "throughput", "byNothing", NOW
    ).isEmpty()
