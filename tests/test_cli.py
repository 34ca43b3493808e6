"""End-to-end CLI tests, from warehouse initialisation to report publishing."""

import json
from pathlib import Path

import pytest

from pathcast.cli import build_parser
from pathcast.plans.forecasting import RUN_FORECASTS
from pathcast.sources.tables import RESOLVER_ANSWERS, STAGED_ROWS
from tests.support import frame, values


@pytest.fixture
def run(warehouse, capsys):
    """Return a function that runs a CLI command on the test session and returns its stdout."""

    def run_command(command_line):
        args = build_parser().parse_args(
            ["--warehouse", warehouse.root, *command_line.split()]
        )
        args.command(warehouse, args)
        return capsys.readouterr().out.strip()

    return run_command


def test_end_to_end_from_empty_warehouse(spark, run, tmp_path):
    input_dir = tmp_path / "drop/dropped_at=50000/archive_id=1"
    input_dir.mkdir(parents=True)
    lines = (
        f"{3600 * n},192.0.2.1,192.0.2.1,192.0.2.2,{900 + n}e6,k\n"
        for n in range(1, 13)
    )
    (input_dir / "tests.csv").write_text("".join(lines))
    # The DNS resolver answer is synthetic test data.
    answers_df = frame(
        spark, RESOLVER_ANSWERS.ddl, [("192.0.2.1", None, "pointer a.example.")]
    )
    answers_df.write.parquet(f"{tmp_path}/answers")

    run("init")
    run("add-archive throughput")
    run("add-group byTime --clause 0 --time-block 0")
    run("add-set ets throughput byTime --ranking 4 --enabled")
    run(f"hourly {tmp_path}/drop --run-id first --archives throughput")
    run(f"name-nodes {tmp_path}/answers")
    run("compact forecasts")

    (csv_report,) = Path(run("publish csv --now 48600")).glob("part-*")
    assert csv_report.read_text() == "a.example,192.0.2.2,911,1.5,0\n"
    (json_report,) = Path(run("report json ets throughput byTime --per-path")).glob(
        "part-*"
    )
    assert json.loads(json.loads(json_report.read_text())["rows"][0])["idx"] == 911
    assert "ets_throughput_byTime" in run("check-set ETS throughput byTime")
    run("lay-out --buckets 2")
    run(f"look-up {tmp_path}/sent --sources 192.0.2.1 --since 7200")
    assert spark.read.parquet(f"{tmp_path}/sent").count() == 11
    assert (
        spark.read.parquet(run("horizons ets throughput byTime --steps 2")).count() == 8
    )
    run(f"relays ets throughput byTime {tmp_path}/relays")
    assert (
        run("skip-backlog ets throughput byTime --run-id skip") == "series restarted: 0"
    )
    assert run("settle") == "forecasts settled: 0"
    assert run("drop-set ets throughput byTime") == "dropped sets: [1]"
    assert "/forecasts/" in run("unused-folders")
    with pytest.raises(SystemExit, match="no such set"):
        run("roll ets throughput byTime --run-id second")


def test_end_to_end_from_existing_snapshot(run, warehouse, given_snapshot, tmp_path):
    run(f"init --snapshot {given_snapshot}")
    run(f"watch {tmp_path}/drop")
    run("roll drift udprate byTime --run-id outage --drain --base 5 --cycles 2")
    assert set(values(warehouse.read(RUN_FORECASTS), "base", "seq")) == {(5, 1), (5, 2)}
    assert all(Path(folder).is_dir() for folder in run("rebuild median").splitlines())
    run("prune-staging --before 9999999999")
    assert warehouse.read(STAGED_ROWS).filter("NOT is_new").isEmpty()
