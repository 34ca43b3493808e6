"""Helpers for building small tables and comparing results."""

import io
import math
import uuid
from collections import defaultdict
from contextlib import contextmanager, redirect_stdout
from functools import reduce
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pathcast.session import build_session
from pathcast.sources.warehouse import Warehouse


def build_test_session(temp_dir):
    """Build a local SparkSession in a time zone far from UTC to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[6]",
            "spark.driver.memory": "6g",
            # On tiny tables, optimising generated code takes longer than running it.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g -Xmn384m"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.default.parallelism": "4",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@contextmanager
def setting(spark, name, value):
    """Temporarily override a Spark session config value."""
    previous = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous)


def parametrize_queries(*queries):
    """Parametrize a test so that it receives the ``result`` of each query on each snapshot."""
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


class Stopped(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def stopped_at(table):
    """Inject a failure just after files are written for ``table``, and assert the job fails."""
    original_append = Warehouse.append

    def append_then_fail(warehouse, target, rows):
        result = original_append(warehouse, target, rows)
        if target is table:
            raise Stopped
        return result

    with patch.object(Warehouse, "append", append_then_fail):
        with pytest.raises((Stopped, StreamingQueryException)) as exc_info:
            yield
    assert exc_info.type is Stopped or "Stopped" in str(exc_info.value)


def reopen_warehouse(warehouse):
    """Return a new ``Warehouse`` on the same root, simulating a process restart."""
    return Warehouse(warehouse.spark, warehouse.root)


def frame(spark, ddl, rows):
    """Create a DataFrame from tuples or dicts, filling missing columns with null."""
    schema = StructType.fromDDL(ddl)
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def append_rows(warehouse, table, rows):
    """Append rows to a table, in any format accepted by ``frame``."""
    warehouse.append(table, frame(warehouse.spark, table.ddl, rows))


def leave(drop_folder, text, archive_id=1, dropped_at=1_704_200_000, name="tests.csv"):
    """Write an input file to a partition directory of the drop folder."""
    partition_dir = Path(
        drop_folder.path, f"dropped_at={dropped_at}", f"archive_id={archive_id}"
    )
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / name).write_bytes(text.encode())


def run_sql(data_dir, sql):
    """Run a DuckDB query over a snapshot's tables and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {file.stem} AS FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def to_records(result):
    """Convert a DataFrame or Arrow table to a list of dicts."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    return result.to_pylist() if isinstance(result, pa.Table) else list(result)


def values(rows, *columns):
    """Collect the given columns of a DataFrame or Arrow table as a sorted list of tuples."""
    if isinstance(rows, pa.Table):
        return sorted(zip(*(rows[name].to_pylist() for name in columns)), key=_sort_key)
    return sorted(
        (tuple(row) for row in rows.select(*columns).collect()), key=_sort_key
    )


def assert_results_equal(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point error."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(actual, pa.Table) and isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
    actual, expected = to_records(actual), to_records(expected)
    assert len(actual) == len(expected)
    if not actual:
        return
    assert actual[0].keys() == expected[0].keys()
    columns = sorted(
        actual[0], key=lambda name: any(isinstance(r[name], float) for r in actual)
    )
    sorted_results = (
        sorted(([row[name] for name in columns] for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(*sorted_results):
        assert _close(
            actual_row, expected_row
        ), f"{columns}: {actual_row} is not {expected_row}"


def plan_of(rows, mode="simple"):
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain(mode)
    return buffer.getvalue()


def collect_plan_metrics(rows):
    """Execute ``rows`` and return ``(description, metrics)`` for each node of the executed plan."""

    def walk(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from walk(node.plan())
        else:
            metrics = as_java(node.metrics())
            yield node.simpleString(25), {
                name: metrics[name].value() for name in metrics
            }
            for child in as_java(node.children()):
                yield from walk(child)

    as_java = getattr(
        rows.sparkSession._jvm, "scala.jdk.javaapi.CollectionConverters"
    ).asJava
    rows.collect()
    return list(walk(rows._jdf.queryExecution().executedPlan()))


@contextmanager
def spark_work(spark):
    """Yield the block's job count and read, write and shuffle metrics, populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = SimpleNamespace()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    job_ids = tracker.getJobIdsForGroup(job_group)
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # Missing stages are safe to ignore: Spark evicts skipped stages first, and they did no work.
    stages = [
        status_store.lastStageAttempt(n) for n in stage_ids if tracker.getStageInfo(n)
    ]
    metrics.jobs = len(job_ids)
    metrics.rows_read = sum(stage.inputRecords() for stage in stages)
    metrics.rows_written = sum(stage.outputRecords() for stage in stages)
    metrics.rows_shuffled = sum(stage.shuffleWriteRecords() for stage in stages)
    metrics.bytes_shuffled = sum(stage.shuffleWriteBytes() for stage in stages)


def load_ordered_series(data_dir, key="archive_id, src_id, dst_id"):
    """Load a snapshot's measurements as ``{key: [(unix_time, id, value), ...]}``, oldest first."""
    sql = f"""SELECT [{key}] AS key, unix_time, measurement_id, coalesce(measure, 0) AS y
              FROM measurements ORDER BY unix_time, measurement_id"""
    series = defaultdict(list)
    for row in to_records(run_sql(data_dir, sql)):
        series[tuple(row["key"])].append(
            (row["unix_time"], row["measurement_id"], row["y"])
        )
    return series


def smooth(window):
    """Apply exponential smoothing, as a pure-Python reference for the ``smooth`` model."""
    return reduce(lambda level, value: level + 0.5 * (value - level), window)


def _sort_key(row):
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _close(got, wanted):
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_close, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
