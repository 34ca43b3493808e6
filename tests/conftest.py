"""Shared Spark session and test data fixtures."""

import os
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from pathcast.operators.ordered import SLICE_ROWS_SETTING
from pathcast.sources import tables
from pathcast.sources.drop_files import DropFolder
from pathcast.sources.warehouse import Warehouse
from tests.awkward import write_edge_case_snapshot
from tests.support import setting, build_test_session, append_rows

# Force the large-table code paths on a few dozen rows: sliced series, salted keys, no broadcasts.
HUGE_TABLE_SETTINGS = {
    SLICE_ROWS_SETTING: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
SETTINGS_BY_SNAPSHOT = {"given": {}, "awkward": HUGE_TABLE_SETTINGS}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Return the SparkSession shared by all tests."""
    return build_test_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def given_snapshot():
    """Return the path of the smallest snapshot in ``TEST_DATA_DIR``."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


@pytest.fixture(scope="session")
def awkward_snapshot(tmp_path_factory):
    """Write a skewed snapshot with every data quality issue that the schemas allow."""
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_snapshot(folder)
    return str(folder)


@pytest.fixture(params=list(SETTINGS_BY_SNAPSHOT))
def snapshot(request):
    """Parametrize a test over both snapshots."""
    return request.getfixturevalue(f"{request.param}_snapshot")


@pytest.fixture(scope="session")
def query_runs(request, spark):
    """Run the queries needed by the selected tests and return their futures for ``result``.

    Queries on tiny tables mostly wait for Spark's scheduler, so they run concurrently, each in
    its own session.
    """

    def run_query(query, data_dir, settings):
        session = spark.newSession()
        for name, value in settings.items():
            session.conf.set(name, value)
        return query(session, data_dir).toArrow()

    futures = {}
    with ThreadPoolExecutor(max_workers=6) as pool:
        for item in reversed(request.session.items):
            if "result" in item.fixturenames:
                query, name = (
                    item.callspec.params["query"],
                    item.callspec.params["snapshot"],
                )
                folder = request.getfixturevalue(f"{name}_snapshot")
                futures[query, folder] = pool.submit(
                    run_query, query, folder, SETTINGS_BY_SNAPSHOT[name]
                )
    return futures


@pytest.fixture
def result(query_runs, query, snapshot):
    """Return the query's output on the snapshot as an Arrow table.

    The query is selected with ``support.parametrize_queries``.
    """
    return query_runs[query, snapshot].result()


@pytest.fixture
def tiny_slices(spark):
    """Apply ``HUGE_TABLE_SETTINGS`` to the shared session."""
    with ExitStack() as stack:
        for name, value in HUGE_TABLE_SETTINGS.items():
            stack.enter_context(setting(spark, name, value))
        yield


@pytest.fixture
def warehouse(spark, tmp_path):
    """Return an empty warehouse."""
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def service(warehouse):
    """Return a warehouse with two named nodes and one enabled chronological ``smooth`` set."""
    append_rows(warehouse, tables.STATUSES, [(1, "Enabled"), (2, "Disabled")])
    append_rows(warehouse, tables.ARCHIVES_REGISTRY, [(1, "throughput", 1)])
    append_rows(warehouse, tables.GROUPS_REGISTRY, [(1, "byTime", "0", 0)])
    append_rows(warehouse, tables.MODELS_REGISTRY, [(1, "smooth", 1, 1, 1, 4)])
    append_rows(
        warehouse, tables.NODES, [(1, 1, "a", "a.example"), (2, 1, "b", "b.example")]
    )
    return warehouse


@pytest.fixture
def drop(tmp_path):
    """Return an empty drop folder."""
    return DropFolder(str(tmp_path / "drop"))
