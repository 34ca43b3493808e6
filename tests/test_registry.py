"""Tests for managing archives, groups and sets, and for validating user-defined clauses."""

import pytest

from pathcast.operators import groups
from pathcast.operators.sets import ForecastSet, filter_valid_sets
from pathcast.plans import forecast_store, registry
from pathcast.sources import tables
from tests.support import (
    assert_results_equal,
    frame,
    setting,
    stopped_at,
    append_rows,
    values,
)


def test_requests_are_idempotent_and_rejections_are_reported(spark, warehouse, caplog):
    requests = frame(
        spark,
        tables.REGISTRY_REQUESTS.ddl,
        [
            (1, "add_archive", None, "throughput"),
            (2, "add_archive", None, " "),
            (3, "add_group", None, None, "byTime", "0", 0),
            (4, "add_group", None, None, "byHour", None, 2),
            (5, "add_model", "ets", "Throughput", "bytime", None, None, "Enabled", 4),
            (6, "add_model", "ets", "throughput", "byHour", None, None, "Enabled", 2),
        ],
    )
    jobs = (registry.add_archives, registry.add_groups, registry.add_sets)
    assert [job(warehouse, requests).count() for job in jobs * 2] == [1, 1, 1, 0, 0, 0]
    expected = ForecastSet(
        1, "ets", 1, "0", "throughput", "byTime", enabled=True, ranking=4
    )
    assert registry.list_registered_sets(warehouse) == [expected]
    rejected = values(
        warehouse.read(registry.REFUSED_REQUESTS), "request_id", "refusal"
    )
    assert rejected == [(2, "no archive name"), (4, "no clause"), (6, "unknown group")]
    assert "refused: unknown group" in caplog.text


def test_new_archive_does_not_reuse_id_of_orphaned_rows(spark, warehouse):
    append_rows(warehouse, tables.MEASUREMENTS, [(1, 7, 0, 1, 1, 2, 5.0, "k", False)])
    request = frame(
        spark, tables.REGISTRY_REQUESTS.ddl, [(1, "add_archive", None, "latency")]
    )
    assert values(registry.add_archives(warehouse, request), "archive_id") == [(8,)]


def test_interrupted_drop_sets_completes_on_retry(spark, warehouse, awkward_snapshot):
    warehouse.adopt(awkward_snapshot)
    requests = tables.REGISTRY_REQUESTS.snapshot(spark, awkward_snapshot)
    forecasts = warehouse.read(tables.FORECASTS)
    links = forecast_store.links(warehouse)
    with stopped_at(tables.FORECASTS):
        registry.drop_sets(warehouse, requests)
    assert registry.drop_sets(warehouse, requests) == [4, 9]
    assert registry.drop_sets(warehouse, requests) == []
    assert_results_equal(
        warehouse.read(tables.FORECASTS), forecasts.filter("set_id <> 4")
    )
    remaining_links = links.join(forecasts, "forecast_id", "left").filter(
        "set_id IS DISTINCT FROM 4"
    )
    assert_results_equal(
        forecast_store.links(warehouse), remaining_links.select(*links.columns)
    )


def test_clause_must_be_deterministic_function_of_time(spark):
    df = frame(
        spark, "unix_time bigint, measure double", [(0, 1.0), (1_711_000_001, 2.0)]
    )
    valid = ["0", "unix_time % 7", "date_format(from_unixtime(unix_time), 'H')", "NULL"]
    invalid = [
        "",
        "measure",
        "max(unix_time)",
        "rand()",
        "explode(array(1))",
        "'x'",
        "unix_time * 9",
    ]
    failing = groups.find_failing_clauses(
        df, {clause: clause for clause in valid + invalid}
    )
    assert failing.keys() == set(invalid)


def test_clause_is_validated_per_archive(spark):
    df = frame(spark, "archive_id bigint, unix_time bigint", [(1, 0), (2, 5)])
    sets = [ForecastSet(n, "mean", n, "10 DIV unix_time") for n in (1, 2)]
    assert filter_valid_sets(df, sets) == sets[1:]


def test_custom_clause_is_loaded_from_registry_and_evaluated_in_utc(spark, caplog):
    df = frame(
        spark, tables.MEASUREMENTS.ddl, [(n, 1, 3600 * n, 1, 1, 2) for n in range(15)]
    )
    afternoon_clause = "IF(date_format(from_unixtime(unix_time), 'a') = 'PM', 1, NULL)"
    groups_df = frame(
        spark, tables.GROUPS_REGISTRY.ddl, [(1, "afternoon", afternoon_clause, 3)]
    )
    series = groups.series_by_group(df, groups_df)
    assert values(series, "block", "n_rows") == [(None, 12), (1, 3)]
    assert "gives no block for 12 rows" in caplog.text
    agreement = groups.clause_agreement(df, groups_df)
    assert values(agreement, "usable", "n_blocks", "n_disagree") == [(True, 1, 12)]


def test_registry_over_row_limit_raises_instead_of_truncating(spark):
    with setting(spark, groups.REGISTRY_ROWS_SETTING, "3"):
        assert len(groups.collect_registry(spark.range(3))) == 3
        with pytest.raises(ValueError, match=groups.REGISTRY_ROWS_SETTING):
            groups.collect_registry(spark.range(4))
