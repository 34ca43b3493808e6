"""Tests for forecast expiry and node merging: retained rows, restart recovery and idempotency."""

from pathcast.plans import maintenance, reports
from pathcast.plans.ids import reserve_ids
from pathcast.plans.series import load_series
from pathcast.queries.snapshot import NOW
from pathcast.sources.tables import FORECAST_MAP, FORECASTS, MEASUREMENTS, NODES
from pathcast.terms import SERIES
from tests.support import frame, reopen_warehouse, stopped_at, append_rows, values


def test_expiry_preserves_frontiers_and_report_lines(warehouse, awkward_snapshot):
    def collect_outputs():
        frontiers = values(load_series(warehouse).frontiers(), *SERIES, "frontier_id")
        return frontiers, values(
            reports.publish_csv(warehouse, NOW), "set_id", "line_text"
        )

    warehouse.adopt(awkward_snapshot)
    outputs_before = collect_outputs()
    n_links = warehouse.read(FORECAST_MAP).count()
    with stopped_at(FORECAST_MAP):
        maintenance.expire_forecasts(warehouse, NOW)
    outcomes_df = maintenance.expire_forecasts(reopen_warehouse(warehouse), NOW)

    expired_link_counts = [
        n for (n,) in values(outcomes_df.filter("outcome = 'expired'"), "n_links")
    ]
    assert expired_link_counts
    assert warehouse.read(FORECASTS).count() == outcomes_df.count() - len(
        expired_link_counts
    )
    assert warehouse.read(FORECAST_MAP).count() == n_links - sum(expired_link_counts)
    assert collect_outputs() == outputs_before
    assert (
        maintenance.expire_forecasts(warehouse, NOW)
        .filter("outcome = 'expired'")
        .isEmpty()
    )


def test_node_merge_consolidates_split_path_and_is_idempotent(spark, warehouse):
    append_rows(
        warehouse, NODES, [(1, 1, "a", "one"), (2, 1, "b", None), (3, 2, "A", None)]
    )
    append_rows(warehouse, MEASUREMENTS, [(11, 1, 5, 1, 1, 2, 1.0, "k", False)])
    append_rows(warehouse, FORECASTS, [(20, 1, 1.0, 1, 2, None, 0, False, 10, 1)])
    append_rows(warehouse, FORECAST_MAP, [(31, 11, 20), (32, 0, 20)])
    reserve_ids(warehouse, "node_id", 0)
    external_data = {
        NODES: [(4, 1, " A", "other"), (2, 1, "A", "its id is taken")],
        MEASUREMENTS: [
            (10, 1, 5, 4, 1, 2, 2.0, "k", True),
            (12, 1, 5, 4, 4, 2, 3.0, "K", True),
        ],
        FORECASTS: [(21, 1, 1.0, 4, 99, 5, 0, True, 10, 1)],
        FORECAST_MAP: [(33, 10, 20)],
    }
    external_data = {
        table: frame(spark, table.ddl, rows) for table, rows in external_data.items()
    }
    with stopped_at(FORECASTS):
        maintenance.merge_duplicate_nodes(warehouse, external_data)
    changes_df = maintenance.merge_duplicate_nodes(
        reopen_warehouse(warehouse), external_data
    )

    assert values(changes_df, *changes_df.columns) == [
        ("forecast", 21, None, None, 1, 99, None),
        ("link", 31, None, None, None, None, 10),
        ("link", 33, 31, None, None, None, None),
        ("measurement", 10, None, 1, 1, 2, None),
        ("measurement", 11, 10, None, None, None, None),
        ("measurement", 12, None, 1, 1, 2, None),
        ("node", 4, 1, None, None, None, None),
    ]
    assert values(warehouse.read(NODES), "node_id", "node_ip") == [
        (1, "a"),
        (2, "b"),
        (3, "A"),
    ]
    assert values(warehouse.read(MEASUREMENTS), "mon_id", "measure") == [
        (1, 2.0),
        (1, 3.0),
    ]
    assert values(warehouse.read(FORECAST_MAP), "map_id", "measurement_id") == [
        (31, 10),
        (32, 0),
    ]
    assert reserve_ids(warehouse, "node_id", 0) == 99
    assert maintenance.merge_duplicate_nodes(warehouse).isEmpty()
