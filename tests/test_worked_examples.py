"""Test queries against hand-computed results on small snapshots with ties and boundary cases."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pytest

from pathcast.queries import accuracy, audit, ingest, reports, series
from pathcast.queries.snapshot import NOW
from pathcast.sources import tables
from tests.awkward import HOURLY_CLAUSE, write_snapshot
from tests.support import assert_results_equal

HOUR = 3600
REGISTRIES = {
    tables.STATUSES: [(1, "Enabled"), (2, "Disabled")],
    tables.ARCHIVES_REGISTRY: [(1, "throughput", 1)],
    tables.GROUPS_REGISTRY: [(1, "byTime", "0", 0), (2, "byHour", HOURLY_CLAUSE, 2)],
}


def forecast(forecast_id, src_id, fcast, block=0, pending=False, seq=1):
    """Build a forecast row for the path to node 9, with set_id = forecast_id // 100."""
    return (
        forecast_id,
        forecast_id // 100,
        fcast,
        src_id,
        9,
        None,
        block,
        pending,
        10,
        seq,
    )


def links(*id_pairs):
    """Build forecast map rows from (forecast_id, measurement_id) pairs."""
    return [(map_id, *reversed(pair)) for map_id, pair in enumerate(id_pairs)]


# Nodes 1 and 2 have the same name ignoring case, and nodes 3 and 4 both have a null name.
# In each pair, the node with the higher ID has the older measurement.
STAR_TABLES = {
    tables.MODELS_REGISTRY: [
        (1, "ets", 1, 1, 1, 4),
        (2, "ets", 1, 2, 1, 4),
        (3, "mean", 1, 1, 2, 9),
    ],
    tables.NODES: [
        (node_id, 1, f"192.0.2.{node_id}", name)
        for node_id, name in {1: "Twin", 2: "twin", 3: None, 4: None, 9: "hub"}.items()
    ],
    tables.MEASUREMENTS: [
        (11, 1, NOW - HOUR, 9, 1, 9, 1e6, "k", False),
        (12, 1, NOW - 25 * HOUR - 180, 9, 2, 9, None, "k", False),
        (13, 1, NOW - 2 * HOUR, 9, 3, 9, 3e6, "k", False),
        (14, 1, NOW - 74 * HOUR, 9, 4, 9, 0.0, "k", False),
        (15, 1, NOW - 72 * HOUR, 9, 5, 9, 4e6, "k", False),
        (16, 1, NOW - HOUR, 9, 9, 1, 3e6, "k", False),
    ],
    tables.FORECASTS: [
        forecast(101, 1, 3e6),
        forecast(102, 1, 2.5e6, pending=True),
        forecast(103, 1, 9e6, pending=True, seq=2),
        forecast(104, 2, 3.5e6),
        forecast(105, 3, None),
        forecast(106, 4, 2e6),
        forecast(107, 5, 4e6),
        forecast(200, 4, 0.0, pending=True),
        forecast(201, 1, 1e6, block=23),
        forecast(202, 2, 3.5e6),
        forecast(203, 3, 5e6, block=22),
        forecast(204, 4, 0.0, block=22),
        forecast(205, 3, 7e6, pending=True),
        forecast(301, 1, 3e6),
        forecast(302, 1, 1e6, pending=True, seq=2),
        forecast(303, 2, 1e6),
    ],
    tables.FORECAST_MAP: links(
        *zip([101, 104, 105, 106, 107], [11, 12, 13, 14, 15]),
        *zip([201, 202, 203, 204], [11, 12, 13, 14]),
        *[(104, 0), (301, 11), (302, 11), (302, 16), (999, 11)],
    ),
}

# One path steps from 0 to 4 to 8. Its last two measurements follow gaps of 300 and 301 seconds.
STEP_TIMES = [*range(100, 2000, 100), 2200, 2501]
STEP_VALUES = [0.0] * 10 + [4.0] + [8.0] * 10
SAME_SECOND_TESTS = [
    (5, 1, 8.0),
    (5, 2, 2.0),
    (6, 1, None),
    (6, 2, 0.0),
    (7, 1, 1.0),
    (7, 1, 9.0),
]
STEP_FORECASTS = {12: 17.0, 13: 23.0, 14: 16.0, 16: 32.0, 17: 32.0}
STEP_TABLES = {
    tables.MODELS_REGISTRY: [(1, "ets", 1, 1, 1, 4)],
    tables.MEASUREMENTS: [
        *(
            (row_id, 1, time, 1, 1, 9, value, "k", row_id in (7, 8, 17, 18))
            for row_id, (time, value) in enumerate(zip(STEP_TIMES, STEP_VALUES), 1)
        ),
        *(
            (row_id, 1, time, mon_id, 3, 9, value, str(row_id), False)
            for row_id, (time, mon_id, value) in enumerate(SAME_SECOND_TESTS, 30)
        ),
    ],
    tables.FORECASTS: [
        forecast(150 - row_id, 1, fcast) for row_id, fcast in STEP_FORECASTS.items()
    ],
    tables.FORECAST_MAP: links(*((150 - row_id, row_id) for row_id in STEP_FORECASTS)),
}

# Path 1 is constant at 8 within a single hour, except for a null and a 2 with the same timestamp.
# Paths 2 and 3 are 0 in the last second of each day's first hour, and high in the next second.
DIP_TESTS = [
    *((1, time, 8.0) for time in range(39)),
    (1, 39, None),
    (1, 39, 2.0),
    (1, 40, 8.0),
]
DAILY_TESTS = [
    (src_id, (24 * day + 1) * HOUR + offset_seconds, value)
    for src_id, peak_value in ((2, 512.0), (3, 1.0))
    for day in range(11)
    for offset_seconds, value in ((-1, 0.0), (0, peak_value))
]
SEASONAL_TABLES = {
    tables.MEASUREMENTS: [
        (row_id, 1, time, row_id, src_id, 9, value, "k", False)
        for row_id, (src_id, time, value) in enumerate(DIP_TESTS + DAILY_TESTS)
    ]
}

# All lines are synthetic, including the malformed ones. The later file has the lower line IDs.
EARLY = datetime(2024, 3, 31, 22)
LATE = datetime(2024, 3, 31, 23)
DUPLICATE_TABLES = {
    tables.STAGED_ROWS: [(1, 1, 5, " M ", "A", "b", "k", 1.0, False)],
    tables.DROP_LINES: [
        (7, 1, EARLY, "10,m,a,b,2e3,k"),
        (8, 1, EARLY, "10, M,a,b,2000,k"),
        (9, 1, EARLY, ""),
        (10, 1, EARLY, "5,m,a,b,NaN,k"),
        (11, 1, EARLY, "5,m,a,b,1,K"),
        (1, 1, LATE, "10,m,a,b,-1,k"),
        (2, 1, LATE, "10,m,a,b,7,k"),
        (3, 1, LATE, "5,m,a,b,0,k"),
        (4, 1, LATE, "5,m,,b,9,K"),
        (5, 2, LATE, "5,m,a,b,3,k"),
    ],
}

STAR_EXPECTED = {
    reports.report_by_time: (
        "line_no src_id idx wrt",
        [(1, 3, None, "2.0"), (2, 4, 2, "74.0"), (3, 1, 2, "1.0"), (4, 2, 4, "25.1")],
    ),
    reports.report_by_hour: (
        "line_no src_id block grp idx",
        [(1, 4, 22, 22, 0), (2, 3, 22, 22, 5), (3, 2, 0, 22, 4), (4, 1, 23, 23, 1)],
    ),
    reports.report_by_hour_per_path: (
        "line_no src_id idx",
        [(1, 3, 7), (2, 2, 4), (3, 1, 1)],
    ),
    reports.report_csv: (
        "set_id line_no line_text",
        [
            (1, 1, ",hub,2,74.0,0"),
            (1, 2, ",hub,,2.0,0"),
            (1, 3, "twin,hub,4,25.1,0"),
            (1, 4, "Twin,hub,2,1.0,0"),
            (2, 1, ",hub,0,74.0,22"),
            (2, 2, ",hub,5,2.0,22"),
            (2, 3, "twin,hub,4,25.1,0"),
            (2, 4, "Twin,hub,1,1.0,23"),
            (3, 1, "Twin,hub,1,1.0,0"),
        ],
    ),
    reports.ranked_forecast_per_path: (
        "src_id forecast_id n_offers",
        [(1, 102, 1), (2, 104, 2), (3, 205, 1), (4, 106, 2), (5, 107, 1)],
    ),
    reports.best_sources_per_destination: (
        "place src_id age_seconds n_sources",
        [(1, 2, 90_180, 4), (2, 5, 259_200, 4), (3, 1, 3600, 4)],
    ),
    reports.best_hour_per_path: (
        "src_id best_hour worst_hour",
        [(3, 0, 22), (4, 0, 0)],
    ),
    audit.unreported_paths: (
        "src_id reason",
        [(4, "stale"), (5, "unknown_node"), (9, "too_short")],
    ),
    audit.forecast_store_faults: (
        "forecast_id fault",
        [
            (104, "missing_measurement"),
            (107, "unknown_node"),
            (301, "shared_measurement"),
            (302, "many_measurements"),
            (302, "pending_matched"),
            (302, "shared_measurement"),
            (303, "settled_unmatched"),
            (999, "missing_forecast"),
        ],
    ),
    accuracy.forecast_accuracy: (
        "set_id cycle_label n_pairs bias smape",
        [
            (1, "1", 4, 1.875e6, 1.25),
            (1, "all", 4, 1.875e6, 1.25),
            (2, "1", 4, 1.375e6, 0.625),
            (2, "all", 4, 1.375e6, 0.625),
            (3, "1", 1, 2e6, 1.0),
            (3, "2", 2, -1e6, 0.5),
            (3, "all", 3, 0.0, 2 / 3),
        ],
    ),
    accuracy.best_set_per_path: (
        "src_id set_id n_sets runner_up_mae",
        [
            (1, 2, 3, 4e6 / 3),
            (2, 1, 2, 3.5e6),
            (3, 2, 1, None),
            (4, 2, 2, 2e6),
            (5, 1, 1, None),
        ],
    ),
    accuracy.forecast_error_bands: (
        "forecast_id n_ratios hi80",
        [(102, 4, 2.5e6), (103, 0, None), (200, 3, 0.0), (205, 3, 7e6), (302, 0, None)],
    ),
}
STEP_EXPECTED = {
    accuracy.forecast_actuals: (
        "measurement_id miss",
        [(12, 9.0), (13, 15.0), (14, 8.0), (16, 24.0), (17, 24.0)],
    ),
    accuracy.shortfall_streaks: (
        "first_id n_pairs delivered_share",
        [(12, 2, 0.4), (16, 2, 0.25)],
    ),
    audit.level_shifts: (
        "shift_id n_before n_after mean_before mean_after explained",
        [(11, 10, 11, 0.0, 84 / 11, 21 / 22)],
    ),
    audit.measurement_gaps: ("gap_start gap_seconds usual_seconds", [(2200, 301, 100)]),
    audit.monitor_disagreement: (
        "n_ties n_tied_rows mean_spread max_spread",
        [(2, 4, 0.375, 0.75)],
    ),
    audit.migrate_forecast_store: (
        "measurement_id origin_time",
        [(12, 1100), (13, 1200), (14, 1300), (16, 1500), (17, 1600)],
    ),
    audit.expire_settled_forecasts: (
        "forecast_id outcome",
        [
            (133, "frontier"),
            (134, "expired"),
            (136, "expired"),
            (137, "expired"),
            (138, "newest"),
        ],
    ),
    series.series_states: (
        "src_id n_rows n_new n_unmatched frontier_id backlog series_state",
        [(1, 21, 4, 16, 17, 4, "live"), (3, 6, 0, 6, None, None, "short")],
    ),
    series.due_histories: (
        "origin_id history_values",
        [(17, [0.0] * 3 + [4.0] + [8.0] * 6)],
    ),
    series.late_measurements: (
        "measurement_id seconds_late in_next_history",
        [(7, 1000, False), (8, 900, True)],
    ),
    series.unmatched_measurements: (
        "measurement_id reason",
        [
            *((row_id, "warm_up") for row_id in range(1, 11)),
            *((row_id, "passed") for row_id in (11, 15)),
            *((row_id, "waiting") for row_id in range(18, 22)),
            *((row_id, "warm_up") for row_id in range(30, 36)),
        ],
    ),
}
SEASONAL_EXPECTED = {
    accuracy.history_length_backtest: (
        "model_name base n_targets mae rmse",
        [
            (
                model,
                history_length,
                2,
                sum(errors) / 2,
                math.hypot(*errors) / math.sqrt(2),
            )
            for history_length in (5, 10, 20, 40)
            for model, errors in (
                ("mean", (6 - 8 / history_length, 14 / history_length)),
                ("median", (6, 0)),
                ("drift", (2, 6 + 6 / (history_length - 1))),
            )
        ],
    ),
    accuracy.grouping_backtest: (
        "src_id n_targets mae_by_time mae_by_hour better",
        [
            (1, 32, 15 / 32, 15 / 32, "byTime"),
            (2, 2, 341.0, 0.0, "byHour"),
            (3, 2, 341 / 512, 0.0, "byTime"),
        ],
    ),
}
DUPLICATE_EXPECTED = {
    ingest.drop_file_load_log: (
        "archive_id dropped_at n_lines n_refused n_known n_repeated n_loaded first_time last_time",
        [
            (1, EARLY, 5, 1, 1, 1, 2, 5, 10),
            (1, LATE, 4, 1, 1, 2, 0, None, None),
            (2, LATE, 1, 0, 0, 0, 1, 5, 5),
        ],
    ),
    ingest.conflicting_redeliveries: (
        "archive_id unix_time n_lines n_values kept_value latest_value",
        [(1, 10, 4, 3, 2000.0, 7.0)],
    ),
}
EXAMPLES = (
    (STAR_TABLES, STAR_EXPECTED),
    (STEP_TABLES, STEP_EXPECTED),
    (SEASONAL_TABLES, SEASONAL_EXPECTED),
    (DUPLICATE_TABLES, DUPLICATE_EXPECTED),
)
EXPECTED_BY_QUERY = {
    query: expected
    for _, expected_results in EXAMPLES
    for query, expected in expected_results.items()
}


@pytest.fixture(scope="module")
def runs(spark, tmp_path_factory):
    def run_query(query, snapshot_dir):
        return query(spark.newSession(), str(snapshot_dir)).toArrow()

    futures = {}
    with ThreadPoolExecutor(max_workers=6) as pool:
        for rows_by_table, expected_results in EXAMPLES:
            snapshot_dir = tmp_path_factory.mktemp("worked")
            write_snapshot(snapshot_dir, REGISTRIES | rows_by_table, random.Random(0))
            futures |= {
                query: pool.submit(run_query, query, snapshot_dir)
                for query in expected_results
            }
    return futures


@pytest.mark.parametrize("query", EXPECTED_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_hand_computed_result(runs, query):
    columns, expected_rows = EXPECTED_BY_QUERY[query]
    column_names = columns.split()
    assert_results_equal(
        runs[query].result().select(column_names),
        [dict(zip(column_names, row)) for row in expected_rows],
    )
