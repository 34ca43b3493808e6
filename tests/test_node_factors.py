"""Tests that node factors match the closed-form ridge regression solution."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from pathcast.models import node_factors
from pathcast.models.node_factors import fit_node_factors
from pathcast.plans import training
from pathcast.queries import models as queries
from pathcast.session import stored_with
from pathcast.sources.tables import MEASUREMENTS
from tests.support import (
    assert_results_equal,
    parametrize_queries,
    frame,
    load_ordered_series,
    plan_of,
    append_rows,
    values,
)


def reference_node_factors(data_dir):
    by_archive = defaultdict(dict)
    for (archive_id, *endpoints), rows in load_ordered_series(data_dir).items():
        if log_values := [math.log(y) for _, _, y in rows if y > 0]:
            by_archive[archive_id][tuple(zip(("out", "in"), endpoints))] = np.mean(
                log_values
            )
    for archive_id, paths in by_archive.items():
        degree = Counter(endpoint for path in paths for endpoint in path)
        design = np.array(
            [[endpoint in path for endpoint in degree] for path in paths], float
        )
        y = np.array(list(paths.values()))
        normal_matrix = design.T @ design + np.eye(len(degree))
        factors = dict(
            zip(
                degree,
                np.exp(np.linalg.solve(normal_matrix, design.T @ (y - y.mean()))),
            )
        )
        for node_id in {node_id for _, node_id in degree}:
            yield {
                "archive_id": archive_id,
                "node_id": node_id,
                "n_out": degree["out", node_id],
                "n_in": degree["in", node_id],
                "send_factor": float(factors.get(("out", node_id), 1)),
                "receive_factor": float(factors.get(("in", node_id), 1)),
                "base_rate": math.exp(y.mean()),
            }


@parametrize_queries(queries.node_rate_factors)
def test_factors_match_closed_form_solution(result, snapshot):
    assert_results_equal(result, reference_node_factors(snapshot))


def test_raises_when_fit_does_not_converge(spark, given_snapshot):
    with pytest.raises(ArithmeticError, match="not converged"):
        fit_node_factors(MEASUREMENTS.snapshot(spark, given_snapshot), max_iterations=1)


def test_empty_archive_has_no_factors(warehouse):
    assert training.train_node_factors(warehouse).isEmpty()


def test_estimates_pairs_of_known_and_unknown_nodes(spark, warehouse):
    factors = [(1, 1, 1, 1, 2.0, 0.1, 100.0), (1, 2, 1, 1, 0.5, 3.0, 100.0)]
    append_rows(warehouse, training.NODE_FACTORS, factors)
    pairs = [(1, 1, 2), (1, 2, 1), (1, 8, 9), (1, 9, 2), (2, 1, 2)]
    pairs_df = frame(spark, "archive_id bigint, src_id bigint, dst_id bigint", pairs)
    estimates = values(
        training.estimate_pairs(warehouse, pairs_df), *pairs_df.columns, "estimate"
    )
    assert [row[-1] for row in estimates] == pytest.approx([600, 5, 100, 300, None])


def test_iterations_use_sort_merge_joins_without_broadcast(spark, monkeypatch):
    plans = []

    def stored_with_spy(df, **aggregates):
        plans.append(plan_of(df))
        return stored_with(df, **aggregates)

    monkeypatch.setattr(node_factors, "stored_with", stored_with_spy)
    rows = [(n, 1, n, 0, n % 2, n % 3, n + 1.0) for n in range(5)]
    assert fit_node_factors(frame(spark, MEASUREMENTS.ddl, rows)).count() == 3
    assert len(plans) > 1
    assert all(
        plan.count("SortMergeJoin") == 2 and "Broadcast" not in plan for plan in plans
    )
