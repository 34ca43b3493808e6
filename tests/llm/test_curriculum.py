"""Test that the data mix meets its per-source targets and is ordered according to the schedules."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pathcast.llm.curriculum import build_curriculum
from pathcast.llm.texts import word_count
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs
from tests.support import frame, to_records, setting

SCHEDULES_DDL = "source string, weights array<double>"


def test_capped_targets_are_redistributed_and_positions_follow_schedules(spark):
    counts = {"rising": 900, "falling": 900, "scarce": 20, None: 150, "unplanned": 30}
    sources = Counter(counts).elements()
    docs = documents(
        spark, [(n, "w " * (1 + n % 2 * 2), None, s) for n, s in enumerate(sources)]
    )
    knots = {
        "rising": [0, 1, 2],
        "falling": [4, 2, 0],
        "scarce": [9, 9, 9],
        None: [1, 1, 1],
    }
    schedules = frame(spark, SCHEDULES_DDL, knots.items())
    mix = to_records(build_curriculum(docs, schedules, word_count()))
    with setting(spark, "spark.sql.shuffle.partitions", "9"):
        assert (
            to_records(build_curriculum(docs.repartition(3), schedules, word_count()))
            == mix
        )

    targets = {
        "rising": 2980 / 3,
        "falling": 5960 / 3,
        "scarce": 120,
        None: 900,
        "unplanned": 0,
    }
    assert {row["source"]: row["target"] for row in mix} == pytest.approx(targets)
    assert {row["doc_id"] for row in mix} == set(range(2000))
    sampled = [row for row in mix if row["epoch"] is not None]
    assert (
        sampled
        == mix[: len(sampled)]
        == sorted(sampled, key=lambda row: row["position"])
    )
    assert max(Counter(row["doc_id"] for row in sampled).values()) == 3

    progress = np.linspace(0, 1, 10_001)
    cdfs = {"rising": progress**2, "falling": 1 - (1 - progress) ** 2}
    demand = {
        source: target * cdfs.get(source, progress)
        for source, target in targets.items()
    }
    total_demand = sum(demand.values())
    words_seen = Counter()
    for row in sampled:
        size = len(row["text"].split())
        expected_words = np.interp(row["position"], total_demand, demand[row["source"]])
        assert words_seen[row["source"]] + size / 2 == pytest.approx(
            expected_words, abs=0.01
        )
        words_seen[row["source"]] += size
    assert all(
        abs(words_seen[source] - target) <= 1.5 for source, target in targets.items()
    )


def test_targets_match_iterative_redistribution_of_excess(spark):
    rng = np.random.default_rng(8)
    sizes = rng.integers(1, 30, 25) ** 2
    weights = rng.integers(1, 9, 25).astype(float)
    is_capped = np.zeros(25, bool)
    for _ in sizes:
        budget_per_weight = (2 * sizes.sum() - 3 * sizes[is_capped].sum()) / weights[
            ~is_capped
        ].sum()
        targets = np.where(is_capped, 3 * sizes, budget_per_weight * weights)
        is_capped |= targets > 3 * sizes
    assert 5 < is_capped.sum() < 25

    docs = documents(
        spark, [(n, "w " * size, None, str(n)) for n, size in enumerate(sizes)]
    )
    schedules = frame(
        spark, SCHEDULES_DDL, [(str(n), [w, w]) for n, w in enumerate(weights)]
    )
    mix = to_records(build_curriculum(docs, schedules, word_count(), budget_share=2.0))
    assert {row["doc_id"]: row["target"] for row in mix} == pytest.approx(
        dict(enumerate(targets))
    )


def test_edge_case_rows_when_budget_exceeds_all_caps(spark):
    schedules = frame(spark, SCHEDULES_DDL, [(None, [0.0, 0.0, 1.0])])
    mix = build_curriculum(
        documents(spark, EDGE_CASE_ROWS), schedules, word_count(), 9.0, max_epochs=2
    )
    sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, text in EDGE_CASE_ROWS
    ]
    expected = [
        (doc, 2 * n, epoch) for doc, n in sizes for epoch in ((0, 1) if n else [None])
    ]
    assert outputs(mix, "taken", "epoch") == Counter(expected)


def test_duplicate_rows_are_spread_across_training_order_and_partitions(spark):
    rows = (
        [(n, "w w") for n in range(1, 1001)] + [(0, "w w")] * 1000 + [(None, "")] * 2000
    )
    docs = documents(spark, rows)
    schedules = frame(spark, SCHEDULES_DDL, [(None, [1.0, 1.0])])
    with setting(spark, "spark.sql.adaptive.enabled", "false"):
        mix = build_curriculum(docs, schedules, word_count())
        mix = to_records(mix.withColumn("task", F.spark_partition_id()))
    assert max(Counter(row.pop("task") for row in mix).values()) < 1500
    duplicate_counts = Counter(
        i // 500 for i, row in enumerate(mix) if row["doc_id"] == 0
    )
    assert duplicate_counts.total() == 1000 and all(
        200 < duplicate_counts[quarter] < 300 for quarter in range(4)
    )
    assert (
        to_records(build_curriculum(docs.repartition(3), schedules, word_count()))
        == mix
    )


def test_empty_input_and_mismatched_schedule_lengths(spark):
    docs = documents(spark, [])
    assert (
        build_curriculum(docs, frame(spark, SCHEDULES_DDL, []), word_count()).collect()
        == []
    )
    with pytest.raises(ValueError, match="knots"):
        build_curriculum(
            docs,
            frame(spark, SCHEDULES_DDL, [("a", [1, 2]), ("b", [1, 2, 3])]),
            word_count(),
        )
