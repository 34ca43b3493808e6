"""Test incremental k-means against a Python integer reference that recomputes every distance."""

import hashlib
import math
import random
from collections import Counter

import pytest

from pathcast.llm.clustering import cluster_vectors
from tests.support import frame, spark_work, values

NAN, INFINITY = float("nan"), float("inf")
INVALID_VECTORS = [
    None,
    [],
    [1.0, 2.0],
    [1.0] * 4,
    [0, None, 0],
    [NAN, 0, 0],
    [0, 0, -INFINITY],
]


def reference_kmeans(rows, n_clusters, rounds, seed=0):
    rows = [(vec_id, [math.floor(1024 * x) for x in vector]) for vec_id, vector in rows]

    def sampling_key(row):
        vec_id, vector = row
        return (
            vec_id is None,
            hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(),
            vector,
        )

    def find_nearest(vector):
        distances = [
            sum((x - c) ** 2 for x, c in zip(vector, centroid))
            for centroid in centroids
        ]
        return distances.index(min(distances)), min(distances)

    centroids = [vector for _, vector in sorted(rows, key=sampling_key)[:n_clusters]]
    for _ in range(rounds):
        assignments = [(find_nearest(vector)[0], vector) for _, vector in rows]
        for cluster_id in range(len(centroids)):
            if members := [
                vector for cluster, vector in assignments if cluster == cluster_id
            ]:
                centroids[cluster_id] = [
                    sum(column) // len(members) for column in zip(*members)
                ]
    return (
        Counter((vec_id, *find_nearest(vector)) for vec_id, vector in rows),
        centroids,
    )


def run_clustering(spark, rows, n_clusters, **kwargs):
    conflicting_columns = (
        f"'{name}' AS {name}" for name in ("vector", "dots", "cluster", "draw", "norm")
    )
    df = frame(spark, "vec_id long, embedding array<double>", rows).selectExpr(
        "*", *conflicting_columns
    )
    return cluster_vectors(df, n_clusters, dimension=3, **kwargs)


def outcome(clustering):
    return Counter(values(clustering.assignments, "*")), clustering.centroids.tolist()


def generate_vectors(n_rows, spread=1.0):
    rng = random.Random(n_rows)
    return [
        (n, [spread * rng.gauss(n % 3 - 1, 0.7) for _ in range(3)])
        for n in range(n_rows)
    ]


@pytest.mark.parametrize("rounds", [0, 4])
def test_incremental_updates_match_full_recomputation(spark, rounds):
    rows = (
        generate_vectors(300)
        + [(7, [0.5, -0.5, 0.0])] * 100
        + [(None, [0.0, -0.0, -1e-9])]
    )
    clustering = run_clustering(
        spark, [*rows, *enumerate(INVALID_VECTORS, 1000)], 5, rounds=rounds, seed=3
    )
    assert outcome(clustering) == reference_kmeans(rows, 5, rounds, seed=3)


def test_multiplies_only_changed_components_and_stops_on_convergence(spark):
    rows = [(n, [x, 1.0, 1.0]) for n, x in enumerate([1.0, 2.0, 3.0, 50.0, 52.0, 60.0])]
    clustering = run_clustering(spark, rows, 2, rounds=50)
    assert outcome(clustering) == reference_kmeans(rows, 2, 50)
    assert clustering.n_changes[0] == 6 and set(clustering.n_changes[1:]) <= {1, 2}
    assert len(clustering.n_changes) < 5


def test_later_rounds_scan_the_matrix_about_once(spark):
    rows = generate_vectors(2000)
    with spark_work(spark) as metrics:
        clustering = run_clustering(spark, rows, 5, rounds=5)
    # Centroid initialization and the initial sums also scan every row.
    assert len(clustering.n_changes) == 6 and 8 <= metrics.rows_read / len(rows) < 9


def test_warm_start_resumes_training_or_only_assigns_clusters(spark):
    rows = generate_vectors(200)
    initial = run_clustering(spark, rows, 4, rounds=1)
    resumed = run_clustering(spark, rows, 4, rounds=2, start=initial.centroids)
    assert outcome(resumed) == reference_kmeans(rows, 4, 3) != outcome(initial)

    assigned = run_clustering(spark, rows[:2], 4, rounds=0, start=initial.centroids)
    assert values(assigned.assignments, "*") == values(initial.assignments, "*")[:2]
    for start, message in (([[0, 0]], "3 components"), ([[2**40, 0, 0]], "overflow")):
        with pytest.raises(ValueError, match=message):
            run_clustering(spark, rows, 1, start=start)


def test_ties_go_to_first_centroid_and_empty_cluster_is_kept(spark):
    clustering = run_clustering(spark, [(n, [-1.5, 0.0, 2.0]) for n in range(2)], 8)
    centroid = [-1536, 0, 2048]
    assert values(clustering.clusters(), "*") == [
        (0, centroid, 2, 0),
        (1, centroid, 0, 0),
    ]


def test_distances_and_inertia_are_exact_beyond_double_precision_and_long_range(spark):
    rows = generate_vectors(400, spread=1.5e5)
    clustering = run_clustering(spark, rows, 1, rounds=1)
    expected, _ = reference_kmeans(rows, 1, 1)
    assert outcome(clustering)[0] == expected
    assert (
        clustering.clusters().first().inertia
        == sum(distance for *_, distance in expected)
        > 2**63
    )
    with pytest.raises(ValueError, match="lower the scale"):
        run_clustering(spark, [(1, [1e300, 0.0, 0.0])], 1)


def test_returns_no_clusters_without_valid_vectors(spark):
    for rows in ([], list(enumerate(INVALID_VECTORS))):
        clustering = run_clustering(spark, rows, 8)
        assert clustering.assignments.isEmpty() and clustering.clusters().isEmpty()
