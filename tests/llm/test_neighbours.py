"""Tests for the inverted-list nearest neighbour index against brute-force search."""

import math

import numpy as np
import pytest

from pathcast.llm import centroids
from pathcast.llm.neighbours import RoutingGraph, build_index, find_nearest_neighbours
from tests.support import frame, values

EMBEDDINGS_DDL = "vec_id bigint, embedding array<double>, list_id string, score string"


def exact_neighbours(vectors, query_ids, k=5):
    unit_vectors = {n: np.array(v) / math.hypot(*v) for n, v in vectors.items()}
    for query_id in query_ids:
        candidates = (
            (-round(unit_vectors[query_id] @ v, 13), n) for n, v in unit_vectors.items()
        )
        nearest = sorted(pair for pair in candidates if pair[1] != query_id)[:k]
        for rank, (neg_cosine, vec_id) in enumerate(nearest, 1):
            yield query_id, rank, vec_id, pytest.approx(-neg_cosine, abs=1e-12)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(20, 12))
    return centres[rng.integers(20, size=count)] + 0.5 * rng.normal(size=(count, 12))


def test_posting_lists_are_balanced_and_routing_graph_prunes_most_lists():
    vectors = generate_clustered_vectors(6000)
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    fitted = centroids.fit_balanced_centroids(vectors, 200)
    nearest_list = centroids.nearest(vectors, fitted, 1)[0][:, 0]
    assert np.bincount(nearest_list).max() < 2.5 * 6000 / 200
    replica_counts = np.bincount(
        centroids.assign(vectors, centroids.Cells.of(fitted), 4, 1.1)[0]
    )
    assert replica_counts.min() == 1 < replica_counts.max() <= 4

    graph = centroids.build_neighbour_graph(centroids.Cells.of(fitted))
    rows, lists = centroids.select_probe_lists(vectors[:200], fitted, graph, 1.3, 2)
    assert (
        np.mean(lists[np.searchsorted(rows, range(200))] == nearest_list[:200]) > 0.98
    )
    assert len(lists) / 200 < 20
    single_query_lists = centroids.select_probe_lists(
        vectors[7:8], fitted, graph, 1.3, 2
    )[1]
    assert single_query_lists.tolist() == lists[rows == 7].tolist()
    assert len(
        centroids.select_probe_lists(vectors[:1], fitted, graph, math.inf, 2)[1]
    ) == len(fitted)


def test_query_at_centroid_probes_about_as_many_lists_as_other_queries():
    vectors = np.random.default_rng(6).normal(size=(6000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    fitted = centroids.fit_balanced_centroids(vectors, 200)
    graph = centroids.build_neighbour_graph(centroids.Cells.of(fitted))
    centroid_probes, other_probes = (
        len(centroids.select_probe_lists(queries, fitted, graph, 1.1, 6)[1])
        / len(queries)
        for queries in (fitted, vectors[:200])
    )
    assert 12 < centroid_probes == pytest.approx(other_probes, rel=0.5)


@pytest.mark.parametrize("sample_size", [1500, 200])
def test_recall_meets_target_on_held_out_queries(spark, sample_size):
    vectors = dict(enumerate(generate_clustered_vectors(3000).tolist()))
    embeddings = frame(spark, EMBEDDINGS_DDL, vectors.items())
    index = build_index(embeddings, list_size=16, sample_size=sample_size)
    ratio, _ = index.tune(embeddings.filter("vec_id % 10 = 1"), k=5)
    held_out_df = embeddings.filter("vec_id % 50 = 0")
    actual = values(index.search(held_out_df, 5, ratio), "query_id", "vec_id")
    exact = {(row[0], row[2]) for row in exact_neighbours(vectors, range(0, 3000, 50))}
    assert len(actual) == len(exact) and len(exact & set(actual)) >= 0.9 * len(exact)
    assert index.cost(held_out_df, 5, ratio) < 0.2


def test_uniform_vectors_need_fewer_comparisons_than_brute_force(spark, given_snapshot):
    embeddings = spark.read.parquet(
        given_snapshot.replace("sf0.001", "sf0.1/embeddings.parquet")
    )
    index = build_index(embeddings)
    queries = embeddings.filter("vec_id % 50 = 0")
    ratio, held_out_recall = index.tune(queries, k=5)
    assert held_out_recall >= 0.9 and index.cost(queries, 5, ratio) < 0.85
    assert 1 < index.postings.count() / index.vectors.count() < 1.25


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    vectors_2d = dict(enumerate(generate_clustered_vectors(3)[:, :2].tolist()))
    vectors_3d = dict(enumerate(generate_clustered_vectors(8)[:, :3].tolist(), 10))
    embeddings = frame(spark, EMBEDDINGS_DDL, (vectors_2d | vectors_3d).items())
    result_df = find_nearest_neighbours(embeddings, embeddings, 5).drop("sample_recall")
    assert values(result_df, "*") == [
        *exact_neighbours(vectors_2d, vectors_2d),
        *exact_neighbours(vectors_3d, vectors_3d),
    ]
    with pytest.raises(ValueError, match="of 2 and of 3 components"):
        build_index(embeddings)


def test_list_count_is_bounded_by_centroid_memory_not_sample_size(spark):
    embeddings = frame(
        spark, EMBEDDINGS_DDL, enumerate(generate_clustered_vectors(8000).tolist())
    )
    index = build_index(embeddings, list_size=20, replicas=1, sample_size=256)
    list_sizes = [
        count for _, count in index.postings.groupBy("list_id").count().collect()
    ]
    assert sum(list_sizes) == 8000
    assert len(list_sizes) > 350 and max(list_sizes) < 4 * 20

    bounded_index = build_index(
        embeddings, list_size=20, sample_size=256, centroid_bytes=12_000
    )
    assert 6000 < RoutingGraph(*bounded_index.routing.value).centroids.nbytes <= 12_000


def test_search_handles_ties_duplicate_vectors_and_invalid_rows(spark):
    vectors = dict(enumerate(generate_clustered_vectors(60)[:, :3].tolist()))
    vectors |= {n: [1.0, 2.0, 3.0] for n in range(60, 120)} | {-1: [1e300, 0.0, 1e300]}
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan] * 3,
        [1, -math.inf, 1],
    ]
    rows = [
        *vectors.items(),
        *enumerate(invalid_vectors, 200),
        (None, vectors[0]),
        (5, vectors[5]),
    ]
    embeddings = frame(spark, EMBEDDINGS_DDL, rows)
    result_df = build_index(embeddings, list_size=16).search(
        embeddings, 5, math.inf, tile_rows=25
    )
    assert values(result_df, *result_df.columns) == list(
        exact_neighbours(vectors, sorted(vectors))
    )


@pytest.mark.parametrize("count", [0, 2])
def test_search_handles_fewer_than_k_rows(spark, count):
    vectors = dict([(0, [1.0, 0.0]), (1, [-1.0, 0.0])][:count])
    embeddings = frame(spark, EMBEDDINGS_DDL, vectors.items())
    index = build_index(embeddings)
    result_df = index.search(embeddings, 5, index.tune(embeddings, 5)[0])
    assert values(result_df, *result_df.columns) == list(
        exact_neighbours(vectors, vectors)
    )
