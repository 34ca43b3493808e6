"""Tests for SimHash fingerprints and near-duplicate clusters against an all-pairs comparison."""

import random
from collections import Counter

import xxhash

from pathcast.llm import simhash
from pathcast.llm.components import connected_components
from pathcast.session import materialize_parquet
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text
from tests.support import frame, plan_of, setting, values


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = Counter(
        xxhash.xxh64(b" ".join(shingle), seed=42).intdigest() for shingle in shingles
    )
    bit_counts = (
        sum(n for value, n in hashes.items() if value >> bit & 1) for bit in range(64)
    )
    return sum(1 << bit for bit, n in enumerate(bit_counts) if 2 * n > len(shingles))


def reference_classes(fingerprints):
    clusters = []
    for value in fingerprints:
        matches = [
            c
            for c in clusters
            if any(((value ^ v) % 2**64).bit_count() <= 3 for v in c)
        ]
        clusters = [c for c in clusters if c not in matches] + [{value}.union(*matches)]
    return clusters


def labelled(rows):
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    for members in reference_classes({value for _, value in hashed_rows}):
        cluster_rows = [
            (doc_id, value) for doc_id, value in hashed_rows if value in members
        ]
        min_doc_id = min({doc_id for doc_id, _ in cluster_rows} - {None}, default=None)
        yield from ((*row, min_doc_id) for row in cluster_rows)


def generate_near_duplicates():
    rows = [
        (n, f"{generate_text(n % 5, 400)} {generate_text(n, n // 10)}")
        for n in range(40)
    ]
    return [
        *rows,
        (40, "One"),
        (41, "ONE\n"),
        (42, "one two"),
        (43, "É"),
        (44, "é"),
        *EDGE_CASE_ROWS,
    ]


def test_clusters_match_all_pairs_reference(spark, tiny_slices):
    result_df = simhash.near_duplicate_classes(
        documents(spark, generate_near_duplicates())
    )
    actual = Counter(
        (doc_id, value % 2**64, min_doc_id)
        for doc_id, value, min_doc_id in result_df.collect()
    )
    assert actual == Counter(labelled(generate_near_duplicates()))
    assert len({value for _, value, min_doc_id in actual if min_doc_id == 0}) > 1


def test_deduplication_keeps_one_row_per_cluster(spark, tiny_slices):
    result_df = simhash.drop_near_duplicates(
        materialize_parquet(documents(spark, generate_near_duplicates()))
    )
    plan_above_scan = plan_of(result_df).partition("FileScan")[0]
    assert plan_above_scan.count("Exchange") == 1, plan_above_scan
    id_counts = outputs(result_df)
    assert set(id_counts) == {
        (min_doc_id,) for *_, min_doc_id in labelled(generate_near_duplicates())
    }
    assert (id_counts[907,], id_counts[908,], id_counts[None,]) == (1, 2, 1)


def test_components_match_reference_with_skewed_buckets_and_long_chains(
    spark, tiny_slices
):
    rng = random.Random(3)
    variable_bits = rng.sample(range(63), 22)
    dense_group = {
        -5 ^ sum(1 << bit for bit in rng.sample(variable_bits, n % 7))
        for n in range(500)
    }
    chain = {(1 << 3 * n) - 1 for n in range(18)}
    fingerprints = frame(
        spark, "fingerprint bigint", [(value,) for value in dense_group | chain]
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        edges_df = simhash.find_hamming_links(fingerprints, bucket_size=90)
        components_df = connected_components(edges_df, edges_per_task=50)
    expected = {
        (v, min(members))
        for members in reference_classes(dense_group | chain)
        for v in members
    }
    assert values(components_df, "node", "root") == sorted(
        (v, root) for v, root in expected if v != root
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []
