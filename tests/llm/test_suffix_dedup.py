"""Tests for substring deduplication against a brute-force sliding-window count."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pathcast.llm import splitters
from pathcast.llm.suffix_dedup import (
    remove_repeated_substrings,
    find_docs_with_shared_passages,
)
from pathcast.llm.suffix_sort import multikey_quicksort
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text


def reference_suffix_dedup(rows, width):
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]

    def hash_windows(data):
        return (
            hash(data[start : start + width]) for start in range(len(data) - width + 1)
        )

    counts = Counter(
        window_hash for _, data in texts for window_hash in hash_windows(data)
    )
    for doc_id, data in texts:
        removed_mask = np.zeros(len(data), bool)
        for start, window_hash in enumerate(hash_windows(data)):
            if counts[window_hash] > 1:
                removed_mask[start : start + width] = True
        span_bounds = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).tolist()
        kept_bytes = np.frombuffer(data, np.uint8)[~removed_mask].tobytes()
        yield doc_id, tuple(zip(span_bounds[::2], span_bounds[1::2])), kept_bytes


@given(
    st.lists(st.tuples(*[st.sampled_from([0, 1, 2**63, 2**64 - 1])] * 3), min_size=1)
)
def test_multikey_quicksort_sorts_rows(rows):
    assert [rows[n] for n in multikey_quicksort(np.array(rows, np.uint64))] == sorted(
        rows
    )


def test_handles_passages_near_length_threshold_and_edge_case_rows(spark):
    rows = list(EDGE_CASE_ROWS)
    for length in (399, 400, 401, 1500):
        passage = generate_text(length, 400)[: length - 2] + "é"
        rows += [
            (2 * length + n, f"{generate_text((length, n)[n], 9)}{n}{passage}{n}")
            for n in (0, 1)
        ]
    rows += [
        (1, "q" * 400),
        (2, "z" * 401),
        (3, generate_text(3, 70) * 2),
        (4, f"ä{generate_text(4, 90)}ä"),
    ]
    rows += [(5, f"Ф{generate_text(4, 90)}ö")]
    actual = outputs(
        remove_repeated_substrings(documents(spark, rows)),
        "removed_spans",
        "kept_bytes",
    )
    assert actual == Counter(reference_suffix_dedup(rows, 400))
    assert actual[1, (), b"q" * 400] == actual[2, ((0, 401),), b""] == 1


@pytest.mark.parametrize("width", [12, 30])
def test_handles_frequent_passages_and_duplicates_across_bucket_boundaries(
    spark, tiny_slices, width
):
    rng = random.Random(width)

    def generate_noise():
        return "".join(rng.choices("ab\0é", k=rng.randrange(width)))

    passage = generate_text(0, 9)[: width * 2 // 3]
    rows = [(n, generate_noise() + passage + generate_noise()) for n in range(500)]
    rows += [(n, generate_text("copy", 8)) for n in range(500, 900)]
    result_df = remove_repeated_substrings(
        documents(spark, rows), width, bucket_size=150
    )
    assert outputs(result_df, "removed_spans", "kept_bytes") == Counter(
        reference_suffix_dedup(rows, width)
    )


def test_multi_level_range_partitioning_balances_duplicate_keys(spark, monkeypatch):
    monkeypatch.setattr(splitters, "FAN_OUT", 4)
    suffix_expr = "binary(IF(id % 3 = 0, 'copy', md5(string(id)))) AS suffix"
    suffixes_df = spark.range(12_000).selectExpr(
        "id AS doc", "0 AS anchor", suffix_expr
    )
    partitioned_df = splitters.range_partition_suffixes(
        suffixes_df, 12_000, buckets=12, width=32
    )
    assignments = partitioned_df.selectExpr(
        "suffix", "spark_partition_id() AS n"
    ).toPandas()
    buckets = assignments.groupby("n")["suffix"]
    assert (len(buckets), buckets.size().sum()) == (
        12,
        12_000,
    ) and buckets.size().max() < 1700
    assert all(
        prev_max <= next_min
        for prev_max, next_min in zip(buckets.max(), buckets.min()[1:])
    )


def test_shared_passages_match_brute_force_ngram_comparison(spark):
    rng, docs_by_ngram = random.Random(2), {}
    rows = [(n, " ".join(rng.choices("abc", k=rng.randrange(30)))) for n in range(300)]
    rows += [
        (400, f"{generate_text(0, 20)}\n" * 3),
        (401, generate_text(1, 10)),
        (402, f" {generate_text(1, 10)}\tmore"),
    ]
    rows += [
        (403, f"{generate_text(2, 9)} x"),
        (404, f"{generate_text(2, 9)} y"),
        *EDGE_CASE_ROWS,
    ]
    for row in rows:
        words = (row[1] or "").encode().split()
        for start in range(len(words) - 9):
            docs_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(row)
    expected = {
        doc_id for docs in docs_by_ngram.values() if len(docs) > 1 for doc_id, _ in docs
    }
    actual = {
        row.doc_id
        for row in find_docs_with_shared_passages(
            documents(spark, rows), 10, 100
        ).collect()
    }
    assert actual == expected > {401, 402} == actual & {*range(400, 1000)}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
