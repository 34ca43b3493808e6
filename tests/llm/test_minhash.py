"""Test MinHash near-duplicate clusters against a brute-force all-pairs Jaccard comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pathcast.llm import minhash, set_links
from pathcast.llm.minhash import Banding, drop_near_duplicates, cluster_near_duplicates
from pathcast.llm.set_links import JaccardLinker, count_pairwise_overlaps
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text
from tests.support import frame, to_records, values


def shingles(text, width):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return {b" ".join(words[start : start + width]) for start in starts}


def reference_classes(rows, width=2, threshold_pct=80):
    sets = [shingles(text, width) for _, text in rows]
    clusters = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            merged = clusters[a] | clusters[b]
            for i in merged:
                clusters[i] = merged
    ids = [[rows[i][0] for i in group] for group in clusters]
    min_ids = [
        min((doc_id for doc_id in group if doc_id is not None), default=None)
        for group in ids
    ]
    return Counter(zip((doc_id for doc_id, _ in rows), map(len, sets), min_ids))


def run_minhash(spark, rows, *args):
    clusters_df = cluster_near_duplicates(documents(spark, rows), *args)
    return Counter(tuple(row.values()) for row in to_records(clusters_df))


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{seed}at{position}"
    return " ".join(words)


def test_clusters_match_all_pairs_reference(spark):
    rows = [
        (n, apply_random_edits(generate_text(n % 6, 100), n, n % 11)) for n in range(60)
    ]
    # Add a transitive chain with dissimilar ends, and pairs at or just below the 0.8 threshold.
    rows += [
        (100 + n, " ".join(generate_text("chain", 200).split()[n * 8 :][:100]))
        for n in range(10)
    ]
    rows += [
        (200, "a b c d e f"),
        (201, "A b\tc\nd  e"),
        (202, "p q r s t"),
        (203, "p q r s"),
    ]
    rows += [(204, "word"), (205, " WORD "), (206, "Ä"), (207, "ä"), *EDGE_CASE_ROWS]
    actual = run_minhash(spark, rows, 2)
    assert actual == reference_classes(rows)
    assert {
        (109, 99, 100),
        (201, 4, 200),
        (203, 3, 203),
        (205, 1, 204),
        (903, 0, 903),
    } < set(actual)


def test_large_candidate_groups_use_bounded_tiles_without_losing_links(
    spark, tiny_slices, monkeypatch
):
    near_duplicates = [
        apply_random_edits(generate_text("copied", 100), n, n % 9) for n in range(120)
    ]
    boilerplate = [
        f"{generate_text('banner', 60)} {generate_text(n // 2, 25)} end{n}"
        for n in range(120)
    ]
    rows = list(
        enumerate([*near_duplicates, *boilerplate, *[generate_text("same", 30)] * 100])
    )
    tile_sizes = []
    original_forests = JaccardLinker._forests

    def record_tile_sizes(linker, tiled_df, sets):
        tile_sizes.append(
            [n for (n,) in values(tiled_df.groupBy("crowd", "tile").count(), "count")]
        )
        return original_forests(linker, tiled_df, sets)

    monkeypatch.setattr(JaccardLinker, "_forests", record_tile_sizes)
    assert run_minhash(spark, rows, 2, JaccardLinker(80, 3, 10)) == reference_classes(
        rows
    )
    first_pass_sizes, second_pass_sizes = tile_sizes
    assert max(first_pass_sizes + second_pass_sizes) < 45
    assert sum(first_pass_sizes) <= 2 * len(
        near_duplicates
    ), "sets that share only boilerplate reached a tile"


def test_custom_shingle_width_and_similarity_threshold(spark):
    rows = [
        (n, apply_random_edits(generate_text(n % 3, 60), n, n % 7)) for n in range(30)
    ] + [(50, "a b"), (51, "a B")]
    assert run_minhash(spark, rows, 5, JaccardLinker(55)) == reference_classes(
        rows, 5, 55
    )


def test_keeps_one_row_per_cluster(spark):
    rows = [
        (n, apply_random_edits(generate_text("one", 200), n, 1)) for n in (3, 1, 2)
    ] + EDGE_CASE_ROWS
    deduplicated = outputs(drop_near_duplicates(documents(spark, rows)))
    assert deduplicated == Counter(
        (doc_id,) for doc_id, _ in [(1, ""), *set(EDGE_CASE_ROWS)]
    )


def test_empty_input_has_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_lsh_keys_are_cross_product_of_shared_left_and_right_halves(spark):
    sketches = [
        (1, [2, 4, 6, 1, 3, 5]),
        (2, [2, 4, 8, 1, 3, 5]),
        (3, [2, 10, 12, 7, 9, 11]),
    ]
    keys = values(
        minhash.build_lsh_keys(frame(spark, "node long, halves array<long>", sketches)),
        "*",
    )
    assert Counter(node for node, _ in keys) == {1: 6, 2: 6}
    assert len({key for _, key in keys}) == 6


def test_candidate_rate_matches_banding_probability():
    default_banding = Banding.finding(0.8)
    assert default_banding == Banding(28, 4)
    assert default_banding.chance(0.8) >= 1 - 1e-6 > 1e-4 > default_banding.chance(0.1)
    assert Banding.finding(1.0).halves == 1

    banding = Banding(halves=3, hashes=2)
    sketch = minhash.make_sketcher(1, banding)
    n_candidates = 0
    for trial in range(2000):
        words = [b"%d-%d" % (trial, n) for n in range(40)]
        is_equal = sketch(b" ".join(words[:30]))[2] == sketch(b" ".join(words[10:]))[2]
        n_candidates += is_equal[0::2].any() and is_equal[1::2].any()
    assert n_candidates / 2000 == pytest.approx(banding.chance(0.5), abs=0.035)


def test_pairwise_overlaps_count_both_rare_and_common_shingles(monkeypatch):
    monkeypatch.setattr(set_links, "COLUMNS_AT_ONCE", 7)
    rng = random.Random(1)
    sets = [
        {int(rng.paretovariate(0.3)) % 900 for _ in range(n * 3 + 1)} for n in range(60)
    ]
    flat_shingles = np.array([shingle for s in sets for shingle in s])
    expected = [
        [len(a & b) * (i < j) for j, b in enumerate(sets)] for i, a in enumerate(sets)
    ]
    assert (
        count_pairwise_overlaps(
            flat_shingles, np.array([len(s) for s in sets])
        ).tolist()
        == expected
    )
