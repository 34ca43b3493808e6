"""Tests for phrase counts and collocations against a brute-force n-gram count."""

import random
import re
from collections import Counter

import pytest

from pathcast.llm import phrases
from pathcast.llm.phrases import collocations, count_phrases, rank_top_collocations
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import collect_plan_metrics, frame, plan_of, setting, values

COUNTS_DDL = "lang string, phrase string, count long"


def reference_phrase_counts(rows, min_count, max_words):
    counts = Counter()
    for _, text, lang in rows:
        for segment in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = [word.decode() for word in re.findall(rb"[^\x20\x09]+", segment)]
            for start in range(len(words)):
                for end in range(start, min(start + max_words, len(words)) + 1):
                    counts[lang or "und", " ".join(words[start:end])] += 1
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(counts, nested_percent=100):
    for (lang, phrase), count in counts.items():
        words, n_words = phrase.split(" "), counts[lang, ""]
        containing_counts = (
            other_count
            for (other_lang, other), other_count in counts.items()
            if other_lang == lang and other != phrase and f" {phrase} " in f" {other} "
        )
        if len(words) > 1 and all(
            100 * other_count < nested_percent * count
            for other_count in containing_counts
        ):
            splits = []
            for split in range(1, len(words)):
                left, right = (
                    counts[lang, " ".join(part)]
                    for part in (words[:split], words[split:])
                )
                splits.append(
                    (1000 * count * n_words // (left * right), split, left, right)
                )
            yield lang, phrase, count, n_words, *min(splits)


def generate_phrase_text(seed, n_words):
    rng = random.Random(seed)
    words = ["the"] * 12 + ["New York", "new york city"]
    words += ["à", "À", "x\x00y", "of the", "a b c d e f g"]
    separators = [" "] * 12 + ["\t ", ". ", ",", "!?", "\r\n", " ; ", "\x0b"]
    sampled_words = (
        rng.choice([*words, f"rare{rng.randrange(300)}"]) for _ in range(n_words)
    )
    return "".join(word + rng.choice(separators) for word in sampled_words)


ROWS = [
    (n, generate_phrase_text(n % 40, 60), ["en", "de", None, "und"][n % 4])
    for n in range(50)
]
ROWS += [(doc_id, text, "en") for doc_id, text in EDGE_CASE_ROWS]
ROWS += [(1, "all alone", "xx"), (2, "?", "yy")]


@pytest.mark.parametrize(
    ("min_count", "max_words", "budget", "slots"),
    [(5, 5, 500_000, 1 << 20), (5, 5, 40, 1 << 16), (3, 4, 100, 7), (1, 1, 10, 64)],
    ids=["uncut", "extended prefixes", "overfull slots", "words alone"],
)
def test_phrase_counts_match_reference(spark, min_count, max_words, budget, slots):
    counts = count_phrases(documents(spark, ROWS), min_count, max_words, budget, slots)
    assert plan_of(counts).count("Exchange") == 2
    expected = reference_phrase_counts(ROWS, min_count, max_words)
    assert values(counts.toArrow(), *counts.columns) == sorted(
        (*k, n) for k, n in expected.items()
    )


@pytest.mark.parametrize(("budget", "slots"), [(40, 1 << 16), (100, 7)])
def test_multi_stage_aggregation_preserves_counts(spark, monkeypatch, budget, slots):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    counts = count_phrases(documents(spark, ROWS), 5, 5, budget, slots, fanout=32)
    assert plan_of(counts).count("Exchange") >= 4
    expected = reference_phrase_counts(ROWS, 5, 5)
    assert values(counts.toArrow(), *counts.columns) == sorted(
        (*k, n) for k, n in expected.items()
    )


def test_multi_stage_aggregation_merges_partial_counts_across_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 30_000)
    docs = documents(
        spark, [(n, generate_phrase_text(0, 2000), "en") for n in range(8)]
    )
    single_stage, multi_stage = (
        phrases.build_grouped_leaves(
            docs.repartitionByRange(8, "doc_id"), 5, 2, 50, 1 << 12, fanout
        )
        .selectExpr("count(*)", "sum(aggregate(counts, 0L, (total, n) -> total + n))")
        .first()
        for fanout in (4096, 64)
    )
    assert single_stage == (8 * multi_stage[0], multi_stage[1])


def test_group_size_is_bounded_with_skewed_word_frequencies(spark):
    text = " ".join(f"the {random.Random(n).randrange(400)}" for n in range(20_000))
    leaves = phrases.build_grouped_leaves(
        documents(spark, [(1, text, "en")]), 2, 5, 500, 1 << 16
    )
    sizes = [size for (size,) in values(leaves.selectExpr("size(counts)"), "*")]
    assert sum(sizes) > 30_000 and max(sizes) <= 3 * 500


@pytest.mark.parametrize("nested_percent", [100, 40])
def test_collocations_match_reference(spark, tiny_slices, nested_percent):
    counts = reference_phrase_counts(ROWS[:50], 5, 5)
    counts_df = frame(
        spark, COUNTS_DDL, [(*key, count) for key, count in counts.items()]
    )
    scored_df = collocations(counts_df, nested_percent)
    expected = sorted(reference_collocations(counts, nested_percent))
    assert values(scored_df, "*") == expected
    assert ("de", "b c") in counts and ("de", "b c") not in {
        row[:2] for row in expected
    }

    expected_order = sorted(
        expected, key=lambda row: (-row[4], -row[2], row[1].encode())
    )
    ranked = values(
        rank_top_collocations(scored_df, 7).filter("lang = 'und'"), "rank", "phrase"
    )
    assert ranked == list(
        enumerate([row[1] for row in expected_order if row[0] == "und"][:7], 1)
    )


def test_final_top_k_shuffle_is_bounded_regardless_of_partition_count(spark):
    rows = [("en", str(n), n % 7, n % 50) for n in range(3000)]
    scored_df = frame(spark, f"{COUNTS_DDL}, score long", rows)
    with (
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(spark, "spark.sql.optimizer.windowGroupLimitThreshold", "-1"),
    ):
        ranked_df = rank_top_collocations(scored_df, 5, fan_in=4)
        shuffles = [
            metrics
            for node, metrics in collect_plan_metrics(ranked_df)
            if node.startswith("Exchange")
        ]
    assert len(shuffles) == 4 and shuffles[0]["shuffleRecordsWritten"] <= 4 * 5
    expected_top = sorted(range(3000), key=lambda n: (-(n % 50), -(n % 7), str(n)))[:5]
    assert values(ranked_df, "rank", "phrase") == list(
        enumerate(map(str, expected_top), 1)
    )


def test_scores_are_exact_beyond_64_bits(spark):
    phrase_counts = {
        "": 9 * 10**16 + 1,
        "a": 3 * 10**15 + 7,
        "b": 10**15 + 1,
        "a b": 10**15,
    }
    counts = {("en", phrase): count for phrase, count in phrase_counts.items()}
    scored_df = collocations(
        frame(spark, COUNTS_DDL, [(*key, count) for key, count in counts.items()])
    )
    assert values(scored_df, "*") == list(reference_collocations(counts))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS[:3]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert rank_top_collocations(
        collocations(count_phrases(documents(spark, rows))), 10
    ).isEmpty()
