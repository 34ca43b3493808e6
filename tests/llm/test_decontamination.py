"""Test suffix array search against a brute-force sliding window reference."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from pathcast.llm import decontamination
from pathcast.llm.suffix_search import SuffixArray
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text
from tests.support import frame, values

BENCHMARK_DDL = "item_id bigint, text string"


def reference_tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def hits(rows, items):
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = reference_tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ids_by_ngram[words[start : start + 10]].add(item_id)
    for doc_id, text in rows:
        words = reference_tokenize(text)
        hit_positions = set()
        item_ids = set()
        for width in set(map(len, ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if matched_ids := ids_by_ngram.get(words[start : start + width]):
                    hit_positions.update(range(start, start + width))
                    item_ids |= matched_ids
        yield doc_id, len(words), tuple(sorted(hit_positions)), tuple(
            sorted(item_ids - {None})
        )


@given(st.lists(st.integers(0, 2)), st.lists(st.integers(1, 3), min_size=1, max_size=8))
def test_suffix_array_finds_longest_match_and_all_occurrences(train, query):
    index = SuffixArray(np.array([*train, 0]))
    query_tokens = np.array([*query, 0])
    start = np.array([0])

    def find_occurrences(length):
        return [
            i for i in range(len(train) + 1) if train[i : i + length] == query[:length]
        ]

    longest = index.longest_match(query_tokens, start, np.array([len(query)]))
    assert longest[0] == max(filter(find_occurrences, range(len(query) + 1)))
    (first,), (count,) = index.occurrences(query_tokens, start, longest)
    assert sorted(index.order[first : first + count]) == find_occurrences(longest[0])


@pytest.mark.parametrize(
    "block_bytes", [10**6, 900], ids=["one block", "several blocks"]
)
def test_hits_match_sliding_window_reference(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", 2000)
    rng = random.Random(4)

    def random_text(n_words):
        words = rng.choices(["a", "A", "é7"], k=n_words)
        return "".join(word + rng.choice([" ", "_", ".\n", "\0"]) for word in words)

    items = [(n, random_text(rng.randint(7, 14))) for n in range(25)]
    items += [
        (3, "ab " * 12),
        (30, None),
        (31, "?!"),
        (None, "lowest"),
        (32, items[0][1]),
    ]
    items += [(33, " ".join(generate_text("long", 60_000).split()[-15:]))]
    rows = [(n, random_text(rng.randrange(40))) for n in range(200)] + EDGE_CASE_ROWS
    marked_df = decontamination.mark_contamination(
        documents(spark, rows),
        frame(spark, BENCHMARK_DDL, items),
        block_bytes=block_bytes,
    )
    assert outputs(marked_df, "n_words", "hit_words", "item_ids") == Counter(
        hits(rows, items)
    )


def test_additional_blocks_materialize_only_hits_not_documents(spark):
    items = frame(
        spark, BENCHMARK_DDL, [(n, generate_text(f"item {n}", 12)) for n in range(8)]
    )
    rows = [(n, f"so {generate_text(f'item {n}', 12)}") for n in range(100)]
    clean_df = decontamination.drop_contaminated(
        documents(spark, rows), items, block_bytes=300
    )
    assert set(outputs(clean_df)) == {(n,) for n in range(8, 100)}
    written_df = spark.read.parquet(*clean_df.inputFiles())
    assert written_df.columns == ["doc", "hits"] and 0 < written_df.count() < 8


def test_shard_search_is_limited_to_candidate_suffixes():
    texts = [generate_text(f"item {n}", 40).encode() for n in range(3000)] + [
        b"short one"
    ]
    items = decontamination.Items(
        pa.table({"item_id": range(len(texts)), "data": texts}), 10
    )
    data = b" ".join(
        [
            generate_text("corpus", 20_000).encode(),
            *texts[7].split()[5:17],
            b"short one",
        ]
    )
    shard = decontamination.TokenizedTexts(
        np.frombuffer(data, np.uint8), [0, len(data)], items.vocabulary
    )
    assert sorted(items.possible_in(shard)[1]) == [2, 10, 10, 10]
    assert sorted(
        decontamination.find_shard_hits(shard, items)[0]["item_ids"].as_py()
    ) == [7, 3000]


def test_matches_report_offsets_and_never_span_documents(spark):
    docs = documents(
        spark, [(3, "x a b c d"), (1, "e f. y A-B-C-D"), (2, "e f"), (4, None)]
    )
    items = frame(spark, BENCHMARK_DDL, [(7, "z a b c d e f"), (8, "q"), (9, "e f")])
    matches_df = decontamination.find_longest_matches(docs.coalesce(1), items)
    assert values(matches_df, *matches_df.columns) == [(7, 4, 1, 1, 3), (9, 2, 0, 1, 0)]
    assert set(outputs(decontamination.drop_contaminated(docs, items, window=5))) == {
        (3,),
        (4,),
    }


def test_empty_inputs(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    items = frame(spark, BENCHMARK_DDL, [(1, "a")])
    assert decontamination.drop_contaminated(docs, items.limit(0)).count() == 2
    assert decontamination.find_longest_matches(docs, items.limit(0)).collect() == []
    assert decontamination.drop_contaminated(docs.limit(0), items).collect() == []
