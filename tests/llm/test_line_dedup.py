"""Test line deduplication against an in-memory reference, and the lifecycle of stored runs."""

import random
from collections import Counter, defaultdict

import pytest

from pathcast.llm.line_dedup import LineRunStore, drop_common_lines, hash_lines
from tests.llm.corpus import EDGE_CASE_ROWS, documents, outputs, generate_text
from tests.support import values


def reference_line_dedup(rows):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(list)
    for doc_id, text in rows:
        for key in set(map(normalize, (text or "").split("\n"))):
            doc_ids_by_line[key].append(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line, ids in (
                (line, doc_ids_by_line[normalize(line)]) for line in lines
            )
            if len(normalize(line)) < 40
            or len(ids) < 5
            or doc_id == max(set(ids) - {None})
        ]
        yield doc_id, len(lines), len(lines) - len(kept_lines), text and "\n".join(
            kept_lines
        )


def test_drop_common_lines_matches_reference(spark, tiny_slices):
    rng = random.Random(2)
    lines = [generate_text(n, 8) for n in range(60)] + [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "",
        "short",
    ] * 3
    formatters = [str, str.upper, " \t{}\r".format, "\u00a0{}".format]
    rows = [
        (
            doc_id,
            "\n".join(rng.choice(formatters)(line) for line in rng.choices(lines, k=8)),
        )
        for doc_id in [*range(60), None, 59]
    ]
    rows += [
        (100 + n, f"{'x' * 40}\n" * 2 + "y" * 40 * (n < 4)) for n in range(5)
    ] + EDGE_CASE_ROWS
    actual = outputs(
        drop_common_lines(documents(spark, rows)), "n_lines", "n_dropped", "kept_text"
    )
    assert actual == Counter(reference_line_dedup(rows))
    assert actual[100, 3, 2, "y" * 40] == actual[104, 3, 0, f"{'x' * 40}\n" * 2] == 1


def test_runs_are_compacted_persist_across_restarts_and_skip_known_common_lines(
    spark, tmp_path
):
    common_line = generate_text("common", 9)
    batch_ranges = []
    for batch_id in range(3):
        store = LineRunStore(
            spark, str(tmp_path), min_docs=2, keep_largest=False, fanout=2
        )
        batch_df = documents(
            spark, [(batch_id, f"{common_line}\n{generate_text(batch_id, 9)}")]
        )
        for _ in range(2):
            store.add(batch_id, hash_lines(batch_df))
        batch_ranges.append([run[:2] for run in store.runs()])
    assert batch_ranges == [[(0, 1)], [(0, 2)], [(0, 2), (2, 3)]]
    assert spark.read.parquet(str(tmp_path / store.runs()[-1].name)).count() == 1
    assert values(store.strip(batch_df, hash_lines(batch_df)), "kept_text") == [
        (generate_text(2, 9),)
    ]

    (tmp_path / "batches-3-4-buckets-4-abc").mkdir()
    with pytest.raises(ValueError, match="batch 3 must come"):
        store.add(4, hash_lines(batch_df))


def test_empty_input(spark):
    assert drop_common_lines(documents(spark, [])).collect() == []
