"""Small synthetic corpora for the tests."""

import random
from collections import Counter

from tests.support import frame, to_records

DOCUMENTS_DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Column names that the operators use internally and that could collide with a caller's columns.
CONFLICTING_COLUMN_NAMES = (
    "row doc data count n size batch high keys node root cell draw place ticket".split()
)


def generate_text(seed, n_words, syllables="ba ce di fo gu ha je ki lo mu"):
    """Generate ``n_words`` of filler text, deterministic for a given seed."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(2, 4))) for _ in range(n_words)
    )


EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\n\r\x0b\x0c"),
    (904, "\x00Ünïcödé 😀 İ\u00a0x\u2028y 12"),
    (905, generate_text("long", 60_000)),
    (906, "ab " * 100_000),
    *[(907, generate_text("repeated", 80))] * 2,
    (908, generate_text("one id", 80)),
    (908, generate_text("two texts", 80)),
    (None, generate_text("no id", 80)),
    (None, None),
    (-(2**63), "lowest id"),
]


def documents(spark, rows):
    """Build a documents DataFrame from ``rows``.

    Each of ``CONFLICTING_COLUMN_NAMES`` is added as a string column holding its own name.
    """
    extra_columns = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    return frame(spark, DOCUMENTS_DDL, rows).selectExpr("*", *extra_columns)


def outputs(df, *columns):
    """Count rows by ``doc_id`` and ``columns``, asserting that the extra columns are unchanged."""
    rows = to_records(df)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMN_NAMES)
    return Counter(
        (row["doc_id"], *(_to_hashable(row[name]) for name in columns)) for row in rows
    )


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(value.values())
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
