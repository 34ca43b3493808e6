"""Frequent phrase and collocation mining with a vertically partitioned suffix tree.

The suffix tree of a whole corpus does not fit on one machine. Following ERA (Mansour, Allam,
Skiadopoulos and Kalnis, 2011), it is partitioned into subtrees by variable-length prefixes:

1. One pass over the corpus counts the suffixes under each one-word prefix. Prefixes that exceed the
   memory budget are extended by a word and counted in another pass, until every prefix fits or
   reaches the maximum depth.
2. Prefixes are packed into groups that fill the budget. Each task pre-aggregates its suffixes
   before the shuffle, so a frequent phrase produces one leaf per shard however often it occurs.
3. Each group builds its depth-truncated subtrees independently. A phrase's count is the sum of the
   leaf counts under its node.

With millions of groups, a shard would send each group a single leaf, and the overhead would far
exceed the payload. Each shard therefore writes to at most ``fanout`` ranges of groups. Intermediate
shuffle stages gather one range from many shards, merge duplicate leaves and subdivide the range.

Suffixes are truncated before any word too rare to appear in a result. This does not affect counts.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.frames import skew_join
from pathcast.llm.phrase_trees import (
    PrefixPartitioning,
    compute_node_totals,
    pack_leaves,
    unpack_leaves,
)
from pathcast.llm.texts import split_into_shards, encode_utf8
from pathcast.session import parallelism, materialize_parquet, stores_result

UNDETERMINED_LANG = "und"
SHARD_BYTES = 2 << 20
MAX_DEPTH = 100
FANOUT = 4096
LEAF_SCHEMA = "group int, text binary, n_bytes long, counts array<long>, depths array<byte>, lang string"


def count_phrases(
    docs: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    budget: int = 500_000,
    slots: int = 1 << 20,
    fanout: int = FANOUT,
) -> DataFrame:
    """Count phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    Returns ``lang, phrase, count``. Each ``text`` is split into segments at ``.,;:!?`` and line
    breaks, then into words at spaces and tabs, and A-Z is lowercased. Phrases are space-joined, and
    every occurrence within a segment is counted, including overlapping ones. The empty phrase (the
    tree's root) holds the language's total word count.

    Each task builds subtrees from about ``budget`` suffixes, at roughly 300 bytes each, and never
    from more than three times that many distinct ones. The broadcast partitioning uses 8 bytes for
    each of the ``slots`` on at most ``max_words`` levels. Leaves are shuffled once, plus once for
    each power of ``fanout`` that the number of groups exceeds. ``budget``, ``slots`` and ``fanout``
    do not affect the result.

    A null text is treated as empty, a null ``lang`` becomes ``und``, and duplicate rows are all
    counted. Processing a single text takes about 40 times its size in memory.
    """

    def count_nodes(leaves: pa.Table) -> pa.Table:
        nodes = pa.Table.from_batches(compute_node_totals(leaves, max_words, min_count))
        return nodes.append_column("lang", pa.repeat(leaves["lang"][0], len(nodes)))

    return (
        build_grouped_leaves(docs, min_count, max_words, budget, slots, fanout)
        .groupBy("group", "lang")
        .applyInArrow(count_nodes, "phrase binary, count long, lang string")
        .groupBy("lang", F.col("phrase").cast("string").alias("phrase"))
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= min_count)
    )


def build_grouped_leaves(
    docs: DataFrame,
    min_count: int,
    max_words: int,
    budget: int,
    slots: int,
    fanout: int = FANOUT,
) -> DataFrame:
    """Partition the tree and return ``pack_leaves`` rows per group and input or merged shard."""
    if min(min_count, budget, slots) < 1 or not 1 <= max_words <= MAX_DEPTH:
        raise ValueError(
            f"all sizes must be positive, and max_words at most {MAX_DEPTH}"
        )
    if fanout < 2:
        raise ValueError("fanout must be at least 2")
    spark = docs.sparkSession
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNDETERMINED_LANG))
    texts = docs.select(
        F.make_valid_utf8(lang).alias("lang"), encode_utf8().alias("data")
    )

    weights = np.zeros((0, slots), np.int64)
    while not PrefixPartitioning(weights, budget, max_words).is_complete:
        count_suffixes = partial(
            _count_suffixes_per_slot,
            spark.sparkContext.broadcast((weights, budget, max_words)),
        )
        slot_weights = (
            texts.mapInArrow(count_suffixes, "slot long, weight long")
            .groupBy("slot")
            .agg(F.sum("weight").alias("weight"))
            .filter(F.col("weight") >= min_count)
            .toArrow()
        )
        weights = np.pad(weights, ((0, 1), (0, 0)))
        weights[-1, slot_weights["slot"].to_numpy()] = slot_weights["weight"].to_numpy()

    plan = spark.sparkContext.broadcast((weights, budget, max_words))
    total_weight = int(weights.sum())
    n_partitions = parallelism(spark)
    range_size = group_size = min(budget, total_weight // (4 * n_partitions) + 1)
    # Skip intermediate stages for a corpus of only a few shards, as there is nothing to merge.
    while total_weight > max(range_size * fanout, SHARD_BYTES):
        range_size *= fanout
    leaves = texts.mapInArrow(
        partial(_build_leaf_batches, plan, range_size), LEAF_SCHEMA
    )
    while range_size > group_size:
        # When there are few ranges, salt the key to spread each range over several tasks.
        salt = F.pmod(
            F.xxhash64("text"), F.lit(4 * n_partitions * range_size // total_weight + 1)
        )
        shuffled = leaves.repartition(n_partitions, "group", salt).sortWithinPartitions(
            "group", "lang"
        )
        range_size //= fanout
        leaves = shuffled.mapInArrow(
            partial(_repack_leaves, plan, range_size), LEAF_SCHEMA
        )
    # Groups are equally sized, so assign them round-robin; hash partitioning would cause skew.
    return leaves.repartitionById(n_partitions, "group")


@stores_result
def collocations(counts: DataFrame, nested_percent: int = 100) -> DataFrame:
    """Score the multi-word phrases from ``count_phrases`` by association strength.

    Each split point divides a phrase into a left and a right part and scores ``floor(1000 * count *
    n_words / (left_count * right_count))`` in exact arithmetic, where ``n_words`` is the language's
    word count. A phrase's ``score`` is that of its lowest-scoring split point (``cut``), taking the
    first on ties. A phrase is dropped if it is nested in a longer phrase in ``counts`` that has at
    least ``nested_percent`` percent of its count.
    """
    counts = materialize_parquet(counts)
    phrases = counts.filter(F.col("phrase").contains(" ")).withColumn(
        "length", F.size(F.split("phrase", " "))
    )
    parts = phrases.selectExpr(
        "*", "explode(sequence(1, length - 1)) AS cut"
    ).selectExpr(
        "*",
        """stack(2, true, substring_index(phrase, ' ', cut),
                    false, substring_index(phrase, ' ', cut - length)) AS (is_left, part)""",
    )
    # A part occurs in every phrase containing it, so its count bounds the number of such phrases.
    part_counts = counts.toDF("lang", "part", "part_count")
    parts = skew_join(
        parts, part_counts, ["lang", "part"], "part_count", spread=["phrase"]
    )
    splits = parts.groupBy("lang", "phrase", "count", "cut").agg(
        F.expr("max(IF(is_left, part_count, NULL)) AS left_count"),
        F.expr("max(IF(is_left, NULL, part_count)) AS right_count"),
    )
    word_totals = materialize_parquet(
        counts.filter("phrase = ''").selectExpr("lang", "count AS n_words")
    )
    score_expr = """1000 * CAST(count AS DECIMAL(17)) * CAST(n_words AS DECIMAL(17))
               DIV (CAST(left_count AS DECIMAL(17)) * CAST(right_count AS DECIMAL(17)))"""
    min_scores = (
        skew_join(splits, word_totals, ["lang"], "n_words", spread=["phrase"])
        .groupBy("lang", "phrase", "count", "n_words")
        .agg(
            F.expr(
                f"min(struct({score_expr} AS score, cut, left_count, right_count)) AS weakest"
            )
        )
        .selectExpr("* EXCEPT (weakest)", "weakest.*")
    )
    # Checking one-word extensions is enough, since extending a phrase never increases its count.
    subphrase_exprs = "substring_index(phrase, ' ', length - 1), substring_index(phrase, ' ', 1 - length)"
    extension_counts = (
        phrases.selectExpr(
            "lang", f"explode(array({subphrase_exprs})) AS phrase", "count"
        )
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer_count"))
    )
    is_not_nested = (
        f"longer_count IS NULL OR 100 * longer_count < {nested_percent} * count"
    )
    candidates = min_scores.join(extension_counts, ["lang", "phrase"], "left")
    return candidates.filter(is_not_nested).drop("longer_count")


def rank_top_collocations(scored: DataFrame, most: int, fan_in: int = 256) -> DataFrame:
    """Return the top ``most`` collocations per language by score, count and phrase, with ``rank``.

    Each language is ranked in stages over progressively fewer hash buckets, so a task reads only
    the top rows of about ``fan_in`` earlier buckets, regardless of cluster size. ``fan_in`` does
    not affect the result.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2")
    sort_cols = F.desc("score"), F.desc("count"), "phrase"
    bucket_windows = []
    n_buckets = parallelism(scored.sparkSession)
    while n_buckets > 1:
        bucket_windows.append(
            Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets)))
        )
        n_buckets = math.ceil(n_buckets / fan_in)
    for window in (*bucket_windows, Window.partitionBy("lang")):
        ranked = scored.withColumn(
            "rank", F.row_number().over(window.orderBy(*sort_cols))
        )
        scored = ranked.filter(F.col("rank") <= most)
    return scored


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for batch in batches:
        indexed = pa.table({"lang": batch["lang"], "row": np.arange(len(batch))})
        for lang, row_idx in zip(
            *indexed.group_by("lang").aggregate([("row", "list")]).columns
        ):
            yield lang, batch.take(row_idx.values)


def _iter_shard_suffixes(
    plan: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield the language and ``PrefixPartitioning.suffixes`` of each single-language shard."""
    partitioning = PrefixPartitioning(*plan.value)
    for lang, texts in _split_by_language(batches):
        for data, offsets in split_into_shards(texts["data"], SHARD_BYTES):
            text = np.insert(data, offsets, ord("\n")).tobytes()
            yield lang, *partitioning.suffixes(lang.as_py(), text)


def _count_suffixes_per_slot(
    plan: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count a partition's suffixes per slot at the first level missing from ``plan``."""
    weights = np.zeros(plan.value[0].shape[1], np.int64)
    for *_, routes in _iter_shard_suffixes(plan, batches):
        np.add.at(weights, routes.waiting, 1)
    used_slots = np.flatnonzero(weights)
    yield pa.record_batch({"slot": used_slots, "weight": weights[used_slots]})


def _build_leaf_batches(
    plan: Broadcast, group_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for lang, vocabulary, paths, routes in _iter_shard_suffixes(plan, batches):
        if len(paths):
            counts = np.ones(len(paths), np.int64)
            yield _build_language_batch(
                lang, pack_leaves(vocabulary, paths, counts, routes, group_size)
            )


def _repack_leaves(
    plan: Broadcast, group_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Repack leaves into smaller groups, processing about one text shard's worth at a time."""
    partitioning = PrefixPartitioning(*plan.value)
    for lang, leaves in _split_by_language(batches):
        shard_ids = np.cumsum(leaves["n_bytes"].to_numpy()) // (
            partitioning.depth * SHARD_BYTES
        )
        for row_idx in np.split(
            np.arange(len(leaves)), np.flatnonzero(np.diff(shard_ids)) + 1
        ):
            vocabulary, paths, counts = unpack_leaves(
                leaves.take(row_idx), partitioning.depth
            )
            routes = partitioning.routes(lang.as_py(), vocabulary, paths)
            yield _build_language_batch(
                lang, pack_leaves(vocabulary, paths, counts, routes, group_size)
            )


def _build_language_batch(
    lang: pa.Scalar, leaves: dict[str, pa.Array]
) -> pa.RecordBatch:
    return pa.record_batch(leaves | {"lang": pa.repeat(lang, len(leaves["group"]))})
