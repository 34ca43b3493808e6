"""Near-duplicate clustering using SimHash fingerprints and pigeonhole blocking.

Two fingerprints that differ in at most ``k`` bits match on at least three of any ``k + 3`` blocks
(Manku, Jain and Das Sarma, 2007). Distinct fingerprints are therefore bucketed by every combination
of three blocks, and candidates in each bucket are verified by Hamming distance. Oversized buckets
are split by applying the same principle to the bits not yet in their key, which bounds the group
size per task without losing any edges. Tasks emit spanning forests instead of all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.llm.components import (
    connected_components,
    build_star_edges,
    union_components,
)
from pathcast.llm.frames import document_key, skew_join, select_one_row_per_key
from pathcast.llm.texts import make_row_udf, encode_utf8
from pathcast.session import materialize_parquet

SEED = 42
BLOCKS_IN_KEY = 3
SHINGLE_BATCH_SIZE = 65_535
BUCKET_COLUMNS = ["mask", "block"]


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the full text as a signed long.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in more
    than half of the XXH64 hashes of the space-joined shingles, including duplicates. A text with
    fewer than ``shingle_words`` words forms a single shingle; a null text or one with no words
    hashes to 0. Memory usage is about ten times the size of the text.
    """
    return make_row_udf(partial(_compute_simhash, shingle_words), "long")(
        encode_utf8(text)
    )


def near_duplicate_classes(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ``doc_id`` in the connected component. All texts with no words
    fall into one cluster. Duplicate rows are preserved. Rows with a null id are linked as usual,
    but a cluster's id is null only if all of its document ids are null.
    """
    clusters = _assign_clusters(docs, shingle_words, max_distance)
    return clusters.select(
        "doc.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per cluster from ``near_duplicate_classes``."""
    representatives = (
        _assign_clusters(docs, shingle_words, max_distance)
        .filter("doc = leader")
        .select("doc")
    )
    return select_one_row_per_key(docs, representatives)


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int = 3, bucket_size: int = 2048
) -> DataFrame:
    """Return edges connecting distinct ``fingerprint`` values within ``max_distance`` bits.

    The edges yield the same connected components as an all-pairs comparison, but at most
    ``bucket_size`` fingerprints are compared with each other in any bucket.
    """
    if bucket_size < 2**max_distance:
        raise ValueError("bucket_size must be at least 2 ** max_distance")
    spark = fingerprints.sparkSession
    blocks = _split(0, max_distance + BLOCKS_IN_KEY)
    masks = np.array(
        [sum(key_blocks) for key_blocks in combinations(blocks, BLOCKS_IN_KEY)]
    )
    members = fingerprints.select("fingerprint", F.explode(F.lit(masks)).alias("mask"))
    small_bucket_dfs = []
    while True:
        members = members.withColumn("block", F.expr("fingerprint & mask"))
        oversized_buckets = materialize_parquet(
            members.groupBy(BUCKET_COLUMNS).count().filter(F.col("count") > bucket_size)
        )
        # Safe to collect: the masks depend only on max_distance and split depth, not on data volume.
        refined_masks = [
            (mask, mask | block)
            for (mask,) in oversized_buckets.select("mask").distinct().collect()
            for block in _split(mask, max_distance + 1)
        ]
        if not refined_masks:
            break
        members_with_counts = materialize_parquet(
            skew_join(
                members,
                oversized_buckets,
                BUCKET_COLUMNS,
                "count",
                spread=["fingerprint"],
            )
        )
        small_bucket_dfs.append(
            members_with_counts.filter("count IS NULL").drop("count")
        )
        members = (
            members_with_counts.filter("count IS NOT NULL")
            .join(
                F.broadcast(
                    spark.createDataFrame(refined_masks, "mask long, finer long")
                ),
                "mask",
            )
            .selectExpr("fingerprint", "finer AS mask")
            .distinct()
        )
    buckets = (
        reduce(DataFrame.union, small_bucket_dfs, members)
        .groupBy(BUCKET_COLUMNS)
        .agg(F.collect_set("fingerprint").alias("members"))
        .filter("size(members) > 1")
    )
    verify = partial(_verify_candidates, max_distance)
    return buckets.select("members").mapInArrow(verify, "node long, root long")


def _assign_clusters(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each ``doc`` key with its ``fingerprint`` and cluster representative (``leader``)."""
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    doc_fingerprints = materialize_parquet(
        docs.select(document_key().alias("doc"), fingerprint_col)
    )
    nulls_last_key = F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc")
    distinct_fingerprints = materialize_parquet(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(nulls_last_key).alias("first"), F.count("*").alias("n")
        )
    )
    roots = connected_components(
        find_hamming_links(distinct_fingerprints, max_distance)
    ).toDF("fingerprint", "root")
    components = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    representatives = components.groupBy("root").agg(
        F.min("first")["doc"].alias("leader"), F.count("*").alias("n_fingerprints")
    )
    assignments = skew_join(
        components,
        representatives,
        ["root"],
        weight="n_fingerprints",
        spread=["fingerprint"],
    )
    assignments = materialize_parquet(assignments.select("fingerprint", "leader", "n"))
    return skew_join(
        doc_fingerprints, assignments, ["fingerprint"], weight="n", spread=["doc"]
    )


def _split(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``n_blocks`` signed bitmasks of roughly equal size."""
    bits = np.int64(1) << np.arange(64)
    return [
        int(block.sum()) for block in np.array_split(bits[bits & mask == 0], n_blocks)
    ]


def _compute_simhash(shingle_words: int, data: bytes) -> int:
    words = data.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1
    shingles = map(b" ".join, zip(*(words[shift:] for shift in range(width))))
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, n_shingles, SHINGLE_BATCH_SIZE):
        batch = np.fromiter(hashes, "<u8", min(SHINGLE_BATCH_SIZE, n_shingles - offset))
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield, per batch, a spanning forest of the same-bucket pairs within ``max_distance`` bits."""
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        sizes = batch["members"].value_lengths().to_numpy()
        bucket_end = np.repeat(np.cumsum(sizes), sizes)
        nodes, node_indices = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        left = np.arange(len(members))
        for offset in range(1, sizes.max(initial=0)):
            left = left[left + offset < bucket_end[left]]
            distance = np.bitwise_count(
                (members[left] ^ members[left + offset]).view(np.uint64)
            )
            matches = left[distance <= max_distance]
            roots = union_components(
                roots, node_indices[matches], node_indices[matches + offset]
            )
        yield build_star_edges(nodes, roots)
