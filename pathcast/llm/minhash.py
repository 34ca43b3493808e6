"""Near-duplicate clustering using MinHash LSH with tensored banding (Andoni and Indyk, 2006).

Standard banding computes new minhashes for every hash table. Here each document has two small
collections of half keys, and each (left, right) pair forms the key for one table. ``m * m`` tables
therefore cost as many minhashes as ``m``: by default, 784 tables of eight hashes need 224 hashes
instead of 6,272.

Identical shingle sets are deduplicated before banding. A half key that occurs in only one set
cannot produce a collision, so keys are built only from shared half keys. ``set_links`` then
verifies the candidate pairs against the full sets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.components import connected_components
from pathcast.llm.frames import document_key, skew_join, select_one_row_per_key
from pathcast.llm.set_links import JaccardLinker
from pathcast.llm.texts import extend_hashes, make_row_udf, encode_utf8, hash_words
from pathcast.session import materialize_parquet, stores_result

SEED = 42
SHINGLE_BATCH_SIZE = 1024
SKETCH_SCHEMA = "n_shingles long, digest binary, halves array<long>"


@dataclass(frozen=True)
class Banding:
    """LSH parameters: ``halves`` half keys per side, each built from ``hashes`` minhashes."""

    halves: int
    hashes: int = 4

    @classmethod
    def finding(
        cls, similarity: float, miss_rate: float = 1e-6, hashes: int = 4
    ) -> "Banding":
        """Return the smallest banding that meets ``miss_rate`` at this Jaccard similarity."""
        mismatch_prob = 1 - similarity**hashes
        return cls(
            math.ceil(math.log(miss_rate / 2, mismatch_prob)) if mismatch_prob else 1,
            hashes,
        )

    def chance(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity become a candidate pair."""
        return (1 - (1 - similarity**self.hashes) ** self.halves) ** 2


def cluster_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    linker: JaccardLinker = JaccardLinker(),
    banding: Banding | None = None,
) -> DataFrame:
    """Cluster near-duplicates and return ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Text is split on ASCII whitespace and A-Z is lowercased. Each document becomes a set of
    ``n_shingles`` 64-bit hashes, one per distinct shingle of ``shingle_words`` words. A shorter
    document forms a single shingle. Sets are linked at the ``linker``'s similarity threshold (80%
    by default), and ``component_id`` is the smallest ``doc_id`` in the connected component. There
    are no false-positive links. The default ``banding`` misses one in a million pairs at exactly
    the threshold, and far fewer above it.

    Null texts and texts without words have empty sets and are never linked. Duplicate rows are all
    returned. Rows with a null id are linked as usual, but a cluster's id is null only if all of its
    ids are null. Processing a text of any length takes about 15 times its size in memory.
    """
    clusters = _assign_clusters(docs, shingle_words, linker, banding)
    return clusters.select(
        "doc.doc_id", "n_shingles", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    linker: JaccardLinker = JaccardLinker(),
    banding: Banding | None = None,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each ``cluster_near_duplicates`` cluster."""
    clusters = _assign_clusters(docs, shingle_words, linker, banding)
    return select_one_row_per_key(docs, clusters.filter("doc = leader").select("doc"))


def shingle_set(shingle_words: int, data: bytes) -> np.ndarray:
    """Return the distinct shingle hashes of a UTF-8 text in ascending order."""
    word_hashes = hash_words(data.lower().split())
    width = min(shingle_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - width + 1]
    for offset in range(1, width):
        shingles = extend_hashes(shingles, word_hashes[offset : offset + len(shingles)])
    shingles = np.sort(shingles.view(np.int64))
    return np.delete(shingles, np.flatnonzero(shingles[1:] == shingles[:-1]))


def make_sketcher(shingle_words: int, banding: Banding) -> Callable[[bytes], tuple]:
    """Return a function mapping UTF-8 text to its shingle count, 128-bit set digest and half keys.

    The lowest bit of a half key indicates its side (left or right).
    """
    shape = (banding.hashes, 2 * banding.halves, 1)
    multipliers = (
        np.random.default_rng(SEED).integers(2**32, size=shape, dtype=np.uint32) | 1
    )
    return partial(_compute_sketch, shingle_words, multipliers)


def build_lsh_keys(sketches: DataFrame) -> DataFrame:
    """Return a ``node, key`` row for each (left, right) pair of a node's shared half keys."""
    half_keys = sketches.select("node", F.explode("halves").alias("half"))
    shared_half_keys = materialize_parquet(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    half_keys_by_node = materialize_parquet(
        skew_join(
            half_keys, shared_half_keys, ["half"], weight="count", spread=["node"]
        )
        .filter("nvl(count, 0) > 1")
        .groupBy("node")
        .agg(
            *(
                F.expr(f"collect_list(IF(half & 1 = {side}, half, NULL))")
                for side in (0, 1)
            )
        )
        .toDF("node", "lefts", "rights")
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )
    return (
        half_keys_by_node.select("node", F.explode("lefts").alias("left"), "rights")
        .select("node", "left", F.explode("rights").alias("right"))
        .select("node", F.xxhash64("left", "right").alias("key"))
    )


@stores_result
def _assign_clusters(
    docs: DataFrame, shingle_words: int, linker: JaccardLinker, banding: Banding | None
) -> DataFrame:
    """Return each ``doc`` key with ``n_shingles`` and its cluster representative (``leader``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    banding = banding or Banding.finding(linker.percent / 100)
    sketch_udf = make_row_udf(make_sketcher(shingle_words, banding), SKETCH_SCHEMA)
    texts = docs.select(document_key().alias("doc"), encode_utf8().alias("data"))
    sketches = materialize_parquet(
        texts.select("doc", sketch_udf("data").alias("sketch")).select(
            "doc", "sketch.*"
        )
    )
    first_doc = F.min(
        F.struct(F.isnull("doc.doc_id").alias("unnamed"), "doc", "halves")
    ).alias("first")
    distinct_sets = materialize_parquet(
        sketches.groupBy("digest")
        .agg(first_doc, F.count("*").alias("n_copies"))
        .select(
            "digest",
            "n_copies",
            "first.*",
            F.monotonically_increasing_id().alias("node"),
        )
    )

    def compute_shingles(nodes: DataFrame) -> DataFrame:
        shingle_udf = make_row_udf(partial(shingle_set, shingle_words), "array<long>")
        node_texts = texts.join(
            distinct_sets.join(nodes, "node", "semi").select("doc", "node"), "doc"
        )
        return node_texts.dropDuplicates(["node"]).select(
            "node", shingle_udf("data").alias("shingles")
        )

    components = connected_components(
        linker.links(build_lsh_keys(distinct_sets), compute_shingles)
    )
    clustered_sets = distinct_sets.join(components, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    leaders = clustered_sets.groupBy("root").agg(
        F.min(F.struct("unnamed", "doc"))["doc"].alias("leader"),
        F.count("*").alias("n_sets"),
    )
    set_leaders = skew_join(
        clustered_sets,
        materialize_parquet(leaders),
        ["root"],
        weight="n_sets",
        spread=["node"],
    )
    set_leaders = materialize_parquet(
        set_leaders.select("digest", "leader", "n_copies")
    )
    return skew_join(
        sketches, set_leaders, ["digest"], weight="n_copies", spread=["doc"]
    ).selectExpr("doc", "n_shingles", "IF(n_shingles = 0, doc, leader) AS leader")


def _compute_sketch(shingle_words: int, multipliers: np.ndarray, data: bytes) -> tuple:
    shingles = shingle_set(shingle_words, data)
    if not shingles.size:
        return 0, b"", []
    values = shingles.astype(np.uint32)
    signature = np.full(multipliers.shape[:2], 2**32 - 1, np.uint64)
    for start in range(0, len(values), SHINGLE_BATCH_SIZE):
        permuted = multipliers * values[start : start + SHINGLE_BATCH_SIZE]
        np.minimum(signature, permuted.min(axis=2), out=signature)
    half_keys = indices = np.arange(signature.shape[1], dtype=np.uint64)
    for minhashes in signature:
        half_keys = extend_hashes(half_keys, minhashes)
    tagged_half_keys = half_keys << 1 | indices & 1
    return (
        len(shingles),
        xxhash.xxh3_128_digest(shingles),
        tagged_half_keys.view(np.int64),
    )
