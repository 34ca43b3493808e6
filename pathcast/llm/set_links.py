"""Confirming which sets that share a bucket are similar, however many sets one bucket holds.

The members of a small bucket are compared pair by pair. Crowded buckets come from many near copies
or from boilerplate, and the same sets meet in hundreds of them. Those that overlap are therefore
merged into one crowd, which is settled once and exactly:

1. A crowd too large for one task is taken apart by prefix filtering (Chaudhuri, Ganti and Kaushik,
   2006): similar sets share one of their rarest shingles, and mere boilerplate is never that rare.
2. What holds together is dealt into blocks, and each block is compared with the next. That
   connects nearly all near copies at a cost in proportion to their number.
3. Only the sets left outside a crowd's largest component are compared with all its blocks.

Tasks pass on spanning forests, never the pairs of a crowd.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.components import (
    connected_components,
    build_star_edges,
    union_components,
)
from pathcast.llm.frames import skew_join
from pathcast.session import (
    release_tables,
    materialize_parquet,
    stored_with,
    stores_result,
)

# A set takes one place in a block for every so many shingles, which bounds a task's memory.
SHINGLES_PER_PLACE = 1024
# Within a task, shingles that more sets hold than this are counted by a matrix product.
MAX_SPARSE_DOC_FREQUENCY = 16
COLUMNS_AT_ONCE = 2048


@dataclass(frozen=True)
class JaccardLinker:
    """Links two sets if their intersection is at least ``percent`` of their union.

    A bucket of more than ``bucket_size`` sets is crowded, and a task compares two blocks of about
    ``block_size`` sets. Neither size changes which candidates end up connected.
    """

    percent: int = 80
    bucket_size: int = 8
    block_size: int = 1024

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.bucket_size < 1 or self.block_size < 1:
            raise ValueError(
                "percent must lie between 1 and 100, and both sizes be positive"
            )

    @stores_result
    def links(
        self, members: DataFrame, shingles_of: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """True links ``node, root`` that connect all similar nodes that have a ``key`` in common.

        ``shingles_of`` turns a table of nodes into one of each distinct ``node`` with its distinct
        ``shingles``. It is asked only for those that share a bucket.
        """
        pairs, crowds = self._split(members)
        paired = pairs.selectExpr("explode(array(node, root)) AS node")
        sets = materialize_parquet(shingles_of(paired.union(crowds.select("node"))))
        crowds, has_large = self._in_blocks(crowds, sets)
        if has_large:
            more_pairs, tight = self._split(
                self._prefixes(crowds.filter("blocks > 2"), sets)
            )
            small = crowds.filter("blocks <= 2").select(tight.columns)
            pairs = pairs.union(more_pairs)
            crowds, has_large = self._in_blocks(small.union(tight), sets)

        next_to = (
            "sequence(greatest(block - 1, 0), least(block, greatest(blocks - 2, 0)))"
        )
        chain = crowds.withColumn("tile", F.explode(F.expr(next_to)))
        links = self._confirmed(pairs, sets).union(self._forests(chain, sets))
        if not has_large:
            return links
        links = connected_components(links)
        return links.union(
            self._forests(self._open_tiles(crowds.filter("blocks > 2"), links), sets)
        )

    def _split(self, members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The distinct pairs of the small buckets, and each node's ``crowd`` from the others."""
        buckets = members.groupBy("key").agg(
            F.count("*").alias("n"), F.min("node").alias("first")
        )
        buckets = materialize_parquet(buckets.filter("n > 1"))
        placed = skew_join(members, buckets, ["key"], weight="n", spread=["node"])
        placed = materialize_parquet(placed.filter("nvl(n, 0) > 1"))
        is_small = F.col("n") <= self.bucket_size
        pairs = materialize_parquet(
            placed.filter(is_small)
            .groupBy("key")
            .agg(F.sort_array(F.collect_list("node")).alias("nodes"))
            .select("nodes")
            .distinct()
            .selectExpr("nodes", "posexplode(nodes) AS (place, node)")
            .selectExpr("node", "explode(slice(nodes, 1, place)) AS root")
            .distinct()
        )
        crowds = connected_components(
            placed.filter(~is_small).select("node", "first").distinct()
        )
        release_tables(buckets, placed)
        firsts = crowds.selectExpr("root AS node", "root").distinct()
        return pairs, crowds.union(firsts).toDF("node", "crowd")

    def _in_blocks(self, crowds: DataFrame, sets: DataFrame) -> tuple[DataFrame, bool]:
        """Add each node's ``block`` among its crowd's ``blocks``; tell if a crowd has over two."""
        places = sets.selectExpr(
            "node", f"ceil(size(shingles) / {SHINGLES_PER_PLACE}) AS places"
        )
        crowds = materialize_parquet(crowds.join(places, "node"))
        blocks = F.ceil(F.sum("places") / self.block_size).alias("blocks")
        sizes = crowds.groupBy("crowd").agg(blocks)
        dealt = skew_join(crowds, sizes, ["crowd"], weight="blocks", spread=["node"])
        dealt = dealt.withColumn("block", F.expr("pmod(xxhash64(node), blocks)"))
        dealt, totals = stored_with(dealt, in_large="count_if(blocks > 2)")
        return dealt, totals["in_large"] > 0

    @stores_result
    def _prefixes(self, crowds: DataFrame, sets: DataFrame) -> DataFrame:
        """As keys, one more of each set's rarest shingles than a similar set can lack."""
        held = crowds.join(sets, "node").selectExpr(
            "node",
            "crowd",
            f"size(shingles) * {100 - self.percent}L DIV 100 + 1 AS n_keys",
            "explode(shingles) AS shingle",
        )
        held = held.select(
            "node", "n_keys", F.xxhash64("crowd", "shingle").alias("key")
        )
        holders = materialize_parquet(held.groupBy("key").count().filter("count > 1"))
        rarity = Window.partitionBy("node").orderBy(F.asc_nulls_first("count"), "key")
        return (
            skew_join(held, holders, ["key"], weight="count", spread=["node"])
            .withColumn("place", F.row_number().over(rarity))
            .filter("place <= n_keys AND count > 1")
            .select("node", "key")
        )

    def _open_tiles(self, crowds: DataFrame, roots: DataFrame) -> DataFrame:
        """Each node once per ``tile`` of two blocks, unless both are of the largest component."""
        labelled = crowds.join(roots, "node", "left")
        labelled = materialize_parquet(
            labelled.selectExpr("node", "crowd", "places", "nvl(root, node) AS root")
        )
        largest = materialize_parquet(
            labelled.groupBy("crowd", "root")
            .agg(F.sum("places").alias("n"))
            .groupBy("crowd")
            .agg(
                F.max_by("root", "n").alias("core"),
                F.ceil(F.max("n") / self.block_size).alias("core_blocks"),
                F.ceil((F.sum("n") - F.max("n")) / self.block_size).alias(
                    "outer_blocks"
                ),
            )
            .withColumn("blocks", F.expr("outer_blocks + core_blocks"))
        )
        block = """IF(root = core, outer_blocks + pmod(xxhash64(node), core_blocks),
                                   pmod(xxhash64(node), outer_blocks))"""
        partners = "sequence(0, outer_blocks + IF(root = core, 0, core_blocks) - 1)"
        return (
            skew_join(labelled, largest, ["crowd"], weight="blocks", spread=["node"])
            .filter("outer_blocks > 0")
            .selectExpr(
                "node", "crowd", f"{block} AS block", f"explode({partners}) AS partner"
            )
            .withColumn("tile", F.sort_array(F.array("block", "partner")))
        )

    def _confirmed(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        both = pairs.join(sets, "node").join(sets.toDF("root", "others"), "root")
        shared = F.size(F.array_intersect("shingles", "others")).cast("long")
        total = F.size("shingles").cast("long") + F.size("others")
        return both.filter(
            _meets_jaccard_threshold(shared, total, self.percent)
        ).select("node", "root")

    def _forests(self, tiles: DataFrame, sets: DataFrame) -> DataFrame:
        """For every ``crowd`` and ``tile``, a spanning forest of its similar sets."""
        percent = self.percent

        def forest(tile: pa.Table) -> pa.Table:
            shingles = tile["shingles"].combine_chunks()
            sizes = shingles.value_lengths().to_numpy().astype(np.int64)
            shared = count_pairwise_overlaps(shingles.flatten().to_numpy(), sizes)
            similar = np.nonzero(
                _meets_jaccard_threshold(shared, sizes[:, None] + sizes, percent)
            )
            root = union_components(np.arange(len(sizes)), *similar)
            return pa.table(build_star_edges(tile["node"].to_numpy(), root))

        members = tiles.select("node", "crowd", "tile").join(sets, "node")
        return members.groupBy("crowd", "tile").applyInArrow(
            forest, "node long, root long"
        )


def count_pairwise_overlaps(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many ``shingles`` each set shares with each later one; the sets have these ``sizes``."""
    order = np.argsort(shingles, kind="stable")
    holder = np.repeat(np.arange(len(sizes)), sizes)[order]
    ascending = shingles[order]
    opens = np.append(True, ascending[1:] != ascending[:-1])
    shingle = np.cumsum(opens)
    is_common = np.bincount(shingle)[shingle] > MAX_SPARSE_DOC_FREQUENCY
    shared = np.zeros((len(sizes), len(sizes)), np.int64)

    earlier = np.flatnonzero(~is_common)
    shingle = np.append(shingle, 0)
    for gap in range(1, MAX_SPARSE_DOC_FREQUENCY):
        earlier = earlier[shingle[earlier + gap] == shingle[earlier]]
        np.add.at(shared, (holder[earlier], holder[earlier + gap]), 1)

    row = holder[is_common]
    column = np.cumsum(opens[is_common]) - 1
    n_columns = np.count_nonzero(opens[is_common])
    for first in range(0, n_columns, COLUMNS_AT_ONCE):
        part = slice(*np.searchsorted(column, [first, first + COLUMNS_AT_ONCE]))
        holds = np.zeros(
            (len(sizes), min(COLUMNS_AT_ONCE, n_columns - first)), np.float32
        )
        holds[row[part], column[part] - first] = 1
        shared += (holds @ holds.T).astype(np.int32)
    return np.triu(shared, 1)


def _meets_jaccard_threshold(shared, total, percent: int):
    """For columns or arrays: is the intersection that much of the union, ``total - shared``?"""
    return shared * (100 + percent) >= total * percent
