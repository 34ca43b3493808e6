"""Approximate nearest neighbour search by cosine with balanced posting lists (Chen et al., 2021).

Each vector is stored in the posting list of its nearest centroid, and boundary vectors are
replicated to several lists. A query traverses an in-memory centroid graph and probes the lists
whose centroid distance is within a ratio of the distance to the nearest few centroids. The ratio is
tuned against brute-force search. Long lists and their queries are partitioned into tiles, which
bounds task memory even if most vectors are identical.

Inputs have ``vec_id`` and ``embedding`` columns. Rows are ignored if the id is null, or if the
vector is null, zero or contains a null or non-finite component. Rows are deduplicated by id,
keeping the smallest vector. Cosine similarity is only defined for vectors of the same dimension, so
each dimension has its own index.
"""

import bisect
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.llm.centroids import (
    Cells,
    assign,
    fit_balanced_centroids,
    estimate_boundary_ratio,
    build_neighbour_graph,
    select_probe_lists,
)
from pathcast.llm.frames import bounded_sample
from pathcast.session import materialize_parquet, stored_with

PAIR_SCHEMA = "query_id long, vec_id long, score double"
TILE_COLUMNS = ["list_id", "shard", "block"]
SAMPLES_PER_LIST = 8
QUERY_BATCH_SIZE = 64
MAX_DISTINCT_DIMENSIONS = 100
# Distance ratios that tuning binary-searches over. The last one probes every list.
CANDIDATE_RATIOS = (*(1 + 0.002 * 1.03**step for step in range(255)), math.inf)


class RoutingGraph(NamedTuple):
    """Ids, centroids and centroid graph of the posting lists that are nearest to some row."""

    list_ids: np.ndarray
    centroids: np.ndarray
    graph: np.ndarray

    def lists_for(self, queries: pa.Table, ratio: float, k: int) -> Iterator[pa.Table]:
        """Yield tables with one row per query and probed ``list_id``.

        Every list is the nearest list of at least one row, so ``k + 1`` lists hold enough
        candidates.
        """
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = queries.slice(start, QUERY_BATCH_SIZE)
            row_idx, list_idx = select_probe_lists(
                _to_unit_vectors(batch), self.centroids, self.graph, ratio, k + 1
            )
            yield batch.take(row_idx).append_column(
                "list_id", pa.array(self.list_ids[list_idx])
            )


@dataclass(frozen=True)
class NeighbourIndex:
    """Indexed ``vectors``, their ``postings`` by ``list_id``, and a broadcast ``RoutingGraph``.

    Broadcasts hold plain tuples because tasks cannot unpickle this package's classes from them.
    """

    vectors: DataFrame
    postings: DataFrame
    routing: Broadcast
    dimension: int

    def search(
        self, queries: DataFrame, k: int, ratio: float, tile_rows: int = 2048
    ) -> DataFrame:
        """Return the approximate top ``k`` per query as ``query_id, rank, vec_id, score``.

        Ranks start at 1. The score is the exact cosine similarity in double precision, and ties are
        broken by the smaller id. The row with the query's own id is excluded. Fewer than ``k``
        results are returned only if the index has too few rows.
        """
        if ratio < 1:
            raise ValueError("ratio must be at least 1")
        probes = materialize_parquet(self._probes(queries, k, ratio))
        # Safe to broadcast: both aggregates have at most one row per centroid.
        shard_counts, block_counts = (
            df.groupBy("list_id").agg(
                F.ceil(F.count("*") / tile_rows).alias(f"{tile_col}s")
            )
            for df, tile_col in ((self.postings, "shard"), (probes, "block"))
        )
        tile_counts = F.broadcast(
            shard_counts.join(F.broadcast(block_counts), "list_id")
        )

        def group_by_tile(df: DataFrame, salt_col: str, replica_col: str):
            return (
                df.join(tile_counts, "list_id")
                .withColumn(salt_col, F.expr(f"pmod(xxhash64(vec_id), {salt_col}s)"))
                .withColumn(
                    replica_col, F.expr(f"explode(sequence(0, {replica_col}s - 1))")
                )
                .select(
                    *(
                        F.col(name).alias(name)
                        for name in (*TILE_COLUMNS, "vec_id", "embedding")
                    )
                )
                .groupBy(TILE_COLUMNS)
            )

        def score_tile(tile_queries: pa.Table, tile_postings: pa.Table) -> pa.Table:
            return _select_top_k_pairs(k, tile_queries, tile_postings)

        cogrouped = group_by_tile(probes, "block", "shard").cogroup(
            group_by_tile(self.postings, "shard", "block")
        )
        return _rank_top_k(cogrouped.applyInArrow(score_tile, PAIR_SCHEMA), k)

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Run the brute-force equivalent of ``search`` for a small table of valid ``queries``."""
        broadcast_queries = self.vectors.sparkSession.sparkContext.broadcast(queries)

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _select_top_k_pairs(
                    k, broadcast_queries.value, pa.table(batch)
                ).to_batches()

        return _rank_top_k(self.vectors.mapInArrow(score_batches, PAIR_SCHEMA), k)

    def tune(
        self, queries: DataFrame, k: int, recall: float = 0.97, sample_size: int = 256
    ) -> tuple[float, float]:
        """Return the smallest of ``CANDIDATE_RATIOS`` reaching ``recall``, and its held-out recall.

        Ground truth is computed by brute force over all rows for two samples of up to
        ``sample_size`` queries. The tuning sample, padded with indexed rows, selects the ratio. The
        held-out sample is only used to evaluate it.
        """
        queries = _prepare_vectors(queries, self.dimension)
        query_sample = bounded_sample(queries, 2 * sample_size, "vec_id").toArrow()
        other_vectors = self.vectors.filter(
            ~F.col("vec_id").isin(query_sample["vec_id"].to_pylist())
        )
        padding = bounded_sample(other_vectors, sample_size, "vec_id").toArrow()
        sample = pa.concat_tables([query_sample, padding], promote_options="permissive")
        held_out = sample.slice(0, (len(query_sample) + 1) // 2)
        tuning_set = sample.slice(len(held_out), sample_size)
        ground_truth = self.exact_search(pa.concat_tables([held_out, tuning_set]), k)
        true_postings = (
            self.postings.join(F.broadcast(ground_truth), "vec_id")
            .drop("embedding")
            .toArrow()
        )

        def compute_recall(query_set: pa.Table, ratio: float) -> float:
            expected = true_postings.join(
                query_set.select(["vec_id"]), "query_id", "vec_id", "left semi"
            )
            if not len(expected):
                return 1.0
            probes = pa.concat_tables(
                RoutingGraph(*self.routing.value).lists_for(query_set, ratio, k)
            )
            probes = probes.select(["vec_id", "list_id"])
            retrieved = expected.join(
                probes, ["query_id", "list_id"], probes.column_names, "left semi"
            )
            return _count_distinct_pairs(retrieved) / _count_distinct_pairs(expected)

        ratio_idx = bisect.bisect_left(
            CANDIDATE_RATIOS[:-1], recall, key=partial(compute_recall, tuning_set)
        )
        return CANDIDATE_RATIOS[ratio_idx], compute_recall(
            held_out, CANDIDATE_RATIOS[ratio_idx]
        )

    def cost(self, queries: DataFrame, k: int, ratio: float) -> float:
        """Return ``search`` comparisons as a fraction of brute force, counting every centroid."""
        list_sizes = self.postings.groupBy("list_id").count()
        probed_lists = self._probes(queries, k, ratio).join(list_sizes, "list_id")
        rows_per_query = probed_lists.selectExpr(
            "try_divide(sum(count), count(DISTINCT vec_id))"
        ).first()[0]
        if rows_per_query is None:
            return 0.0
        return (
            rows_per_query + len(RoutingGraph(*self.routing.value).centroids)
        ) / self.vectors.count()

    def _probes(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        queries = _prepare_vectors(queries, self.dimension)
        routing = self.routing

        def route_queries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for probes in RoutingGraph(*routing.value).lists_for(
                    pa.table(batch), ratio, k
                ):
                    yield from probes.to_batches()

        return queries.mapInArrow(
            route_queries, f"{queries.schema.toDDL()}, list_id long"
        )


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Build, tune and ``search`` one index for each vector dimension in ``queries``.

    ``sample_recall`` is the recall of the row's index on held-out queries. Raises ``ValueError`` if
    the queries have more than ``MAX_DISTINCT_DIMENSIONS`` distinct dimensions.
    """
    dimensions = (
        _filter_valid_vectors(queries)
        .select(F.size("embedding"))
        .distinct()
        .take(MAX_DISTINCT_DIMENSIONS + 1)
    )
    if len(dimensions) > MAX_DISTINCT_DIMENSIONS:
        raise ValueError(
            f"the queries have vectors of more than {MAX_DISTINCT_DIMENSIONS} lengths"
        )

    def search_dimension(dimension: int) -> DataFrame:
        index = build_index(embeddings.filter(F.size("embedding") == dimension))
        ratio, recall = index.tune(queries, k)
        return index.search(queries, k, ratio).withColumn(
            "sample_recall", F.lit(recall)
        )

    return reduce(
        DataFrame.union,
        (search_dimension(dimension) for (dimension,) in dimensions or [(0,)]),
    )


def build_index(
    embeddings: DataFrame,
    list_size: int | None = None,
    replicas: int = 4,
    boundary_share: float = 0.1,
    sample_size: int = 32_768,
    centroid_bytes: int = 64 << 20,
) -> NeighbourIndex:
    """Index all valid rows, fitting the centroids on bounded samples.

    One posting list is created for about every ``list_size`` rows (by default, half the square root
    of the row count) until the centroids reach ``centroid_bytes``; beyond that the lists grow
    longer. Coarse cells are fitted on at most ``sample_size`` rows. Tasks then split oversized
    cells, each using at most ``sample_size`` of the cell's own rows.

    The ``boundary_share`` fraction of vectors closest to a boundary is stored in up to ``replicas``
    lists. Replicating more vectors would add more reads per query than it saves. Empty input gives
    an index that returns no results, and mixed vector dimensions raise ``ValueError``.
    """
    sc = embeddings.sparkSession.sparkContext
    vectors, stats = stored_with(
        _deduplicate_by_id(_filter_valid_vectors(embeddings)),
        n_rows="count(*)",
        shortest="nvl(min(size(embedding)), 0)",
        longest="nvl(max(size(embedding)), 0)",
    )
    n_rows, dimension, max_dimension = stats.values()
    if dimension != max_dimension:
        raise ValueError(
            f"an index cannot mix vectors of {dimension} and of {max_dimension} components"
        )
    if not n_rows:
        postings = vectors.selectExpr("*", "0L AS list_id")
        return NeighbourIndex(vectors, postings, sc.broadcast(None), dimension)

    sample = bounded_sample(vectors, sample_size, "vec_id").toArrow()
    list_size = list_size or max(math.sqrt(n_rows) / 2, SAMPLES_PER_LIST)
    n_lists = min(n_rows / list_size, centroid_bytes / (8 * dimension))
    n_cells = math.ceil(min(n_lists, len(sample) / SAMPLES_PER_LIST))
    hash_bucket = F.pmod(F.xxhash64(F.lit("split"), "vec_id"), F.lit(n_rows))
    split_sample = vectors.filter(hash_bucket < n_lists * SAMPLES_PER_LIST)
    cells = _split(
        fit_balanced_centroids(_to_unit_vectors(sample), n_cells),
        split_sample,
        sample_size,
    )
    ratio = estimate_boundary_ratio(_to_unit_vectors(sample), cells, boundary_share)
    postings = materialize_parquet(_build_postings(vectors, cells, replicas, ratio))
    used_lists = postings.filter("is_nearest").select("list_id").distinct().toArrow()
    list_ids = np.sort(used_lists["list_id"].to_numpy())
    cells = cells.only(list_ids)
    routing = sc.broadcast((list_ids, cells.centroids, build_neighbour_graph(cells)))
    return NeighbourIndex(vectors, postings.drop("is_nearest"), routing, dimension)


def _split(centres: np.ndarray, sample: DataFrame, max_rows_per_cell: int) -> Cells:
    """Split each cell, fitting one centroid per ``SAMPLES_PER_LIST`` distinct sampled vectors."""

    def fit_cell(members: pa.Table) -> pa.Table:
        centroids = fit_balanced_centroids(
            _to_unit_vectors(members), len(members) // SAMPLES_PER_LIST or 1
        )
        return pa.table(
            {"cell": members["list_id"][:1], "parts": [centroids.tobytes()]}
        )

    sample_window = Window.partitionBy("list_id").orderBy(F.xxhash64("embedding"))
    split_cells = (
        _build_postings(sample.select("embedding").distinct(), Cells.of(centres))
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= max_rows_per_cell)
        .groupBy("list_id")
        .applyInArrow(fit_cell, "cell long, parts binary")
        .filter(F.length("parts") > centres[0].nbytes)
        .collect()
    )
    centroids_by_cell = {
        cell: np.frombuffer(data).reshape(-1, centres.shape[1])
        for cell, data in split_cells
    }
    return Cells.of(centres, centroids_by_cell)


def _build_postings(
    vectors: DataFrame, cells: Cells, replicas: int = 1, ratio: float = 1.0
) -> DataFrame:
    """Return one row per vector and assigned ``list_id``, flagging the first as ``is_nearest``."""
    broadcast_cells = vectors.sparkSession.sparkContext.broadcast(tuple(cells))
    generate_postings = partial(
        _generate_posting_batches, broadcast_cells, replicas, ratio
    )
    return vectors.mapInArrow(
        generate_postings, f"{vectors.schema.toDDL()}, list_id long, is_nearest boolean"
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.selectExpr("bigint(vec_id) AS vec_id", "embedding")


def _prepare_vectors(df: DataFrame, dimension: int) -> DataFrame:
    return _deduplicate_by_id(
        _filter_valid_vectors(df).filter(F.size("embedding") == dimension)
    )


def _deduplicate_by_id(df: DataFrame) -> DataFrame:
    return df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _count_distinct_pairs(pairs: pa.Table) -> int:
    return len(pairs.group_by(["query_id", "vec_id"]).aggregate([]))


def _rank_top_k(pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` distinct pairs per query.

    Replicas of a pair share a dense rank, and Spark applies the rank limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = pairs.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors, each scaled by a power of two, which is exact and prevents overflow."""
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    values = values.reshape(len(table), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = _to_scaled_matrix(table)
    return vectors / _l2_norms(vectors)[:, None]


def _generate_posting_batches(
    cells: Broadcast, replicas: int, ratio: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        row_idx, list_ids = assign(
            _to_unit_vectors(pa.table(batch)), Cells(*cells.value), replicas, ratio
        )
        postings = batch.take(row_idx).append_column("list_id", pa.array(list_ids))
        yield postings.append_column(
            "is_nearest", pa.array(np.diff(row_idx, prepend=-1) > 0)
        )


def _select_top_k_pairs(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Return each query's top ``k`` candidates, plus any within rounding error of the cutoff."""
    if not (len(queries) and len(candidates)):
        empty_ids = np.empty(0, np.int64)
        return pa.table(
            {"query_id": empty_ids, "vec_id": empty_ids, "score": np.empty(0)}
        )
    candidates = candidates.sort_by("vec_id")
    # Ties are broken by the smaller id, so only the first k + 1 rows per unit vector can qualify.
    direction_ids = np.unique(
        _to_unit_vectors(candidates), axis=0, return_inverse=True
    )[1]
    order = np.argsort(direction_ids, kind="stable")
    duplicate_rank = np.arange(len(order)) - np.searchsorted(
        direction_ids[order], direction_ids[order]
    )
    candidates = candidates.take(order[duplicate_rank <= k])

    query_ids = queries["vec_id"].to_numpy()
    vec_ids = candidates["vec_id"].to_numpy()
    approx_scores = _to_unit_vectors(queries) @ _to_unit_vectors(candidates).T
    approx_scores[query_ids[:, None] == vec_ids] = -np.inf
    kth = -min(k, len(vec_ids))
    cutoff = np.partition(approx_scores, kth, axis=1)[:, [kth]] - 1e-12
    query_idx, candidate_idx = np.nonzero(
        (approx_scores >= cutoff) & np.isfinite(approx_scores)
    )
    # Recompute scores pair by pair so that a pair gets the same score in every tile.
    left = _to_scaled_matrix(queries)[query_idx]
    right = _to_scaled_matrix(candidates)[candidate_idx]
    scores = (left * right).sum(axis=1) / (_l2_norms(left) * _l2_norms(right))
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": vec_ids[candidate_idx],
            "score": scores,
        }
    )
