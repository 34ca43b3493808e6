"""Exact integer k-means with an incrementally maintained distance matrix.

The squared distance from a vector ``v`` to a centroid ``c`` is ``v.v - 2 v.c + c.c``. Each vector
is stored with its dot products ``v.c``. When the centroids move, the products are updated using
only the centroid components that changed, and the nearest centroid is derived from the updated
row. Likewise, only reassigned vectors update the cluster sums. They are written to a separate
partition, so the aggregation skips all other vectors.

Integer arithmetic avoids accumulated rounding error and makes results independent of partitioning.
The matrix is materialized after every iteration, so losing an executor recomputes only part of one
iteration. Vectors are never shuffled; only the centroids and their sums leave the executors.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.session import release_tables, materialize_parquet, stored_with

# Squared distances between vectors up to this norm, and their means, fit in 63 bits.
MAX_VECTOR_NORM = 1.5e9
MAX_CENTROID_COMPONENTS = 1 << 22
NO_CLUSTER = -1
_STATE_SCHEMA = "norm long, dots array<long>, previous int, cluster int, distance long, moved boolean"


@dataclass(frozen=True)
class Clustering:
    """K-means result: centroids and each vector's ``vec_id``, ``cluster`` and squared ``distance``.

    ``n_changes`` holds the number of centroid components multiplied in each update.
    """

    assignments: DataFrame
    centroids: np.ndarray
    n_changes: tuple[int, ...]

    def clusters(self) -> DataFrame:
        """Return one row per ``cluster`` with its ``centroid``, ``n_vectors`` and ``inertia``.

        Inertia is the sum of squared distances. It is a decimal because it may overflow 64 bits.
        """
        centroid_table = pa.table(
            {
                "cluster": np.arange(len(self.centroids), dtype=np.int32),
                "centroid": _matrix_to_list_array(self.centroids),
            }
        )
        cluster_stats = self.assignments.groupBy("cluster").agg(
            F.count("*").alias("n_vectors"), _exact_sum("distance").alias("inertia")
        )
        centroids = self.assignments.sparkSession.createDataFrame(centroid_table)
        return centroids.join(cluster_stats, "cluster", "left").fillna(0)


def cluster_vectors(
    embeddings: DataFrame,
    n_clusters: int,
    dimension: int,
    rounds: int = 10,
    scale: int = 1024,
    seed: int = 0,
    start: np.ndarray | None = None,
) -> Clustering:
    """Run k-means on ``embedding``, quantizing each component ``x`` to ``floor(scale * x)``.

    The initial centroids are the vectors with the smallest SHA-256 of ``<seed>:<vec_id>``, in hash
    order. Each iteration assigns every vector to its nearest centroid, breaking ties by lowest
    index, and moves each centroid to the floor of its cluster's mean. Empty clusters keep their
    centroid. A final assignment step follows the last iteration.

    To warm-start, pass the ``centroids`` of an earlier clustering at the same scale as ``start``.
    Cluster ids are then preserved, and ``rounds=0`` only assigns the vectors to those centroids.

    Vectors are skipped if they are null, do not have exactly ``dimension`` components, or contain a
    null or non-finite component. With fewer vectors than clusters, there is one cluster per vector;
    empty input produces no clusters. Duplicate rows count as separate vectors. During
    initialization, null ids sort last and equal ids are ordered by vector. A scaled vector whose
    norm exceeds ``MAX_VECTOR_NORM`` raises ``ValueError``, because its distances could overflow.
    """
    if (
        min(n_clusters, dimension) < 1
        or n_clusters * dimension > MAX_CENTROID_COMPONENTS
    ):
        raise ValueError(
            f"the centroids must have from 1 to {MAX_CENTROID_COMPONENTS} components"
        )
    if start is not None:
        start = np.asarray(start).astype(np.int64, casting="safe")
        if start.shape != (n_clusters, dimension):
            raise ValueError(
                f"start must hold {n_clusters} centroids of {dimension} components"
            )
        if np.linalg.norm(start, axis=1).max() > MAX_VECTOR_NORM:
            raise ValueError(
                "a centroid of start is so long that its distances could overflow"
            )
    matrix, metrics = stored_with(
        _quantize_vectors(embeddings, dimension, scale),
        longest="sqrt(max(aggregate(vector, 0D, (sum, x) -> sum + double(x) * x)))",
    )
    if (metrics["longest"] or 0) > MAX_VECTOR_NORM:
        raise ValueError(
            f"a scaled vector has the length {metrics['longest']:.3g}; lower the scale"
        )

    centroids = (
        _select_initial_centroids(matrix, n_clusters, seed).reshape(-1, dimension)
        if start is None
        else start
    )
    schema = f"{matrix.schema.toDDL()}, {_STATE_SCHEMA}"
    # Per-cluster component sums, with the count in the last column. Python ints avoid overflow.
    sums = np.zeros((len(centroids), dimension + 1), object)
    changes, n_changes = centroids, []
    for iteration in range(rounds + 1):
        previous_matrix = matrix
        update = partial(
            _update_assignments, changes, (centroids * centroids).sum(axis=1)
        )
        matrix = materialize_parquet(
            previous_matrix.mapInArrow(update, schema), "moved"
        )
        release_tables(previous_matrix)
        n_changes.append(np.count_nonzero(changes))
        if iteration == rounds:
            break
        for cluster, component, delta in _aggregate_centroid_deltas(
            matrix, len(centroids)
        ).collect():
            sums[cluster, component] += int(delta)
        new_centroids = centroids.copy()
        is_nonempty = sums[:, -1] > 0
        new_centroids[is_nonempty] = sums[is_nonempty, :-1] // sums[is_nonempty, -1:]
        changes = new_centroids - centroids
        centroids = new_centroids
        if not changes.any():
            break
    return Clustering(
        matrix.select("vec_id", "cluster", "distance"), centroids, tuple(n_changes)
    )


def _quantize_vectors(embeddings: DataFrame, dimension: int, scale: int) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    return embeddings.filter(
        f"size(embedding) = {dimension} AND {is_finite}"
    ).selectExpr(
        "vec_id", f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    )


def _select_initial_centroids(
    vectors: DataFrame, n_clusters: int, seed: int
) -> np.ndarray:
    sample_key = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    ordered = vectors.withColumn("draw", sample_key).orderBy(
        F.asc_nulls_last("draw"), "vector"
    )
    return np.array([row.vector for row in ordered.take(n_clusters)], np.int64)


def _update_assignments(
    changes: np.ndarray, centroid_norms: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply the centroid ``changes`` to the dot products and reassign each vector.

    Rows without prior state are initialized as if all centroids were zero.
    """
    for batch in filter(len, batches):
        vectors = _list_array_to_matrix(batch["vector"])
        if "dots" in batch.schema.names:
            dots = _list_array_to_matrix(batch["dots"]).copy()
            norms = batch["norm"].to_numpy()
            previous = batch["cluster"].to_numpy()
        else:
            dots = np.zeros((len(batch), len(changes)), np.int64)
            norms = (vectors**2).sum(axis=1)
            previous = np.full(len(batch), NO_CLUSTER, np.int32)
        for cluster in np.flatnonzero(changes.any(axis=1)):
            components = np.flatnonzero(changes[cluster])
            dots[:, cluster] += vectors[:, components] @ changes[cluster, components]
        distances = norms[:, None] - 2 * dots + centroid_norms
        nearest = distances.argmin(axis=1).astype(np.int32)
        yield pa.record_batch(
            {
                "vec_id": batch["vec_id"],
                "vector": batch["vector"],
                "norm": norms,
                "dots": _matrix_to_list_array(dots),
                "previous": previous,
                "cluster": nearest,
                "distance": distances.min(axis=1),
                "moved": nearest != previous,
            }
        )


def _aggregate_centroid_deltas(matrix: DataFrame, n_clusters: int) -> DataFrame:
    """Compute the net change that reassigned vectors make to each cluster's component sums."""

    def compute_batch_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            vectors_with_count = np.pad(
                _list_array_to_matrix(batch["vector"]),
                ((0, 0), (0, 1)),
                constant_values=1,
            )
            # The extra last row absorbs the subtractions for ``NO_CLUSTER`` (index -1).
            deltas = np.zeros((n_clusters + 1, vectors_with_count.shape[1]), np.int64)
            np.add.at(deltas, batch["cluster"].to_numpy(), vectors_with_count)
            np.subtract.at(deltas, batch["previous"].to_numpy(), vectors_with_count)
            cluster, component = np.nonzero(deltas[:NO_CLUSTER])
            columns = {
                "cluster": cluster,
                "component": component,
                "net": deltas[cluster, component],
            }
            yield pa.record_batch(columns)

    return (
        matrix.filter("moved")
        .select("vector", "previous", "cluster")
        .mapInArrow(compute_batch_deltas, "cluster long, component long, net long")
        .groupBy("cluster", "component")
        .agg(_exact_sum("net"))
    )


def _exact_sum(column_name: str) -> Column:
    return F.sum(F.col(column_name).cast("decimal(20, 0)"))


def _list_array_to_matrix(list_array: pa.ListArray) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )
