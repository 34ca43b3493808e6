"""Connected components using the alternating large-star/small-star method (Kiveris et al. 2014)."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.llm.frames import skew_join
from pathcast.session import release_tables, materialize_parquet, stored_with

BATCHES_PER_CONTRACTION = 50


def connected_components(
    input_edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Return ``node, root`` for each non-root node, where the root is its component's minimum id.

    ``input_edges`` has two long columns of node ids. Each iteration first contracts edges locally,
    in partitions of about ``edges_per_task`` edges, which reduces the number of iterations. The
    edge count never grows. Every iteration is materialized, so losing an executor recomputes only
    part of one.
    """
    edges, metrics = stored_with(input_edges.toDF("node", "root"), n_edges="count(*)")
    n_partitions = metrics["n_edges"] // edges_per_task + 1
    intermediates = [edges]
    while True:
        edges = materialize_parquet(
            edges.distinct()
            .coalesce(n_partitions)
            .mapInArrow(_contract_edges, edges.schema)
        )
        release_tables(*intermediates)
        if _is_star_forest(edges):
            return edges
        intermediates = [edges, materialize_parquet(_apply_large_star(edges))]
        edges = _apply_small_star(intermediates[-1])


def union_components(root: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Run union-find on the ``src``-``dst`` edges and return each node's minimum connected node."""
    while (is_disjoint := root[src] != root[dst]).any():
        src = root[src[is_disjoint]]
        dst = root[dst[is_disjoint]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := root[root]) != root).any():
            root = grandparent
    return root


def build_star_edges(nodes: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """Build an edge from each non-root node to its root. ``root`` holds indices into ``nodes``."""
    is_non_root = nodes != nodes[root]
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root][is_non_root]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, BATCHES_PER_CONTRACTION):
        endpoints = np.concatenate(pa.Table.from_batches(chunk).columns)
        nodes, indices = np.unique(endpoints, return_inverse=True)
        yield build_star_edges(
            nodes, union_components(np.arange(len(nodes)), *np.split(indices, 2))
        )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute neighbourhood statistics per ``node``.

    ``least`` is the minimum of the node and its neighbours, ``degree`` is the number of neighbours,
    and ``n_smaller`` is the number of neighbours with a smaller id.
    """
    endpoints = edges.selectExpr("explode(array(node, root)) AS node", "root")
    return endpoints.groupBy("node").agg(
        F.min("root").alias("least"),
        F.count("*").alias("degree"),
        F.count_if(F.col("root") < F.col("node")).alias("n_smaller"),
    )


def _is_star_forest(edges: DataFrame) -> bool:
    return (
        _aggregate_neighbourhoods(edges)
        .filter("n_smaller > 0 AND degree > 1")
        .isEmpty()
    )


def _apply_large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbourhoods = _aggregate_neighbourhoods(edges).selectExpr(
        "node AS root", "least", "degree"
    )
    joined = skew_join(
        edges, neighbourhoods, ["root"], weight="degree", spread=["node"]
    )
    return joined.selectExpr("node", "least AS root")


def _apply_small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    neighbourhoods = edges.groupBy("node").agg(
        F.min("root").alias("least"), F.count("*").alias("degree")
    )
    joined = skew_join(
        edges, neighbourhoods, ["node"], weight="degree", spread=["root"]
    )
    return joined.selectExpr("if(root = least, node, root) AS node", "least AS root")
