"""Estimate each node's multiplicative effect on the rate of transfers it sends and receives.

A path's mean log rate is modelled as its archive's mean plus a source effect and a destination
effect, under a unit ridge penalty. The normal equations have one unknown per node and role, and
are solved by conjugate gradients with a Jacobi (diagonal) preconditioner. The solver's vectors are
columns of one DataFrame; only three aggregates per iteration are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.operators.lookup import look_up
from pathcast.operators.ordered import MIN_SLICE_ROWS, SLICE_ROWS_SETTING
from pathcast.session import (
    materialize,
    parallelism,
    release_tables,
    materialize_parquet,
    stored_with,
    stores_result,
    with_setting,
)
from pathcast.terms import PATH

_ENDPOINT_COLUMNS = ["node_id", "archive_id", "sends"]
_VECTOR_COLUMNS = ["effect", "residual", "direction", "image"]


@stores_result
def fit_node_factors(
    measurements: DataFrame, tolerance: float = 1e-9, max_iterations: int = 10_000
) -> DataFrame:
    """Return path counts, send and receive factors and ``base_rate`` per archive and node.

    Only positive measures are used, and all paths are weighted equally. The fit converges once no
    absolute residual exceeds ``tolerance``, which also bounds the relative error of every factor.
    Raises ``ArithmeticError`` if it does not converge within ``max_iterations``.
    """
    positive_measurements = measurements.filter("measure > 0")
    paths = materialize(
        positive_measurements.groupBy(*PATH).agg(F.avg(F.log("measure")).alias("y"))
    )
    archive_means = materialize(paths.groupBy("archive_id").agg(F.avg("y").alias("mu")))
    endpoints = look_up(
        paths, (archive_means, ["archive_id"]), vary="src_id, dst_id"
    ).selectExpr(
        "archive_id",
        "y - mu AS excess",
        "stack(2, src_id, true, dst_id, dst_id, false, src_id) AS (node_id, sends, peer_id)",
    )
    effects = _solve_conjugate_gradient(endpoints, tolerance, max_iterations)
    nodes = effects.groupBy("archive_id", "node_id").agg(
        F.expr("sum(IF(sends, n_paths, 0)) AS n_out"),
        F.expr("sum(IF(sends, 0, n_paths)) AS n_in"),
        F.expr("exp(sum(IF(sends, effect, 0))) AS send_factor"),
        F.expr("exp(sum(IF(sends, 0, effect))) AS receive_factor"),
    )
    nodes_with_means = look_up(nodes, (archive_means, ["archive_id"]), vary="node_id")
    return nodes_with_means.selectExpr(*nodes.columns, "exp(mu) AS base_rate")


def estimate_rates(pairs: DataFrame, factors: DataFrame) -> DataFrame:
    """Add a rate ``estimate`` for each ``archive_id``, ``src_id`` and ``dst_id``, measured or not.

    Unknown nodes default to a factor of 1, and unknown archives get a null estimate.
    """
    base_rates = factors.groupBy("archive_id").agg(F.max("base_rate").alias("_rate"))
    senders = factors.selectExpr(
        "archive_id", "node_id AS src_id", "send_factor AS _send"
    )
    receivers = factors.selectExpr(
        "archive_id", "node_id AS dst_id", "receive_factor AS _receive"
    )
    joined = look_up(
        pairs,
        (base_rates, ["archive_id"]),
        (senders, ["src_id", "archive_id"]),
        (receivers, ["dst_id", "archive_id"]),
        vary="src_id, dst_id",
    )
    estimate = F.expr("_rate * nvl(_send, 1) * nvl(_receive, 1)")
    return joined.select(*pairs.columns, estimate.alias("estimate"))


def _solve_conjugate_gradient(
    endpoints: DataFrame, tolerance: float, max_iterations: int
) -> DataFrame:
    """Return ``effect`` and ``n_paths`` per endpoint, using Chronopoulos and Gear's (1989) CG."""
    paths_per_salt = int(
        endpoints.sparkSession.conf.get(SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    state = materialize_parquet(
        endpoints.groupBy(_ENDPOINT_COLUMNS).agg(
            F.count("*").alias("n_paths"),
            F.ceil(F.count("*") / paths_per_salt).alias("salts"),
            *(
                F.expr("sum(excess)" if v == "residual" else "0D").alias(v)
                for v in _VECTOR_COLUMNS
            ),
        )
    )
    salted = look_up(endpoints, (state, _ENDPOINT_COLUMNS), vary="peer_id")
    edges = salted.selectExpr(
        *_ENDPOINT_COLUMNS, "pmod(xxhash64(peer_id), salts) AS salt", "peer_id"
    )
    edges = _repartition_and_sort(
        materialize_parquet(edges), [*_ENDPOINT_COLUMNS, "salt"]
    )

    prev_state = state
    prev_norm = None
    prev_alpha = None
    for _ in range(max_iterations):
        state, metrics = stored_with(
            _with_matrix_vector_product(state, edges),
            worst="max(abs(residual))",
            norm="sum(residual * guess)",
            curvature="sum(product * guess)",
        )
        release_tables(prev_state)
        prev_state, (max_residual, norm, curvature) = state, metrics.values()
        if (max_residual or 0) <= tolerance:
            return state
        beta = norm / prev_norm if prev_norm else 0.0
        alpha = norm / (curvature - (beta * norm / prev_alpha if beta else 0.0))
        state = state.withColumns(
            {
                "direction": F.col("guess") + beta * F.col("direction"),
                "image": F.col("product") + beta * F.col("image"),
            }
        ).withColumns(
            {
                "effect": F.col("effect") + alpha * F.col("direction"),
                "residual": F.col("residual") - alpha * F.col("image"),
            }
        )
        prev_norm, prev_alpha = norm, alpha
    raise ArithmeticError(
        f"the node factors have not converged in {max_iterations} iterations"
    )


def _repartition_and_sort(rows: DataFrame, key: list[str]) -> DataFrame:
    """Repartition and sort ``rows`` once so that all joins on ``key`` can reuse the layout."""
    spark = rows.sparkSession
    # Disable AQE: a checkpoint preserves its partitioning only if that was fixed before execution.
    with with_setting(spark, "spark.sql.adaptive.enabled", "false"):
        return materialize(
            rows.repartition(parallelism(spark), *key).sortWithinPartitions(*key)
        )


def _with_matrix_vector_product(state: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the preconditioned residual, ``guess``, and its ``product`` with the matrix.

    Both joins are hinted as sort-merge, since a broadcast would send a vector through the driver
    on every iteration.
    """
    state = state.withColumn("guess", F.expr("residual / (n_paths + 1)"))
    peer_sums = (
        state.selectExpr(
            *_ENDPOINT_COLUMNS, "guess", "explode(sequence(0, salts - 1)) AS salt"
        )
        .join(edges.hint("merge"), [*_ENDPOINT_COLUMNS, "salt"])
        .groupBy(
            F.col("peer_id").alias("node_id"),
            "archive_id",
            (~F.col("sends")).alias("sends"),
        )
        .agg(F.sum("guess").alias("product"))
    )
    joined = state.drop("product").join(peer_sums.hint("merge"), _ENDPOINT_COLUMNS)
    return joined.withColumn("product", F.expr("product + residual"))
