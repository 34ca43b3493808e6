"""Node discovery, hostname resolution, and lookups between IP addresses and node ids.

The node table grows with the network and a single node can appear in most tests, so joins go
through ``look_up``: a broadcast join while the table is small, and a salted join otherwise.
Many tests share the same nodes, so a large table is joined only once per distinct combination.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.text import hostname_from_answer, normalize_text
from pathcast.operators.lookup import fits_broadcast, look_up, apply_per_distinct_key
from pathcast.terms import TEST_KEY

ENDPOINT_ROLES = ("src", "dst")
ROLES = ("mon", *ENDPOINT_ROLES)


def explode_addresses(tests: DataFrame) -> DataFrame:
    """Return one row per test and non-empty address, with the address's ``role``."""
    stack_args = ", ".join(f"'{role}', {role}_ip" for role in ROLES)
    return (
        tests.selectExpr(
            "archive_id", "unix_time", f"stack(3, {stack_args}) AS (role, node_ip)"
        )
        .withColumn("node_ip", normalize_text("node_ip"))
        .filter("node_ip <> ''")
    )


def address_activity(tests: DataFrame) -> DataFrame:
    """Return role counts and first/last seen times per archive and address. Supports streaming."""
    return (
        explode_addresses(tests)
        .groupBy("archive_id", "node_ip")
        .agg(
            F.expr("count_if(role = 'mon') AS n_as_monitor"),
            F.expr("count_if(role = 'src') AS n_as_source"),
            F.expr("count_if(role = 'dst') AS n_as_destination"),
            F.min("unix_time").alias("first_time"),
            F.max("unix_time").alias("last_time"),
        )
    )


def build_address_lookup(nodes: DataFrame) -> DataFrame:
    """Map each archive and normalized address to a node id, keeping the oldest of duplicates."""
    return nodes.groupBy("archive_id", normalize_text("node_ip").alias("node_ip")).agg(
        F.min("node_id").alias("node_id")
    )


def find_unknown_addresses(tests: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the distinct (archive, address) pairs in ``tests`` that have no matching node."""
    observed = explode_addresses(tests).selectExpr(
        "archive_id", "node_ip", "false AS known"
    )
    known = nodes.select("archive_id", normalize_text("node_ip"), F.lit(True))
    grouped = observed.union(known).groupBy("archive_id", "node_ip")
    return (
        grouped.agg(F.bool_or("known").alias("known")).filter("NOT known").drop("known")
    )


def resolve_names(nodes: DataFrame, answers: DataFrame) -> DataFrame:
    """Set each ``node_name`` from the latest resolver answer and flag changes in ``renamed``.

    If the lookup failed, the name falls back to the IP address, so it is retried on the next run.
    """
    address = normalize_text("node_ip").alias("address")
    pending = nodes.select(address, F.struct("*").alias("node"))
    lookups = answers.select(address, F.struct("asked_at", "answer").alias("entry"))
    name = F.coalesce("hostname", "node_ip")
    return (
        pending.unionByName(
            lookups.join(pending, "address", "left_semi"), allowMissingColumns=True
        )
        .groupBy("address")
        # The list is bounded: one node per archive and address spelling, regardless of lookups.
        .agg(F.collect_list("node").alias("nodes"), F.max("entry").alias("latest"))
        .select(
            F.inline("nodes"),
            hostname_from_answer(F.col("latest.answer")).alias("hostname"),
        )
        .withColumns(
            {"renamed": ~name.eqNullSafe(F.col("node_name")), "node_name": name}
        )
        .drop("hostname")
    )


def with_node_ids(
    tests: DataFrame, nodes: DataFrame, roles: Sequence[str] = ROLES
) -> DataFrame:
    """Add ``<role>_id`` for each ``<role>_ip``; null if the address is empty or unknown."""
    address_lookup = build_address_lookup(nodes).filter("node_ip <> ''")
    normalized_cols = {
        f"{role}_address": normalize_text(f"{role}_ip") for role in roles
    }
    lookups = [
        (
            address_lookup.toDF("archive_id", address_col, f"{role}_id"),
            [address_col, "archive_id"],
        )
        for role, address_col in zip(roles, normalized_cols, strict=True)
    ]

    def join_node_ids(df: DataFrame, vary: str) -> DataFrame:
        return look_up(df.withColumns(normalized_cols), *lookups, vary=vary).drop(
            *normalized_cols
        )

    key = [*(f"{role}_ip" for role in reversed(roles)), "archive_id"]
    return _apply_node_lookup(
        tests, key, address_lookup, join_node_ids, vary=", ".join(TEST_KEY)
    )


def with_addresses(measurements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the stored ``<role>_ip`` and ``<role>_name`` for each id; null if no node matches."""
    return _with_nodes_per_distinct_key(
        measurements, nodes, ROLES, vary="measurement_id"
    )


def with_path_addresses(forecasts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``src_ip`` and ``dst_ip``, keeping forecasts with both endpoints in their own archive."""
    joined = _with_nodes_per_distinct_key(
        forecasts, nodes, ENDPOINT_ROLES, vary="forecast_id"
    )
    return joined.filter("src_archive_id = archive_id AND dst_archive_id = archive_id")


def with_endpoint_names(
    df: DataFrame, nodes: DataFrame, vary: str = "src_id, dst_id"
) -> DataFrame:
    """Add ``source`` and ``destination`` names, and ``ends_known`` (true if both nodes exist)."""
    return _with_nodes(df, nodes, ENDPOINT_ROLES, vary).selectExpr(
        *df.columns,
        "src_name AS source",
        "dst_name AS destination",
        "src_archive_id IS NOT NULL AND dst_archive_id IS NOT NULL AS ends_known",
    )


def _apply_node_lookup(
    df: DataFrame,
    key: Sequence[str],
    nodes: DataFrame,
    lookup_fn: Callable[[DataFrame, str], DataFrame],
    vary: str,
) -> DataFrame:
    """Apply ``lookup_fn``, which joins the ``key`` columns to ``nodes``, using the cheaper plan.

    It runs directly on ``df`` if either side can be broadcast, and on the distinct keys otherwise.
    """
    if fits_broadcast(nodes) or fits_broadcast(df):
        return lookup_fn(df, vary)
    return apply_per_distinct_key(
        df, key, lambda keys_df: lookup_fn(keys_df, ", ".join(key)), vary
    )


def _with_nodes_per_distinct_key(
    df: DataFrame, nodes: DataFrame, roles: Sequence[str], vary: str
) -> DataFrame:
    """Apply ``_with_nodes``, optimized for inputs where many rows share the same node ids."""

    def join_nodes(input_df: DataFrame, salt_expr: str) -> DataFrame:
        return _with_nodes(input_df, nodes, roles, salt_expr)

    return _apply_node_lookup(
        df, [f"{role}_id" for role in reversed(roles)], nodes, join_nodes, vary
    )


def _with_nodes(
    df: DataFrame, nodes: DataFrame, roles: Sequence[str], vary: str
) -> DataFrame:
    """Add the node columns for each role, prefixed with the role name."""
    suffixes = {
        "node_id": "id",
        "archive_id": "archive_id",
        "node_ip": "ip",
        "node_name": "name",
    }
    lookups = (
        (
            nodes.select(*suffixes).toDF(*(f"{role}_{s}" for s in suffixes.values())),
            [f"{role}_id"],
        )
        for role in roles
    )
    return look_up(df, *lookups, vary=vary)
