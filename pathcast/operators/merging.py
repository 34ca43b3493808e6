"""Deduplicate nodes whose addresses differ only in case or padding, and remap references to them.

The merge and remap functions return every input row with its updated values, ``merged_into`` if
it is a duplicate of a surviving row, and ``changed`` if one of its foreign keys was remapped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pathcast.functions.text import normalize_text
from pathcast.operators.lookup import look_up
from pathcast.session import materialize_parquet
from pathcast.terms import ENCODED_TEST_KEY, NODE_IDS


def merge_nodes(nodes: DataFrame) -> DataFrame:
    """Merge nodes with the same archive and normalized address into the lowest id."""
    normalized_df = nodes.withColumns(
        {"address": normalize_text("node_ip"), "changed": F.lit(False)}
    )
    return _with_survivor(normalized_df, "node_id", ("address", "archive_id"))


def remap_measurements(measurements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Remap node ids to the surviving ``nodes``, and merge duplicate tests into the lowest id."""
    remapped_df = _remap_references(
        measurements,
        "measurement_id",
        NODE_IDS,
        _build_survivor_mapping(nodes, "node_id"),
    )
    return _with_survivor(remapped_df, "measurement_id", ENCODED_TEST_KEY)


def remap_forecasts(forecasts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Remap node ids to the surviving ``nodes``. Forecasts are never deduplicated."""
    remapped_df = _remap_references(
        forecasts,
        "forecast_id",
        ("src_id", "dst_id"),
        _build_survivor_mapping(nodes, "node_id"),
    )
    return remapped_df.withColumn("merged_into", F.lit(None).cast("bigint"))


def remap_links(forecast_map: DataFrame, measurements: DataFrame) -> DataFrame:
    """Remap links to the surviving ``measurements``, and merge duplicate links into the lowest id."""
    survivor_mapping = _build_survivor_mapping(measurements, "measurement_id")
    remapped_df = _remap_references(
        forecast_map, "map_id", ["measurement_id"], survivor_mapping
    )
    return _with_survivor(remapped_df, "map_id", ("forecast_id", "measurement_id"))


def summarize_changes(
    rows: DataFrame, kind: str, row_id: str, **output_cols: str
) -> DataFrame:
    """Return the removed and changed ``rows``, populating ``output_cols`` for those that survive."""
    value_cols = (
        F.expr(
            f"bigint(IF(merged_into IS NULL, {output_cols.get(name, 'NULL')}, NULL)) AS {name}"
        )
        for name in (*NODE_IDS, "linked_id")
    )
    return rows.filter("changed OR merged_into IS NOT NULL").select(
        F.lit(kind).alias("kind"),
        F.col(row_id).alias("row_id"),
        "merged_into",
        *value_cols,
    )


def _build_survivor_mapping(merged_df: DataFrame, row_id: str) -> DataFrame:
    return materialize_parquet(
        merged_df.filter("merged_into IS NOT NULL").select(row_id, "merged_into")
    )


def _remap_references(
    rows: DataFrame,
    row_id: str,
    foreign_keys: Sequence[str],
    survivor_mapping: DataFrame,
) -> DataFrame:
    new_id_cols = {name: f"new_{name}" for name in foreign_keys}
    lookup_tables = (
        (survivor_mapping.toDF(name, new_col), [name])
        for name, new_col in new_id_cols.items()
    )
    remapped_cols = {
        name: F.coalesce(new_col, name) for name, new_col in new_id_cols.items()
    }
    return (
        look_up(rows, *lookup_tables, vary=row_id)
        .withColumns(
            {**remapped_cols, "changed": F.coalesce(*new_id_cols.values()).isNotNull()}
        )
        .drop(*new_id_cols.values())
    )


def _with_survivor(rows: DataFrame, row_id: str, key: Sequence[str]) -> DataFrame:
    key_stats_df = rows.groupBy(*key).agg(
        F.min(row_id).alias("survivor"), F.count("*").alias("n")
    )
    survivors_df = materialize_parquet(key_stats_df.filter("n > 1").drop("n"))
    joined_df = look_up(rows, (survivors_df, key), vary=row_id)
    return joined_df.withColumn("merged_into", F.nullif("survivor", row_id)).drop(
        "survivor"
    )
