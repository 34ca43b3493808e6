"""DataFrame helpers for the corpus operators: column name isolation, skew joins and sampling."""

import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.operators.lookup import fits_broadcast
from pathcast.session import parallelism

MAX_SKEWED_KEYS = 100_000


def unique_column_name() -> str:
    """Return a random column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def document_key() -> Column:
    """Return a join key that distinguishes documents even if ``doc_id`` is null or duplicated."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unpack_row_struct(df: DataFrame, output_columns: Sequence[str]) -> DataFrame:
    """Expand the input columns packed in the ``row`` struct and add ``output_columns``."""
    row = reduce(
        lambda acc, name: acc.withField(name, F.col(name)), output_columns, F.col("row")
    )
    return df.select(row.alias("row")).select("row.*")


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the columns ``build_columns`` derives from them.

    ``results`` has two columns: a unique ``document_key`` and the result. Unmatched documents get a
    null result.
    """
    key_col = unique_column_name()
    result_col = unique_column_name()
    joined = docs.join(
        results.toDF(key_col, result_col), document_key() == F.col(key_col), "left"
    )
    return joined.withColumns(dict(build_columns(F.col(result_col)))).drop(
        key_col, result_col
    )


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one unchanged row of ``docs`` per ``document_key`` in the single-column ``keys``."""
    key_col = unique_column_name()
    # Matching the key types exactly lets the join and the deduplication share one shuffle.
    keyed_docs = docs.withColumn(key_col, document_key().cast(keys.schema[0].dataType))
    return (
        keyed_docs.join(keys.toDF(key_col), key_col, "semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    weight: str,
    spread: Sequence[str],
) -> DataFrame:
    """Left-join ``lookup``, which has one row per key, without sending a hot key to a single task.

    The ``weight`` column of ``lookup`` holds the number of rows in ``df`` with each key. If
    ``lookup`` exceeds Spark's broadcast threshold, only the most frequent keys are broadcast, and
    their rows are salted with the ``spread`` columns for the shuffle. Any other key takes up only a
    fraction of a partition.
    """
    value_cols = [name for name in lookup.columns if name not in keys]
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), "left").select(
            *df.columns, *value_cols
        )
    max_hot_keys = min(4 * parallelism(df.sparkSession), MAX_SKEWED_KEYS)
    hot_lookup = (
        lookup.orderBy(F.desc(weight))
        .limit(max_hot_keys)
        .select(*keys, F.struct(*value_cols).alias("_busy"))
    )
    full_lookup = lookup.select(
        *keys, F.xxhash64(*keys).alias("_route"), F.struct(*value_cols).alias("_rest")
    )
    salt = F.when(F.isnull("_busy"), F.xxhash64(*keys)).otherwise(
        F.xxhash64(*keys, *spread)
    )
    return (
        df.join(F.broadcast(hot_lookup), list(keys), "left")
        .withColumn("_route", salt)
        .join(full_lookup, [*keys, "_route"], "left")
        .select(
            *df.columns,
            *(F.coalesce("_busy", "_rest")[name].alias(name) for name in value_cols),
        )
    )


def bounded_sample(df: DataFrame, max_rows: int, key_col: str) -> DataFrame:
    """Sample at most ``max_rows`` rows by a hash of ``key_col``, independent of partitioning."""
    hash_bucket = F.pmod(F.xxhash64(key_col), F.lit(max(df.count(), 1)))
    return (
        df.filter(hash_bucket < 2 * max_rows + 16)
        .orderBy(hash_bucket, key_col)
        .limit(max_rows)
    )
