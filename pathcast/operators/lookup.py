"""Skew-tolerant many-to-one joins, where one hot key (a node or path) may have most of the rows.

Spark splits skewed join partitions automatically, but not when one side is already partitioned by
an aggregation, as lookup tables usually are. These joins therefore salt their hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from pathcast.operators.ordered import MAX_SLICES, MIN_SLICE_ROWS, SLICE_ROWS_SETTING
from pathcast.session import materialize, parallelism, materialize_parquet, stored_with

SAMPLES_PER_SALT = 16
MAX_HOT_IDS = 4096
# A Bloom filter is broadcast as two longs per word, 32 MB at most. Each key sets three bits of
# one word.
MAX_BLOOM_FILTER_WORDS = 1 << 21
KEYS_PER_WORD, MAX_KEYS_PER_WORD = 2, 32
# A quarter of the size, for filters that can tolerate a 4% false positive rate.
COARSE_KEYS_PER_WORD = 8
# A digest collision only costs an exact key comparison, so the digest can be short.
DIGEST_BITS = 40


class BloomFilter:
    """A bounded-size blocked Bloom filter on the ``key`` of a table with ``count`` rows.

    It filters other DataFrames map-side, without shuffling them.
    """

    def __init__(
        self,
        table: DataFrame,
        count: int,
        key: Sequence[str],
        keys_per_word: int = COARSE_KEYS_PER_WORD,
    ):
        self._key = key
        self._size = min(count // keys_per_word + 1, MAX_BLOOM_FILTER_WORDS)
        word_index, mask_sql = self._place(table)
        self._words = F.broadcast(
            table.groupBy(word_index).agg(F.expr(f"bit_or({mask_sql}) AS _bits"))
        )

    def passed(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the table, plus a few false positives."""
        word_index, mask_sql = self._place(df)
        joined_df = df.select("*", word_index).join(self._words, "_word")
        return joined_df.filter(f"(({mask_sql}) & ~_bits) = 0").select(df.columns)

    def stopped(self, df: DataFrame) -> DataFrame:
        """Return the complement of ``passed``: rows whose key is definitely not in the table."""
        word_index, mask_sql = self._place(df)
        joined_df = df.select("*", word_index).join(self._words, "_word", "left")
        return joined_df.filter(f"(({mask_sql}) & ~coalesce(_bits, 0)) <> 0").select(
            df.columns
        )

    def _place(self, df: DataFrame) -> tuple[Column, str]:
        hash_sql = _key_hash_sql(df, self._key)
        bit_masks = (
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return F.expr(
            f"pmod(shiftright({hash_sql}, 18), {self._size}) AS _word"
        ), " | ".join(bit_masks)


def look_up(
    df: DataFrame, *tables: tuple[DataFrame, Sequence[str]], vary: str
) -> DataFrame:
    """Left-join each lookup table, which must have one row per key, on its key columns.

    Tables within Spark's broadcast threshold are joined directly. For larger ones, a single sample
    of ``df`` identifies the hot keys. Their rows are salted with a hash of the SQL expressions
    ``vary``, which must differ within a hot key, and only their lookup rows are replicated.
    """
    large_table_keys = [key for table, key in tables if not fits_broadcast(table)]
    hot_keys = _find_hot_keys(df, large_table_keys) if large_table_keys else None
    for table, key in tables:
        if hot_keys is None or key not in large_table_keys:
            df = df.join(table, list(key), "left")
        else:
            salted_df, replicated_df = _salt_join_sides(df, table, key, hot_keys, vary)
            df = salted_df.join(replicated_df, [*key, "_salt"], "left").drop("_salt")
    return df


def apply_per_distinct_key(
    df: DataFrame,
    key: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    vary: str,
) -> DataFrame:
    """Apply ``transform`` to the distinct ``key`` values and join the new columns back to ``df``.

    Null keys are included. ``df`` is shuffled once, however many joins ``transform`` performs.
    See ``look_up`` for ``vary``.
    """
    left_df, table, join_cols = (
        df,
        transform(materialize(df.select(*key).distinct())),
        list(key),
    )
    added_cols = [name for name in table.columns if name not in key]
    if (hot_keys := _find_hot_keys(df, [key])) is not None:
        left_df, table = _salt_join_sides(df, table, key, hot_keys, vary)
        join_cols.append("_salt")
    table = table.withColumnsRenamed({name: f"_its_{name}" for name in join_cols})
    join_conditions = [
        F.col(name).eqNullSafe(F.col(f"_its_{name}")) for name in join_cols
    ]
    return left_df.join(table.hint("merge"), join_conditions, "left").select(
        *df.columns, *added_cols
    )


def join_numeric_table(
    df: DataFrame, table: DataFrame, count: int, key: Sequence[str], vary: str
) -> DataFrame:
    """Inner-join an all-numeric table of ``count`` rows, one per integer ``key``.

    If the table fits Spark's broadcast threshold, ``df`` is not shuffled at all. Otherwise, for up
    to 67 million keys, a Bloom filter drops most unmatched rows before the shuffle.
    """
    if numeric_table_fits_broadcast(table, count):
        return df.join(F.broadcast(table), list(key))
    if count <= MAX_BLOOM_FILTER_WORDS * MAX_KEYS_PER_WORD:
        df = BloomFilter(table, count, key, KEYS_PER_WORD).passed(df)
    flagged_df = table.withColumn("_found", F.lit(True))
    return look_up(df, (flagged_df, key), vary=vary).filter("_found").drop("_found")


def prefilter_by_keys(
    df: DataFrame, table: DataFrame, count: int, key: Sequence[str]
) -> DataFrame:
    """Drop most rows of ``df`` whose key is not in ``table``, which has ``count`` rows.

    Matching rows are always kept. ``df`` is returned unfiltered if it is small enough to broadcast
    or ``table`` is too large for a Bloom filter.
    """
    if count > MAX_BLOOM_FILTER_WORDS * MAX_KEYS_PER_WORD or fits_broadcast(df):
        return df
    return BloomFilter(table, count, key).passed(df)


def anti_join(df: DataFrame, table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Anti-join ``df`` with ``table``, using a Bloom filter so most retained rows skip the shuffle."""
    if fits_broadcast(df):
        return df.join(table, list(key), "left_anti")
    keys_df, metrics = stored_with(table.select(*key), count="count(*)")
    bloom_filter = BloomFilter(keys_df, metrics["count"], key)
    # Use a left join because Spark would push a real anti-join below the Bloom filter.
    candidates_df = bloom_filter.passed(df).join(
        keys_df.withColumn("_found", F.lit(True)), list(key), "left"
    )
    return bloom_filter.stopped(df).union(
        candidates_df.filter("_found IS NULL").select(df.columns)
    )


def split_unique_keys(
    df: DataFrame, count: int, other_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split ``df``, of up to ``count`` rows, into definitely unique rows and duplicate candidates.

    A ``key`` is unique if it occurs once in ``df`` and never in ``other_df``. The third result
    includes every row of ``other_df`` that shares a key with a candidate. Only key digests are
    shuffled. If ``df`` is small enough to broadcast, all its rows are returned as candidates.
    """
    if fits_broadcast(df):
        return df.limit(0), df, other_df
    digest_key = ["_digest"]
    df, other_df = (
        table.selectExpr(
            "*", f"{_key_hash_sql(table, key)} & {2**DIGEST_BITS - 1} AS _digest"
        )
        for table in (df, other_df)
    )
    digests = df.select(digest_key).union(
        prefilter_by_keys(other_df, df, count, digest_key).select(digest_key)
    )
    duplicate_digests = (
        digests.groupBy(digest_key).count().filter("count > 1").select(digest_key)
    )
    duplicate_digests, metrics = stored_with(duplicate_digests, count="count(*)")
    bloom_filter = BloomFilter(duplicate_digests, metrics["count"], digest_key)
    splits = (
        bloom_filter.stopped(df),
        bloom_filter.passed(df),
        bloom_filter.passed(other_df),
    )
    unique_df, candidates_df, other_candidates_df = (
        split_df.drop(*digest_key) for split_df in splits
    )
    return (
        unique_df,
        materialize_parquet(candidates_df),
        materialize_parquet(other_candidates_df),
    )


def split_by_skew(
    key: Sequence[str], df: DataFrame, *other_dfs: DataFrame
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Split each DataFrame into non-skewed and hot-key rows, based on key frequencies in ``df``.

    All rows of a non-skewed key fit in one task. The second list is empty if there are no hot keys.
    """
    tables = [df, *other_dfs]
    hot_keys = _find_hot_keys(df, [key])
    if hot_keys is None:
        return tables, []
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(df.schema[name].dataType) for name in key)
    )

    def join_hot_keys(how: str) -> list[DataFrame]:
        return [
            table.join(F.broadcast(hot_keys), key_hash == F.col("_hash"), how)
            for table in tables
        ]

    return join_hot_keys("left_anti"), join_hot_keys("left_semi")


def with_measurement(
    links: DataFrame, measurements: DataFrame, forecast_map: DataFrame | None = None
) -> DataFrame:
    """Left-join each link to its measurement; the added columns are null if it doesn't exist.

    Faulty runs have linked many forecasts to one placeholder id. Such links are salted by
    ``with_slots`` and get their few measurements from a broadcast join. The measurements keep their
    own join key, so they are not shuffled if bucketed by it, nor are links bucketed by ``slot``.
    Pass the full ``forecast_map`` if ``links`` is a subset of it that is expensive to compute.
    """
    if fits_broadcast(measurements):
        return links.drop("slot").join(measurements, "measurement_id", "left")
    hot_ids = find_hot_measurement_ids(links if forecast_map is None else forecast_map)
    salted_links = links if "slot" in links.columns else with_slots(links, hot_ids)
    value_cols = [name for name in measurements.columns if name != "measurement_id"]
    packed_df = measurements.select(
        "measurement_id", F.struct(*value_cols).alias("_busy")
    )
    hot_measurements = F.broadcast(
        packed_df.filter(F.col("measurement_id").isin(hot_ids))
    )
    matched_struct = F.expr("IF(slot = measurement_id, _own, _busy)")
    return (
        salted_links.join(packed_df.toDF("slot", "_own"), "slot", "left")
        .join(hot_measurements, "measurement_id", "left")
        .select(
            *links.drop("slot").columns,
            *(matched_struct[name].alias(name) for name in value_cols),
        )
    )


def find_hot_measurement_ids(links: DataFrame) -> list[int]:
    """Return up to ``MAX_HOT_IDS`` heavily linked ids, or those already salted by ``with_slots``."""
    if "slot" in links.columns:
        hot_ids_df = (
            links.filter("slot <> measurement_id").select("measurement_id").distinct()
        )
    else:
        sample_counts = _sample_for_skew(links).groupBy("measurement_id").count()
        hot_ids_df = sample_counts.filter(f"count > {SAMPLES_PER_SALT}")
        hot_ids_df = hot_ids_df.orderBy(F.desc("count")).limit(MAX_HOT_IDS)
    return sorted(row.measurement_id for row in hot_ids_df.collect())


def with_slots(links: DataFrame, hot_ids: Sequence[int]) -> DataFrame:
    """Add the partition key ``slot``: the measurement id, or a hash of the forecast id if it is hot."""
    is_hot = F.col("measurement_id").isin(list(hot_ids))
    salted_key = F.when(is_hot, F.xxhash64("forecast_id")).otherwise(
        F.col("measurement_id")
    )
    return links.withColumn("slot", salted_key)


def semi_join(df: DataFrame, keys_df: DataFrame, vary: str) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, using ``look_up`` to handle skew."""
    flagged_df = keys_df.distinct().withColumn("_found", F.lit(True))
    return (
        look_up(df, (flagged_df, keys_df.columns), vary=vary)
        .filter("_found")
        .drop("_found")
    )


def broadcast_if_small(table: DataFrame, most: int = 100_000) -> DataFrame:
    """Eagerly collect a narrow table and mark it for broadcast, unless it has over ``most`` rows."""
    head = table.limit(most + 1).toArrow()
    if head.num_rows > most:
        return table
    return F.broadcast(table.sparkSession.createDataFrame(head, table.schema))


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    estimated_bytes = table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(estimated_bytes) <= _broadcast_limit(table)


def numeric_table_fits_broadcast(table: DataFrame, count: int) -> bool:
    """Return whether an all-numeric table of ``count`` rows is within the broadcast threshold."""
    return 8 * len(table.columns) * count <= _broadcast_limit(table)


def _broadcast_limit(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _key_hash_sql(df: DataFrame, key: Sequence[str]) -> str:
    """Return SQL that hashes ``key``, giving equal integers of any width the same hash."""
    integer_cols = {
        field.name for field in df.schema if isinstance(field.dataType, IntegralType)
    }
    return f"xxhash64({', '.join(f'bigint({name})' if name in integer_cols else name for name in key)})"


def _find_hot_keys(df: DataFrame, keys: Sequence[Sequence[str]]) -> DataFrame | None:
    """Return the ``_hash`` and number of ``_salts`` of up to ``MAX_SLICES`` hot keys, or None.

    A key that is missed here is joined unsalted, so the list never affects the join result.
    """
    spark = df.sparkSession
    salt_count_sql = f"least(ceil(count(*) / {SAMPLES_PER_SALT}), {4 * parallelism(spark)}) AS _salts"
    hot_keys = (
        _sample_for_skew(df)
        .select(F.explode(F.array(*(F.xxhash64(*key) for key in keys))).alias("_hash"))
        .groupBy("_hash")
        .agg(F.expr(salt_count_sql))
        .filter("_salts > 1")
        .orderBy(F.desc("_salts"))
        .limit(MAX_SLICES)
        .toArrow()
    )
    return spark.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample ``df`` so that one task's quota of a key's rows yields about ``SAMPLES_PER_SALT``."""
    rows_per_salt = int(
        df.sparkSession.conf.get(SLICE_ROWS_SETTING, str(MIN_SLICE_ROWS))
    )
    return df.sample(min(SAMPLES_PER_SALT / rows_per_salt, 1.0), seed=0)


def _salt_join_sides(
    df: DataFrame, table: DataFrame, key: Sequence[str], hot_keys: DataFrame, vary: str
) -> tuple[DataFrame, DataFrame]:
    """Assign each row of ``df`` a ``_salt``, and replicate ``table`` rows for every salt of their key."""
    # Equal values only have the same hash if they have the same type.
    cast_key = [F.col(name).try_cast(df.schema[name].dataType) for name in key]
    salted_df = _with_salt(
        df, key, hot_keys, f"pmod(xxhash64({vary}), coalesce(_salts, 1))"
    )
    return salted_df, _with_salt(
        table, cast_key, hot_keys, "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    )


def _with_salt(
    df: DataFrame, key: Sequence[Column | str], hot_keys: DataFrame, salt_sql: str
) -> DataFrame:
    return (
        df.withColumn("_hash", F.xxhash64(*key))
        .join(F.broadcast(hot_keys), "_hash", "left")
        .withColumn("_salt", F.expr(salt_sql))
        .drop("_hash", "_salts")
    )
