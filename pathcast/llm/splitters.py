"""Range partitioning of suffixes without collecting all sampled splitters on one machine.

Spark's built-in range partitioner collects its entire sample, which grows with the number of
buckets. Here, executors sort the sample and keep only the splitters (range boundaries). Each pass
splits a range at most ``FAN_OUT`` ways, so the first-level splitters are small enough to broadcast.
If more buckets are needed, each range is split again using its own splitters, which are cogrouped
with its rows in a shuffle.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pathcast.session import materialize_parquet

FAN_OUT = 4096
SAMPLES_PER_BUCKET = 32


def range_partition_suffixes(
    suffixes: DataFrame, count: int, buckets: int, width: int
) -> DataFrame:
    """Range-partition the ``count`` input rows by ``suffix`` into at least ``buckets`` partitions.

    Each suffix is at most ``width`` bytes. Ties are broken by a hash of ``doc`` and ``anchor``, so
    any number of identical suffixes can be split across partitions.
    """
    if buckets == 1:
        return suffixes.repartition(1)
    rows = suffixes.withColumns(
        {"tie": F.xxhash64("doc", "anchor"), "bucket": F.lit(0)}
    )
    n_ranges = 1
    while n_ranges < buckets:
        parts = min(math.ceil(buckets / n_ranges), FAN_OUT)
        sample_stride = max(count // (n_ranges * parts * SAMPLES_PER_BUCKET), 1)
        splitters = _select_splitters(
            rows.filter(F.pmod("tie", F.lit(sample_stride)) == 0), parts
        )
        rows = (_split_single_range if n_ranges == 1 else _split_each_range)(
            rows, splitters, parts, width
        )
        n_ranges *= parts
    return rows.repartitionById(n_ranges, "bucket").select(suffixes.columns)


def _select_splitters(sample: DataFrame, parts: int) -> DataFrame:
    """Select up to ``parts - 1`` sampled rows per ``bucket`` that divide it into equal ranges."""
    bucket_window = Window.partitionBy("bucket").orderBy("suffix", "tie")
    binned = sample.select(
        "bucket", "suffix", "tie", F.ntile(parts).over(bucket_window).alias("part")
    )
    is_boundary = F.col("part") > F.lag("part").over(bucket_window)
    return binned.withColumn("opens", is_boundary).filter("opens").drop("part", "opens")


def _split_single_range(
    rows: DataFrame, splitters: DataFrame, parts: int, width: int
) -> DataFrame:
    broadcast_splitters = rows.sparkSession.sparkContext.broadcast(splitters.toArrow())

    def bucketize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _assign_buckets(
                pa.table(batch), broadcast_splitters.value, parts, width
            ).to_batches()

    return rows.mapInArrow(bucketize_batches, rows.schema.toNullable())


def _split_each_range(
    rows: DataFrame, splitters: DataFrame, parts: int, width: int
) -> DataFrame:
    """Split every range by salting it into ``parts`` groups and replicating its splitters to each."""

    def bucketize_group(group: pa.Table, range_splitters: pa.Table) -> pa.Table:
        return _assign_buckets(
            group.drop_columns("share"), range_splitters, parts, width
        )

    salted_rows = rows.withColumn("share", F.pmod("tie", F.lit(parts)).cast("int"))
    replicated_splitters = materialize_parquet(splitters).withColumn(
        "share", F.expr(f"explode(sequence(0, {parts - 1}))")
    )
    cogrouped = salted_rows.groupBy("bucket", "share").cogroup(
        replicated_splitters.groupBy("bucket", "share")
    )
    return cogrouped.applyInArrow(bucketize_group, rows.schema)


def _assign_buckets(
    rows: pa.Table, splitters: pa.Table, parts: int, width: int
) -> pa.Table:
    subrange_ids = np.searchsorted(
        np.sort(_build_sort_keys(splitters, width)),
        _build_sort_keys(rows, width),
        "right",
    )
    bucket_ids = pa.array(rows["bucket"].to_numpy() * parts + subrange_ids, pa.int32())
    return rows.set_column(rows.schema.get_field_index("bucket"), "bucket", bucket_ids)


def _build_sort_keys(rows: pa.Table, width: int) -> np.ndarray:
    """Build fixed-width byte keys that sort by the padded suffix, then by the tie-breaker."""
    keys = np.empty(len(rows), [("suffix", f"S{width}"), ("tie", ">i8")])
    keys["suffix"] = rows["suffix"].to_pylist()
    keys["tie"] = rows["tie"].to_numpy() ^ np.iinfo(np.int64).min
    return keys.view(f"S{keys.itemsize}")
