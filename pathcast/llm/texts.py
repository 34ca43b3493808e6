"""Utilities for passing whole texts to Python tasks as UTF-8 bytes in bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

ROW_CONVERSION_BATCH_SIZE = 256
# Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace, returning 0 for null."""
    num_words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(num_words, F.lit(0)).cast("long")


def make_row_udf(func: Callable, result_type: str) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` with each row's values."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], arrow_type)]
        for batch_start in range(0, len(columns[0]), ROW_CONVERSION_BATCH_SIZE):
            values = (
                column.slice(batch_start, ROW_CONVERSION_BATCH_SIZE).to_pylist()
                for column in columns
            )
            chunks.append(pa.array(list(map(func, *values)), arrow_type))
        return pa.concat_arrays(chunks)

    return F.arrow_udf(apply, spark_type)


def split_into_shards(
    texts: pa.Array, shard_bytes: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Split a null-free array at text boundaries into shards of about ``shard_bytes`` bytes.

    Yields ``(data, offsets)`` per shard, where ``offsets`` holds the start of each text followed by
    the shard's total length.
    """
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = np.frombuffer(data, np.uint8)
    start = 0
    while start < len(texts):
        end = max(
            np.searchsorted(offsets, offsets[start] + shard_bytes, "right") - 1,
            start + 1,
        )
        yield data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[
            start
        ]
        start = end


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return an unsigned 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def extend_hashes(hashes: np.ndarray, next_word_hashes: np.ndarray) -> np.ndarray:
    """Combine each word sequence's hash with the hash of its next word."""
    return (hashes ^ hashes >> 29) * HASH_MULTIPLIER + next_word_hashes


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open ``spans`` and return them in sorted order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], end)
        else:
            merged.append((start, end))
    return merged


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
