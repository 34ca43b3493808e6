"""Exact substring deduplication using a distributed sparse suffix array.

Shuffling every suffix would move hundreds of times the corpus size. Instead, each window of
``min_bytes`` selects one content-defined anchor (a minimizer). Only suffixes that start at anchors
are sorted, each with its preceding bytes (the lead). Identical windows select the same anchor, so
no duplicates are missed.

1. Filter out suffixes whose head (leading bytes) has a unique hash. A hash collision only retains
   an unnecessary candidate; all matches are verified on the actual bytes.
2. Range-partition the rest into buckets using sampled splitters. Duplicates may span buckets.
3. Sort each bucket with multikey quicksort and compare adjacent suffixes.
4. Repeat the comparison for suffixes on both sides of each bucket boundary. If a frequent passage
   leaves too many for one bucket, replace them with denser suffixes that have longer heads.

The same algorithm finds shared word sequences by first encoding each word as a fixed-width code.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pathcast.llm.frames import document_key, skew_join, join_document_results
from pathcast.llm.splitters import range_partition_suffixes
from pathcast.llm.suffix_sort import find_repeats
from pathcast.llm.texts import (
    HASH_MULTIPLIER,
    merge_spans,
    make_row_udf,
    encode_utf8,
    hash_words,
)
from pathcast.session import (
    parallelism,
    materialize_parquet,
    stored_with,
    stores_result,
)

SPANS_TYPE = "array<struct<start: int, end: int>>"
WINDOW_BATCH_SIZE = 1 << 18
WORD_CODE_DTYPE = np.dtype("<u4")
LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)

# Encodes UTF-8 text as the byte sequence to search for repeats.
TextEncoder = Callable[[bytes], bytes]


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 400, bucket_size: int = 25_000
) -> DataFrame:
    """Add ``removed_spans`` (maximal repeated byte ranges) and ``kept_bytes`` (the remainder).

    A byte of UTF-8 text is removed if it belongs to a substring of length ``min_bytes`` that also
    occurs elsewhere in the input, including overlapping occurrences and those in the same text. All
    occurrences are removed, and a span boundary may split a multibyte character. Each task sorts
    about ``bucket_size`` suffixes, regardless of the corpus content.

    Nothing is removed from null or short texts, and null yields empty ``kept_bytes``. Duplicate
    rows count as repeats of each other. Null or duplicate ``doc_id`` values do not affect the
    result. A text can be up to 2 GB and requires about ten times its size in memory.
    """
    remove_spans_udf = make_row_udf(
        _remove_spans, f"removed_spans {SPANS_TYPE}, kept_bytes binary"
    )

    def build_output_columns(doc_spans: Column) -> dict[str, Column]:
        result = remove_spans_udf(encode_utf8(), doc_spans["start"], doc_spans["end"])
        return {name: result[name] for name in ("removed_spans", "kept_bytes")}

    spans = _find_repeated_substrings(
        docs, bytes, min_bytes, bucket_size, within_texts=True
    )
    spans_by_doc = spans.groupBy("doc").agg(F.collect_set(F.struct("start", "end")))
    return join_document_results(docs, spans_by_doc, build_output_columns)


def find_docs_with_shared_passages(
    docs: DataFrame, min_words: int = 51, bucket_size: int = 25_000
) -> DataFrame:
    """Return each distinct ``doc_id`` that shares ``min_words`` consecutive words with another text.

    This also finds passages of short words that fall below the byte threshold of
    ``remove_repeated_substrings``. Words are split on ASCII whitespace and compared by 32-bit hash.
    Repeats within a single text are ignored, and rows with the same ID and text count as one
    document. Null text is treated as empty.
    """
    window = min_words * WORD_CODE_DTYPE.itemsize
    spans = _find_repeated_substrings(
        docs, _encode_words, window, bucket_size, within_texts=False
    )
    return spans.select("doc.doc_id").distinct()


@stores_result
def _find_repeated_substrings(
    docs: DataFrame,
    coded: TextEncoder,
    window: int,
    bucket_size: int,
    within_texts: bool,
) -> DataFrame:
    """Return ``doc, start, end`` for repeats of ``window`` bytes in texts encoded by ``coded``."""
    if window < 1 or bucket_size < 16:
        raise ValueError(
            "a repeat's length must be at least 1 and bucket_size at least 16"
        )
    head = math.ceil(window / 3)
    texts = docs.select(document_key().alias("doc"), encode_utf8().alias("data"))
    select_anchors_udf = make_row_udf(
        lambda data: _select_anchors(window, head, coded(data)),
        f"anchors array<struct<start: int, anchor: int, end: int, head: long>>, spans {SPANS_TYPE}",
    )
    doc_anchors = materialize_parquet(
        texts.select("doc", select_anchors_udf("data").alias("own")).select(
            "doc", "own.*"
        )
    )
    suffixes, num_suffixes = _find_candidate_suffixes(texts, doc_anchors, coded)
    return reduce(
        DataFrame.union,
        _iter_repeated_spans(
            suffixes, num_suffixes, window, head, bucket_size, within_texts
        ),
        doc_anchors.select("doc", F.inline("spans")).filter(F.lit(within_texts)),
    )


def _find_candidate_suffixes(
    texts: DataFrame, doc_anchors: DataFrame, coded: TextEncoder
) -> tuple[DataFrame, int]:
    """Return ``doc, anchor, lead, suffix`` rows with a duplicate head hash, and the row count."""
    anchors = doc_anchors.select("doc", F.inline("anchors"))
    duplicate_heads = materialize_parquet(
        anchors.groupBy("head").count().filter("count > 1")
    )
    candidate_anchors = (
        skew_join(
            anchors, duplicate_heads, ["head"], weight="count", spread=["doc", "anchor"]
        )
        .filter("nvl(count, 0) > 1")
        .groupBy("doc")
        .agg(
            F.sort_array(F.collect_set(F.struct("start", "anchor", "end"))).alias("at")
        )
    )
    slice_suffixes_udf = make_row_udf(
        lambda data, *offsets: _slice_suffixes(coded(data), *offsets),
        "array<struct<anchor: int, lead: binary, suffix: binary>>",
    )
    suffix_slices = slice_suffixes_udf("data", "at.start", "at.anchor", "at.end")
    suffixes = texts.join(candidate_anchors, "doc").select(
        "doc", suffix_slices.alias("pieces")
    )
    suffixes, metrics = stored_with(
        suffixes.select("doc", F.inline_outer("pieces")), n="count(*)"
    )
    return suffixes, metrics["n"]


def _iter_repeated_spans(
    suffixes: DataFrame,
    num_suffixes: int,
    window: int,
    head: int,
    bucket_size: int,
    within_texts: bool,
) -> Iterator[DataFrame]:
    """Yield ``doc, start, end`` for repeats within buckets, then across bucket boundaries."""
    columns = suffixes.columns
    extents_schema = StructType.fromDDL("before long, after long, at_edge boolean")
    schema = StructType([*suffixes.schema, *extents_schema])
    owner_id = F.monotonically_increasing_id() if within_texts else F.xxhash64("doc")
    num_buckets = max(
        math.ceil(num_suffixes / bucket_size), parallelism(suffixes.sparkSession)
    )
    while num_suffixes:
        partitioned = range_partition_suffixes(
            suffixes, num_suffixes, num_buckets, window
        ).withColumn("owner", owner_id)
        compared = partitioned.mapInArrow(
            partial(_find_bucket_repeats, window, head), schema
        )
        compared, metrics = stored_with(compared, n_at_edges="count_if(at_edge)")
        yield compared.filter("after > 0").selectExpr(
            "doc", "int(anchor - before) AS start", "int(anchor + after) AS end"
        )
        if num_buckets == 1:
            return
        suffixes = compared.filter("at_edge").select(columns)
        num_suffixes = metrics["n_at_edges"]
        if num_suffixes > bucket_size and head < window:
            stride = math.ceil((window - head + 1) / 4)
            suffixes = _densify_suffixes(suffixes, window, stride)
            head = window - stride + 1
            num_suffixes = suffixes.count()
        num_buckets = math.ceil(num_suffixes / bucket_size)


def _densify_suffixes(suffixes: DataFrame, window: int, stride: int) -> DataFrame:
    """Redistribute each suffix's windows over new anchors at ``stride``-byte steps back from it."""
    steps_expr = (
        f"sequence(({window} - length(suffix)) DIV {stride}, length(lead) DIV {stride})"
    )
    return (
        suffixes.selectExpr("*", f"explode({steps_expr}) AS step")
        .selectExpr(
            "*", f"int(step * {stride}) AS shift", "concat(lead, suffix) AS bytes"
        )
        .selectExpr("*", "length(lead) - shift AS cut")
        .selectExpr(
            "doc",
            "anchor - shift AS anchor",
            f"substr(bytes, greatest(cut - {stride - 1}, 0) + 1, least(cut, {stride - 1})) AS lead",
            f"substr(bytes, cut + 1, {window}) AS suffix",
        )
    )


def _find_bucket_repeats(
    window: int, head: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the suffixes that are repeated or lie on a bucket boundary.

    Only boundary suffixes are compared again, so ``lead`` and ``suffix`` are null for the rest.
    """
    if not (batches := list(batches)):
        return
    bucket = pa.Table.from_batches(batches)
    suffixes_and_leads = bucket["suffix"].to_pylist(), bucket["lead"].to_pylist()
    repeats = find_repeats(
        *suffixes_and_leads, bucket["owner"].to_numpy(), window, head
    )
    boundary_indices = pa.array(np.arange(len(bucket)), mask=~repeats.at_edge)
    columns = {name: bucket[name] for name in ("doc", "anchor")}
    columns |= {
        name: bucket[name].take(boundary_indices) for name in ("lead", "suffix")
    }
    result = pa.table(columns | repeats._asdict())
    yield from result.filter(repeats.at_edge | (repeats.after > 0)).to_batches()


def _encode_words(data: bytes) -> bytes:
    return hash_words(data.split()).astype(WORD_CODE_DTYPE).tobytes()


def _select_anchors(window: int, head: int, data: bytes) -> tuple[list, list]:
    """Return ``(start, anchor, end, head_hash)`` tuples and repeated spans found within the text.

    ``start`` and ``end`` span the windows that select the anchor. If an identical span was seen
    earlier, the anchor is skipped and both spans are reported as repeated. This keeps the output
    small for periodic text, where every position is an anchor.
    """
    anchors, spans = [], []
    for batch_start in range(0, len(data) - window + 1, WINDOW_BATCH_SIZE):
        batch = data[batch_start : batch_start + WINDOW_BATCH_SIZE + window - 1]
        minimizers = batch_start + _compute_minimizers(batch, window, head)
        change_points = (np.flatnonzero(minimizers[1:] != minimizers[:-1]) + 1).tolist()
        run_starts = [0, *change_points]
        run_ends = [*change_points, len(minimizers)]
        seen: dict[tuple[int, bytes], int] = {}
        for run_start, run_end, anchor in zip(
            run_starts, run_ends, minimizers[run_starts].tolist()
        ):
            start = batch_start + run_start
            end = batch_start + run_end - 1 + window
            first_start = seen.setdefault((anchor - start, data[start:end]), start)
            if first_start == start:
                head_hash = xxhash.xxh3_64_intdigest(data[anchor : anchor + head]) >> 1
                anchors.append((start, anchor, end, head_hash))
            else:
                spans += (first_start, first_start + end - start), (start, end)
        spans = merge_spans(spans)
    return anchors, spans


def _compute_minimizers(data: bytes, window: int, head: int) -> np.ndarray:
    """Return each window's leftmost minimum-hash position among those with room for a full head."""
    num_positions = len(data) - head + 1
    ngrams = np.ndarray(num_positions, "<u8", data + bytes(8), strides=1) << 8 * max(
        8 - head, 0
    )
    min_keys = ngrams * HASH_MULTIPLIER & ~LOW_32_BITS_MASK | np.arange(
        num_positions, dtype=np.uint64
    )
    num_covered, num_candidates = 1, window - head + 1
    while num_covered < num_candidates:
        step = min(num_covered, num_candidates - num_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        num_covered += step
    return (min_keys & LOW_32_BITS_MASK).view(np.int64)


def _slice_suffixes(
    data: bytes, starts: list[int], anchors: list[int], ends: list[int]
) -> list[tuple]:
    return [
        (anchor, data[start:anchor], data[anchor:end])
        for start, anchor, end in zip(starts, anchors, ends)
    ]


def _remove_spans(
    data: bytes, starts: list[int] | None, ends: list[int] | None
) -> tuple[list, bytes]:
    merged_spans = merge_spans(zip(starts or (), ends or ()))
    boundaries = [0, *(offset for span in merged_spans for offset in span), len(data)]
    return merged_spans, b"".join(
        data[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )
