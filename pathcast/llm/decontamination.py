"""Benchmark contamination detection using suffix arrays over the training documents.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for the benchmark's suffixes. A suffix is skipped if the hash of its first window
is absent from the shard, since it cannot match there. As a result, the cost per shard is nearly
independent of the benchmark size.

A benchmark of up to ``BLOCK_BYTES`` is indexed once and broadcast, with no shuffle or
materialization. A larger one requires a pass over the corpus for each additional block. Each pass
materializes only its hits and releases its broadcast before the next one starts.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import math
import string
from collections.abc import Callable, Collection, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pathcast.llm.frames import document_key, join_document_results
from pathcast.llm.suffix_search import SEPARATOR, SuffixArray
from pathcast.llm.texts import (
    extend_hashes,
    concat_ranges,
    split_into_shards,
    encode_utf8,
)
from pathcast.session import materialize_parquet

SHARD_BYTES = 2 << 20
BLOCK_BYTES = 48 << 20
HIT_COLUMNS = ("hit_words", "item_ids")
ASCII_WORD_BYTES = (string.ascii_letters + string.digits).encode()
# Translation table that lowercases word bytes and maps all other bytes to 0.
WORD_BYTE_TABLE = bytes(
    byte * (byte > 127 or byte in ASCII_WORD_BYTES) for byte in range(256)
).lower()


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (sorted word positions) and the matching ``item_ids``.

    ``benchmark`` must have ``item_id`` and ``text``. A word is a hit if it is part of a match of
    ``window`` consecutive words of an item, or of an entire item shorter than that. About
    ``block_bytes`` of the benchmark are loaded at a time, using three times that memory per task.

    Null and empty texts in either table have no words, so an empty benchmark produces no hits. An
    id shared by several items is listed once; an item with a null id produces hits but is not
    listed. Duplicate documents get identical results. Each text needs about twenty times its size
    in memory.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    result_type = f"n_words long, hit_words array<long>, item_ids array<{id_type}>"

    def search_block(block: Broadcast) -> Column:
        return F.arrow_udf(_make_hit_finder(block), result_type)(encode_utf8())

    def find_block_hits(block: Broadcast) -> DataFrame:
        results = docs.select(
            document_key().alias("doc"), search_block(block).alias("found")
        )
        return results.filter("size(found.hit_words) > 0")

    blocks = _broadcast_benchmark_blocks(benchmark, window, block_bytes)
    first_result = search_block(next(blocks))
    sorted_hits = {name: F.sort_array(first_result[name]) for name in HIT_COLUMNS}
    marked = docs.withColumns({"n_words": first_result["n_words"], **sorted_hits})
    remaining_hits = list(_search_blocks_sequentially(blocks, find_block_hits))
    if not remaining_hits:
        return marked

    def merge_hits(hits: Column) -> dict[str, Column]:
        unions = {
            name: F.array_union(name, F.flatten(hits[name])) for name in HIT_COLUMNS
        }
        return {
            name: F.coalesce(F.sort_array(union), name)
            for name, union in unions.items()
        }

    hits_by_doc = (
        reduce(DataFrame.union, remaining_hits)
        .groupBy("doc")
        .agg(F.collect_set("found"))
    )
    return join_document_results(
        marked, materialize_parquet(hits_by_doc.toDF("doc", "hits")), merge_hits
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, for which ``mark_contamination`` finds no hits."""
    packed = docs.select(F.struct("*").alias("row"), "doc_id", "text")
    marked = mark_contamination(packed, benchmark, window, block_bytes)
    return marked.filter("size(hit_words) = 0").select("row.*")


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest verbatim match for each item that shares a word with the corpus.

    The columns are ``item_id``, ``n_words`` (match length), ``item_word`` (start in the item),
    ``doc_id`` and ``doc_word`` (start in the document). Ties are broken by the last three columns,
    in ascending order.
    """
    item_id_type = benchmark.schema["item_id"].dataType.simpleString()
    doc_id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"item_id {item_id_type}, n_words long, item_word long, doc_id {doc_id_type}, doc_word long"
    texts = docs.select("doc_id", encode_utf8().alias("data"))
    best_match = F.expr(
        "min(struct(-n_words, item_word, doc_id, doc_word, n_words)) AS best"
    )

    def find_best_matches(block: Broadcast) -> DataFrame:
        return (
            texts.mapInArrow(partial(_find_longest_in_block, block), schema)
            .groupBy("item_id")
            .agg(best_match)
        )

    block_matches = _search_blocks_sequentially(
        _broadcast_benchmark_blocks(benchmark, 1, block_bytes), find_best_matches
    )
    matches = (
        reduce(DataFrame.union, block_matches)
        .groupBy("item_id")
        .agg(F.min("best").alias("m"))
    )
    return matches.select(
        "item_id", "m.n_words", "m.item_word", "m.doc_id", "m.doc_word"
    )


class TokenizedTexts:
    """Texts encoded as one ``tokens`` array of one-based word ids, with a separator after each text.

    ``starts`` holds the start offset of each text, followed by the total token count. Word ids come
    from ``vocabulary``, which is built from the texts if not provided.
    """

    def __init__(
        self, data: np.ndarray, offsets: np.ndarray, vocabulary: pa.Array | None = None
    ):
        delimited = np.insert(data, offsets, 0).tobytes().translate(WORD_BYTE_TABLE)
        is_word_byte = np.frombuffer(delimited, np.uint8) != 0
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
        word_offsets = np.append(0, np.cumsum(boundaries[1::2] - boundaries[::2]))
        buffers = [
            None,
            pa.py_buffer(word_offsets),
            pa.py_buffer(delimited.translate(None, b"\0")),
        ]
        words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
        self.vocabulary = words.unique() if vocabulary is None else vocabulary
        token_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        words_before = np.searchsorted(
            boundaries[::2], offsets + np.arange(len(offsets))
        )
        self.tokens = np.insert(token_ids, words_before[1:], SEPARATOR)
        self.starts = words_before + np.arange(len(offsets))
        self.lengths = np.diff(words_before)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each token position."""
        return np.searchsorted(self.starts, positions, "right") - 1


class Items(TokenizedTexts):
    """A tokenized benchmark block. ``windows`` maps each width to sorted hashes and their starts."""

    def __init__(self, block: pa.Table, window: int):
        texts = block["data"].to_pylist()
        offsets = np.cumsum([0, *map(len, texts)])
        super().__init__(np.frombuffer(b"".join(texts), np.uint8), offsets)
        self.ids = block["item_id"].combine_chunks()
        self.windows: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        widths = np.minimum(self.lengths, window)
        for width, hashes in _iter_window_hashes(self.tokens, set(widths.tolist())):
            item_indices = np.flatnonzero(widths == width)
            starts = concat_ranges(
                self.starts[item_indices], self.lengths[item_indices] - width + 1
            ).astype(np.int32)
            starts = starts[np.argsort(hashes[starts])]
            self.windows[width] = hashes[starts], starts

    @classmethod
    def of(cls, block: Broadcast) -> "Items":
        """Rebuild an instance from its broadcast attributes, since tasks cannot unpickle the class."""
        items = cls.__new__(cls)
        vars(items).update(block.value)
        return items

    def possible_in(self, shard: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and width of each candidate window, whose hash also occurs in ``shard``."""
        starts = [np.empty(0, np.int64)]
        widths = [np.empty(0, np.int64)]
        for width, shard_hashes in _iter_window_hashes(
            shard.tokens, self.windows.keys()
        ):
            item_hashes, window_starts = self.windows[width]
            shard_hashes = np.sort(shard_hashes)
            left = np.searchsorted(item_hashes, shard_hashes)
            left = np.unique(left[item_hashes.take(left, mode="clip") == shard_hashes])
            right = np.searchsorted(item_hashes, item_hashes[left], "right")
            starts.append(window_starts[concat_ranges(left, right - left)])
            widths.append(np.full(len(starts[-1]), width))
        return np.concatenate(starts), np.concatenate(widths)

    def suffixes_at(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the item index and suffix length for each position in ``start``."""
        item_indices = self.text_at(start)
        return item_indices, self.starts[item_indices + 1] - 1 - start


def _iter_window_hashes(
    tokens: np.ndarray, widths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each of ``widths`` with the hashes of all sliding token windows of that width."""
    hashes = token_ids = tokens.astype(np.uint64)
    for width in range(1, max(widths, default=0) + 1):
        if width in widths:
            yield width, hashes
        hashes = extend_hashes(hashes[:-1], token_ids[width:])


def _broadcast_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[Broadcast]:
    """Hash-partition the distinct items into blocks of about ``block_bytes`` and broadcast each."""
    items = benchmark.select("item_id", encode_utf8().alias("data"))
    total_bytes = items.selectExpr("sum(length(data) + 16)").first()[0] or 1
    n_blocks = math.ceil(total_bytes / block_bytes)
    for block_index in range(n_blocks):
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "data"), F.lit(n_blocks)) == block_index
        )
        indexed_block = Items(block.distinct().toArrow(), window)
        yield benchmark.sparkSession.sparkContext.broadcast(vars(indexed_block))


def _search_blocks_sequentially(
    blocks: Iterator[Broadcast], search_fn: Callable[[Broadcast], DataFrame]
) -> Iterator[DataFrame]:
    """Yield each block's materialized search results, destroying its broadcast once searched."""
    for block in blocks:
        results = materialize_parquet(search_fn(block))
        block.destroy()
        yield results


def _make_hit_finder(block: Broadcast):
    def find_hits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items = Items.of(block)
        for texts in batches:
            shards = (
                TokenizedTexts(*shard, items.vocabulary)
                for shard in split_into_shards(texts, SHARD_BYTES)
            )
            yield pa.concat_arrays([find_shard_hits(shard, items) for shard in shards])

    return find_hits


def find_shard_hits(shard: TokenizedTexts, items: Items) -> pa.StructArray:
    """Return ``n_words``, ``hit_words`` and ``item_ids`` for each text in a shard."""
    suffix_array = SuffixArray(shard.tokens)
    starts, widths = items.possible_in(shard)
    item_indices, suffix_lengths = items.suffixes_at(starts)
    # Identical windows are adjacent, so deduplicate them and search once for all items sharing one.
    offsets = np.arange(widths.max(initial=1))
    window_tokens = items.tokens.take(starts[:, None] + offsets, mode="clip") * (
        offsets < widths[:, None]
    )
    bounds = np.append(
        np.flatnonzero(np.diff(window_tokens, axis=0, prepend=0).any(axis=1)),
        len(window_tokens),
    )
    starts, widths, suffix_lengths = (
        values[bounds[:-1]] for values in (starts, widths, suffix_lengths)
    )
    matched = np.flatnonzero(
        suffix_array.longest_match(items.tokens, starts, suffix_lengths) >= widths
    )
    first_ranks, counts = suffix_array.occurrences(
        items.tokens, starts[matched], widths[matched]
    )

    coverage_delta = np.zeros(len(shard.tokens), np.int32)
    item_ids = [set() for _ in shard.lengths]
    for window, first_rank, count in zip(matched, first_ranks, counts):
        ids = set(
            items.ids.take(item_indices[bounds[window] : bounds[window + 1]])
            .unique()
            .to_pylist()
        )
        match_starts = suffix_array.order[first_rank : first_rank + count]
        coverage_delta[match_starts] += 1
        coverage_delta[match_starts + widths[window]] -= 1
        for text_index in set(shard.text_at(match_starts).tolist()):
            item_ids[text_index] |= ids

    hit_positions = np.flatnonzero(np.cumsum(coverage_delta))
    hit_words = pa.ListArray.from_arrays(
        np.searchsorted(hit_positions, shard.starts),
        hit_positions - shard.starts[shard.text_at(hit_positions)],
    )
    non_null_ids = pa.array(
        [list(ids - {None}) for ids in item_ids], pa.list_(items.ids.type)
    )
    columns = {
        "n_words": shard.lengths,
        "hit_words": hit_words,
        "item_ids": non_null_ids,
    }
    return pa.record_batch(columns).to_struct_array()


def _find_longest_in_block(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each item's longest match in each shard."""
    items = Items.of(block)
    for batch in batches:
        id_ranks = pc.rank(
            batch["doc_id"], null_placement="at_start", tiebreaker="dense"
        )
        id_ranks = id_ranks.to_numpy().astype(np.int64)
        doc_offset = 0
        for data, offsets in split_into_shards(batch["data"], SHARD_BYTES):
            shard = TokenizedTexts(data, offsets, items.vocabulary)
            suffix_array = SuffixArray(shard.tokens)
            starts = np.sort(items.possible_in(shard)[0])
            item_indices, suffix_lengths = items.suffixes_at(starts)
            match_lengths = suffix_array.longest_match(
                items.tokens, starts, suffix_lengths
            )
            by_length = np.argsort(-match_lengths, kind="stable")[
                : np.count_nonzero(match_lengths)
            ]
            item_indices, first_indices = np.unique(
                item_indices[by_length], return_index=True
            )
            starts = starts[by_length[first_indices]]
            n_words = match_lengths[by_length[first_indices]]

            doc_indices = doc_offset + shard.text_at(suffix_array.order)
            word_positions = concat_ranges(
                np.zeros_like(shard.lengths), shard.lengths + 1
            )[suffix_array.order]
            tiebreak_keys = id_ranks[doc_indices] << 32 | word_positions
            match_ranges = zip(*suffix_array.occurrences(items.tokens, starts, n_words))
            best_ranks = [
                rank + tiebreak_keys[rank : rank + count].argmin()
                for rank, count in match_ranges
            ]
            yield pa.record_batch(
                {
                    "item_id": items.ids.take(item_indices),
                    "n_words": n_words,
                    "item_word": starts - items.starts[item_indices],
                    "doc_id": batch["doc_id"].take(doc_indices[best_ranks]),
                    "doc_word": word_positions[best_ranks],
                }
            )
            doc_offset += len(shard.lengths)
