"""Task-local operations on a word suffix tree: extracting and grouping suffixes, building subtrees.

A suffix is a row of token ids, truncated at the tree depth or the end of its text segment and
padded with ``END_TOKEN``. All functions are vectorised over suffixes.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pathcast.llm.texts import extend_hashes, hash_words

END_TOKEN = 0
CODEC = "zstd"
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
WORD_ENDS = b" \t"
# Lowercases A-Z and maps segment delimiters to line feeds and word delimiters to spaces.
NORMALISATION_TABLE = bytes(
    ord("\n") if byte in PIECE_ENDS else ord(" ") if byte in WORD_ENDS else byte
    for byte in range(256)
).lower()


class SuffixRoutes(NamedTuple):
    """The ``depth`` of each suffix's subtree root, and the suffix's global ``position``.

    ``waiting`` holds the slots of prefixes that reach a level with no computed weights yet.
    """

    depth: np.ndarray
    position: np.ndarray
    waiting: np.ndarray


class PrefixPartitioning:
    """The prefixes that partition the tree into subtrees, and the packing order of the subtrees.

    A prefix of ``n`` words is hashed to a slot in row ``n - 1`` of ``weights``. Each slot counts
    the suffixes under all prefixes that hash to it, so the table size is independent of the
    vocabulary. A weight of 0 marks prefixes too rare to affect the result. Prefixes in a slot that
    exceeds ``budget`` are extended by one word. Cumulative weights give each slot a range of
    positions, and a group is a contiguous range of positions.
    """

    def __init__(self, weights: np.ndarray, budget: int, depth: int):
        self.weights = weights
        self.budget = budget
        self.depth = depth
        self._starts = np.cumsum(weights).reshape(weights.shape) - weights
        self.is_complete = len(weights) == depth or (
            len(weights) and weights[-1].max() <= budget
        )

    def suffixes(
        self, lang: str, text: bytes
    ) -> tuple[pa.Array, np.ndarray, SuffixRoutes]:
        """Return the vocabulary, suffixes (with rare tails truncated) and routes of ``text``."""
        tokens, vocabulary = tokenise(text)
        (root_hash, word_hashes), starts = _hash_vocabulary(
            lang, vocabulary
        ), np.flatnonzero(tokens)
        if len(self.weights):
            tokens *= (
                self.weights[0, self._slots(extend_hashes(root_hash, word_hashes))] > 0
            )[tokens]
        suffix_length = self.depth if self.is_complete else len(self.weights) + 1
        paths = extract_suffixes(tokens, starts, suffix_length)
        return vocabulary, paths, self._descend(root_hash, word_hashes, paths)

    def routes(
        self, lang: str, vocabulary: pa.Array, paths: np.ndarray
    ) -> SuffixRoutes:
        """Recompute the routes that ``suffixes`` originally returned for these ``paths``."""
        return self._descend(*_hash_vocabulary(lang, vocabulary), paths)

    def _descend(
        self, root_hash: np.ndarray, word_hashes: np.ndarray, paths: np.ndarray
    ) -> SuffixRoutes:
        """Route ``paths`` to their subtrees, truncating them in place at rare prefixes."""
        depth = np.ones(len(paths), np.int8)
        position = np.zeros(len(paths), np.int64)
        active_idx = np.flatnonzero(paths[:, 0])
        prefix_hashes = extend_hashes(root_hash, word_hashes[paths[active_idx, 0]])
        for level, level_weights in enumerate(self.weights):
            slot = self._slots(prefix_hashes)
            weight = level_weights[slot]
            paths[active_idx[weight == 0], level:] = END_TOKEN
            slot_offset = (
                prefix_hashes.astype(np.uint32) * 2.0**-32 * weight
            ).astype(np.int64)
            position[active_idx[weight > 0]] = (
                self._starts[level, slot] + slot_offset
            )[weight > 0]
            if level + 1 == self.depth:
                return SuffixRoutes(depth, position, slot[:0])
            depth[active_idx[weight > self.budget]] += 1
            should_extend = (weight > self.budget) & (
                paths[active_idx, level + 1] != END_TOKEN
            )
            active_idx = active_idx[should_extend]
            prefix_hashes = extend_hashes(
                prefix_hashes[should_extend], word_hashes[paths[active_idx, level + 1]]
            )
        return SuffixRoutes(depth, position, self._slots(prefix_hashes))

    def _slots(self, prefix_hashes: np.ndarray) -> np.ndarray:
        return ((prefix_hashes >> 32) * np.uint64(self.weights.shape[1]) >> 32).view(
            np.int64
        )


def tokenise(text: bytes) -> tuple[np.ndarray, pa.Array]:
    """Return 1-based token ids, with ``END_TOKEN`` at segment delimiters, and the vocabulary."""
    normalised = b" " + text.translate(NORMALISATION_TABLE) + b" "
    data = np.frombuffer(normalised, np.uint8)
    is_segment_end = data == ord("\n")
    in_word = (data != ord(" ")) & ~is_segment_end
    word_bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
    offsets = np.append(0, np.cumsum(word_bounds[1::2] - word_bounds[::2]))
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(normalised.translate(None, b" \n")),
    ]
    words = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    ).dictionary_encode()
    segment_ends = np.searchsorted(word_bounds[::2], np.flatnonzero(is_segment_end))
    return (
        np.insert(words.indices.to_numpy() + 1, segment_ends, END_TOKEN),
        words.dictionary,
    )


def extract_suffixes(tokens: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffixes of ``tokens`` that begin at ``starts``, truncated to ``depth``."""
    padded = np.pad(tokens, (0, depth))
    paths = np.empty((len(starts), depth), tokens.dtype, order="F")
    is_active = True
    for level in range(depth):
        paths[:, level] = padded[level:][starts] * is_active
        is_active = paths[:, level] != END_TOKEN
    return paths


def pack_leaves(
    vocabulary: pa.Array,
    paths: np.ndarray,
    counts: np.ndarray,
    routes: SuffixRoutes,
    group_size: int,
) -> dict[str, pa.Array]:
    """Deduplicate suffixes and pack them by ``group``, with summed ``counts`` and their ``depths``.

    Suffixes are stored one per line in a compressed ``text`` of uncompressed size ``n_bytes``.
    """
    hashes = np.zeros(len(paths), np.uint64)
    for token_ids in paths.T:
        hashes = extend_hashes(hashes, token_ids.astype(np.uint64))
    order = np.argsort(hashes)
    is_run_start = np.any(
        [np.diff(token_ids[order], prepend=-1) != 0 for token_ids in paths.T], axis=0
    )
    run_starts = np.flatnonzero(is_run_start)
    position_order = np.argsort(routes.position[order[run_starts]])
    leaf_idx = order[run_starts[position_order]]
    counts = np.add.reduceat(counts[order], run_starts)[position_order]

    lines = np.pad(paths[leaf_idx], ((0, 0), (0, 1)))
    output_mask = np.pad(
        lines[:, :-1] != END_TOKEN, ((0, 0), (1, 0)), constant_values=True
    )
    token_bytes = [b"\n", *(word + b" " for word in vocabulary.to_pylist())]
    output_words = pa.array(token_bytes, pa.large_binary()).take(lines[output_mask])
    group_ids = routes.position[leaf_idx] // group_size
    group_offsets = np.append(
        np.flatnonzero(np.diff(group_ids, prepend=-1)), len(leaf_idx)
    )
    word_offsets = np.append(0, np.cumsum(output_mask.sum(axis=1)))[group_offsets]
    texts = _join_words(word_offsets, output_words, b"").to_pylist()
    return {
        "group": pa.array(group_ids[group_offsets[:-1]], pa.int32()),
        "text": pa.array([pa.compress(text, CODEC, asbytes=True) for text in texts]),
        "n_bytes": pa.array(map(len, texts), pa.int64()),
        "counts": pa.ListArray.from_arrays(group_offsets, counts),
        "depths": pa.ListArray.from_arrays(group_offsets, routes.depth[leaf_idx]),
    }


def unpack_leaves(
    leaves: pa.Table, depth: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Decode rows produced by ``pack_leaves`` into a vocabulary, suffixes and counts."""
    payloads = zip(leaves["text"].to_pylist(), leaves["n_bytes"].to_pylist())
    tokens, vocabulary = tokenise(
        b"".join(pa.decompress(*payload, CODEC) for payload in payloads)
    )
    paths = extract_suffixes(
        tokens, np.append(0, np.flatnonzero(tokens == END_TOKEN)[:-1] + 1), depth
    )
    return vocabulary, paths, pc.list_flatten(leaves["counts"]).to_numpy()


def compute_node_totals(
    leaves: pa.Table, depth: int, min_count: int
) -> Iterator[pa.RecordBatch]:
    """Build a group's subtrees level by level, yielding each node's ``phrase`` and total count.

    Nodes below ``min_count`` are pruned along with their descendants. Ancestors of a subtree's root
    also have leaves in other groups, so their partial totals are always emitted.
    """
    vocabulary, paths, counts = unpack_leaves(leaves, depth)
    depths = pc.list_flatten(leaves["depths"]).to_numpy()
    yield pa.record_batch({"phrase": [b""], "count": [counts.sum()]})

    active_idx = np.arange(len(paths))
    parent_ids = np.zeros(len(paths), np.int64)
    for level in range(1, depth + 1):
        has_token = paths[active_idx, level - 1] != END_TOKEN
        active_idx = active_idx[has_token]
        edges, node_ids = np.unique(
            parent_ids[has_token] << 32 | paths[active_idx, level - 1], False, True
        )
        totals, representative_leaf = np.zeros((2, len(edges)), np.int64)
        np.add.at(totals, node_ids, counts[active_idx])
        representative_leaf[node_ids] = active_idx
        keep_mask = (totals >= min_count) | (depths[representative_leaf] > level)
        words = vocabulary.take(
            paths[representative_leaf[keep_mask], :level].ravel() - 1
        )
        phrases = _join_words(np.arange(0, len(words) + 1, level), words, b" ")
        yield pa.record_batch({"phrase": phrases, "count": totals[keep_mask]})
        active_idx = active_idx[keep_mask[node_ids]]
        parent_ids = node_ids[keep_mask[node_ids]]


def _hash_vocabulary(lang: str, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the language's root hash and the word hashes indexed by token id."""
    return hash_words([lang.encode()]), hash_words([b"", *vocabulary.to_pylist()])


def _join_words(offsets: np.ndarray, words: pa.Array, separator: bytes) -> pa.Array:
    word_lists = pa.LargeListArray.from_arrays(offsets, words)
    return pc.binary_join(word_lists, pa.scalar(separator, words.type)).cast(
        pa.binary()
    )
