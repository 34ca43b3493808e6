"""Word-level suffix array for one shard, with vectorized search for test set suffixes."""

import numpy as np

# Terminates each text and replaces words missing from the test set. Never matches a query token.
SEPARATOR = 0
TOKEN_BATCH_SIZE = 1 << 20


class SuffixArray:
    """Suffix array over ``tokens``, which must end with a separator.

    ``order`` holds the suffix start positions in sorted order. Search methods take the test set's
    tokens plus arrays of query start offsets and lengths. Queries must not contain a separator.
    """

    def __init__(self, tokens: np.ndarray):
        self.tokens = tokens
        self.order = _sort_by_prefix_doubling(tokens)

    def longest_match(
        self, test_tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the length of each query's longest prefix that occurs in the shard."""
        insertion_points = self._bisect(test_tokens, starts, lengths, past_equal=False)
        neighbours = (
            self.order.take(insertion_points + offset, mode="clip")
            for offset in (-1, 0)
        )
        return np.maximum(
            *(
                self._shared(positions, test_tokens, starts, lengths)
                for positions in neighbours
            )
        )

    def occurrences(
        self, test_tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index in ``order`` of each query's first match, and its match count."""
        lower_bounds = self._bisect(test_tokens, starts, lengths, past_equal=False)
        return (
            lower_bounds,
            self._bisect(test_tokens, starts, lengths, past_equal=True) - lower_bounds,
        )

    def _bisect(
        self,
        test_tokens: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        past_equal: bool,
    ) -> np.ndarray:
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        while (active := np.flatnonzero(low < high)).size:
            middle = (low[active] + high[active]) // 2
            positions = self.order[middle]
            lcp = self._shared(positions, test_tokens, starts[active], lengths[active])
            is_lower = self.tokens[positions + lcp] < test_tokens[starts[active] + lcp]
            is_lower[lcp == lengths[active]] = past_equal
            low[active[is_lower]] = middle[is_lower] + 1
            high[active[~is_lower]] = middle[~is_lower]
        return low

    def _shared(
        self,
        positions: np.ndarray,
        test_tokens: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each query and its paired suffix.

        The suffixes start at ``positions``. Tokens are compared in blocks of increasing size.
        """
        lcp = np.zeros_like(positions)
        active = np.arange(len(positions))
        block_size = 1
        while active.size:
            block_size = max(min(2 * block_size, TOKEN_BATCH_SIZE // active.size), 1)
            offsets = lcp[active, None] + np.arange(block_size)
            suffix_block = self.tokens.take(
                positions[active, None] + offsets, mode="clip"
            )
            query_block = test_tokens.take(starts[active, None] + offsets, mode="clip")
            is_equal = (suffix_block == query_block) & (offsets < lengths[active, None])
            all_equal = is_equal.all(axis=1)
            lcp[active] += np.where(all_equal, block_size, is_equal.argmin(axis=1))
            active = active[all_equal]
        return lcp


def _sort_by_prefix_doubling(tokens: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes in each pass."""
    unsorted_indices = np.arange(len(tokens))
    packed = np.sort(tokens.astype(np.int64) << 32 | unsorted_indices)
    order, keys = packed & 0xFFFFFFFF, packed >> 32
    is_group_start = (np.diff(keys, prepend=-1) != 0) | (keys == SEPARATOR)
    rank, prefix_length = np.empty_like(order), 1
    while unsorted_indices.size:
        rank[order[unsorted_indices]] = np.maximum.accumulate(
            unsorted_indices * is_group_start
        )
        unsorted_indices = unsorted_indices[
            ~(is_group_start & np.append(is_group_start[1:], True))
        ]
        tied_suffixes = order[unsorted_indices]
        keys = rank[tied_suffixes] << 32 | rank[tied_suffixes + prefix_length]
        key_order = np.argsort(keys)
        order[unsorted_indices] = tied_suffixes[key_order]
        is_group_start = np.diff(keys[key_order], prepend=-1) != 0
        prefix_length *= 2
    return order
