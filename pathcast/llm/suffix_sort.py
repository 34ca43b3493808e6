"""Sort one bucket of suffixes and find repeated windows by comparing adjacent entries."""

from typing import NamedTuple

import numpy as np

TOKEN_BYTES = 8


class RepeatExtents(NamedTuple):
    """Number of bytes that each suffix's repeated windows extend before and after its start.

    ``after`` is 0 if no window is repeated. ``at_edge`` flags suffixes that have the same head as
    the bucket's first or last suffix and may therefore have matches in another bucket. Among exact
    duplicates, only those representing the lowest and highest owner IDs are flagged.
    """

    before: np.ndarray
    after: np.ndarray
    at_edge: np.ndarray


def find_repeats(
    suffixes: list[bytes],
    leads: list[bytes],
    owner_ids: np.ndarray,
    window: int,
    head: int,
) -> RepeatExtents:
    """Find repeats by comparing ``window``-byte substrings of ``lead + suffix`` at equal offsets.

    Every window contains the first ``head`` bytes of its suffix. Two windows that start ``offset``
    bytes before their suffixes are equal if the suffixes match on their first ``window - offset``
    bytes and the leads match on their last ``offset`` bytes. Each condition defines a contiguous
    range in a sort order. A window is repeated if it occurs with at least two distinct ``owner_ids``.
    """
    min_offsets = window - np.array([len(suffix) for suffix in suffixes])
    max_offsets = np.array([len(lead) for lead in leads])
    suffix_tokens = _to_token_matrix(suffixes)
    reversed_lead_tokens = _to_token_matrix([lead[::-1] for lead in leads])
    rows = np.column_stack(
        [
            suffix_tokens,
            (min_offsets * window + max_offsets).astype(np.uint64),
            reversed_lead_tokens,
        ]
    )
    order = multikey_quicksort(rows)
    is_group_start = compute_lcp_array(rows, order) < rows.shape[1] * TOKEN_BYTES
    distinct = order[is_group_start]
    group_ids = np.cumsum(is_group_start) - 1
    min_offsets = min_offsets[distinct]
    max_offsets = max_offsets[distinct]
    reversed_lead_tokens = reversed_lead_tokens[distinct]

    suffix_lcp = compute_lcp_array(suffix_tokens, distinct)
    lead_order = multikey_quicksort(reversed_lead_tokens)
    lead_lcp = compute_lcp_array(reversed_lead_tokens, lead_order)
    lead_rank = np.argsort(lead_order)
    owner_order = order[np.lexsort((owner_ids[order], group_ids))]
    min_max_owner_rows = (
        owner_order[is_group_start],
        owner_order[np.append(is_group_start[1:], True)],
    )
    min_owner = owner_ids[min_max_owner_rows[0]]
    has_multiple_owners = min_owner != owner_ids[min_max_owner_rows[1]]
    before = np.where(has_multiple_owners, max_offsets, 0)
    after = np.where(has_multiple_owners, window - min_offsets, 0)
    for offset in range(min_offsets.min(), max_offsets.max() + 1):
        active = np.flatnonzero((min_offsets <= offset) & (offset <= max_offsets))
        suffix_groups = np.cumsum(suffix_lcp < window - offset)[active]
        lead_groups = np.cumsum(lead_lcp < offset)[lead_rank[active]]
        _, first_indices, window_ids = np.unique(
            suffix_groups << 32 | lead_groups, True, True
        )
        has_other_owner = has_multiple_owners[active] | (
            min_owner[active] != min_owner[active[first_indices]][window_ids]
        )
        repeated = active[np.bincount(window_ids, has_other_owner)[window_ids] > 0]
        before[repeated] = np.maximum(before[repeated], offset)
        after[repeated] = np.maximum(after[repeated], window - offset)

    head_groups = np.cumsum(suffix_lcp < head)
    at_edge = np.zeros(len(order), bool)
    at_edge[np.stack(min_max_owner_rows)] = (head_groups == head_groups[0]) | (
        head_groups == head_groups[-1]
    )
    row_to_group = group_ids[np.argsort(order)]
    return RepeatExtents(before[row_to_group], after[row_to_group], at_edge)


def multikey_quicksort(rows: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``rows`` lexicographically (Bentley and Sedgewick, 1997).

    Each pass applies a three-way partition to every unsorted segment, using one token of a random
    pivot row. Rows equal to the pivot advance to their next token.
    """
    rng = np.random.default_rng(0)
    order = np.arange(len(rows))
    unsorted_indices = np.arange(len(rows))
    sizes = np.array([len(rows)])
    depths = np.array([0])
    while unsorted_indices.size:
        segment_ids = np.repeat(np.arange(len(sizes)), sizes)
        tokens = rows[order[unsorted_indices], depths[segment_ids]]
        pivots = tokens[np.cumsum(sizes) - 1 - rng.integers(sizes)][segment_ids]
        partition_ids = 3 * segment_ids + (tokens >= pivots) + (tokens > pivots)
        order[unsorted_indices] = order[
            unsorted_indices[np.argsort(partition_ids, kind="stable")]
        ]
        sizes = np.bincount(partition_ids, minlength=3 * len(sizes))
        depths = (depths[:, None] + [0, 1, 0]).ravel()
        is_unsorted = (sizes > 1) & (depths < rows.shape[1])
        unsorted_indices = unsorted_indices[np.repeat(is_unsorted, sizes)]
        sizes = sizes[is_unsorted]
        depths = depths[is_unsorted]
    return order


def compute_lcp_array(rows: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix, in bytes, of each row in ``order`` and its predecessor."""
    lcp = np.zeros(len(order), np.int64)
    active = np.arange(1, len(order))
    byte_limits = np.uint64(256) ** np.arange(TOKEN_BYTES, dtype=np.uint64)
    for tokens in rows.T:
        diff_bits = tokens[order[active]] ^ tokens[order[active - 1]]
        lcp[active] += TOKEN_BYTES - np.searchsorted(byte_limits, diff_bits, "right")
        active = active[diff_bits == 0]
    return lcp


def _to_token_matrix(strings: list[bytes]) -> np.ndarray:
    """Zero-pad the strings and pack them into integer rows that preserve their sort order."""
    width = max(map(len, strings)) // TOKEN_BYTES + 1
    padded = np.array(strings, f"S{width * TOKEN_BYTES}")
    return padded.view(">u8").reshape(-1, width).astype(np.uint64)
