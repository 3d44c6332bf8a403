"""NumPy suffix array construction and search for byte strings that fit in one task's memory."""

from __future__ import annotations

import numpy as np

# Kasai's algorithm is sequential, so it is vectorized over lanes of this many bytes of text.
_LANE = 16
# Lanes per batch, chosen so that a batch's text fits in the CPU cache.
_LANES_AT_ONCE = 8192


def suffix_array(text: np.ndarray, depth: int | None = None) -> np.ndarray:
    """Return suffix offsets in lexicographic order, using Larsson and Sadakane's prefix doubling.

    Suffixes with the same prefix form a group, ranked by its first slot in the array. Each pass
    sorts only the groups that still have ties, by the rank of the suffix ``prefix_len`` bytes
    ahead, which doubles ``prefix_len``. If ``depth`` is given, suffixes are only guaranteed to be
    sorted by their first ``depth`` bytes.
    """
    size = len(text)
    rank_bits = (size + 8).bit_length()
    prefix_len = initial_len = (63 - rank_bits) // 8
    # Offsets past the end rank below every suffix, so the shorter of two tied suffixes sorts first.
    rank = np.empty(size + initial_len, np.int32)
    rank[size:] = np.arange(initial_len)[::-1]
    order = np.empty(size, np.int64)

    slots = suffixes = np.arange(size)
    keys = (sliding_windows(text, ">u8") >> np.uint64(64 - 8 * initial_len)).view(
        np.int64
    )
    while len(slots):
        keys, suffixes = sort_pairs(keys, suffixes)
        order[slots] = suffixes
        is_group_start = np.ones(len(slots) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_group_start[1:-1])
        groups = np.multiply(slots, is_group_start[:-1], out=keys)
        np.maximum.accumulate(groups, out=groups)
        rank[suffixes] = np.add(groups, initial_len, dtype=np.int32)
        # The end of the text compares equal to zero bytes until a rank past the end has been read.
        if depth is not None and prefix_len >= depth + initial_len:
            break
        tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        slots = slots.take(tied)
        suffixes = suffixes.take(tied)
        keys = groups.take(tied)
        keys <<= rank_bits
        keys |= rank[prefix_len:].take(suffixes)
        prefix_len *= 2
    return order


def compute_lcp_array(text: np.ndarray, order: np.ndarray, limit: int) -> np.ndarray:
    """Return each suffix's longest common prefix (LCP) length with its predecessor in ``order``.

    Uses the algorithm of Kasai et al.: in text order, the LCP drops by at most one per suffix, so
    comparison resumes from there, eight bytes at a time. Lengths are capped at ``limit``. Suffixes
    need only be sorted by that many bytes, so comparison restarts after a match of that length.
    """
    size = len(text)
    # Aligned words are read several times faster than overlapping ones.
    words = sliding_windows(text, "<u8", extra=1).copy()

    def count_matching_bytes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        diff_bits = words.take(left) ^ words.take(right)
        return np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3

    predecessor = np.full(size, size, np.int32)
    predecessor[order[1:]] = order[:-1]
    permuted_lcp = np.empty(size, np.min_scalar_type(limit))
    for batch_start in range(0, size, _LANE * _LANES_AT_ONCE):
        end = min(batch_start + _LANE * _LANES_AT_ONCE, size)
        lcp = np.zeros(_LANES_AT_ONCE, np.int64)
        for start in range(batch_start, min(batch_start + _LANE, end)):
            current = np.arange(start, end, _LANE)
            previous = predecessor[start:end:_LANE].astype(np.int64)
            max_lcp = np.minimum(limit, size - np.maximum(current, previous))
            lcp = lcp[: len(current)]
            n_matched = count_matching_bytes(current + lcp, previous + lcp)
            lcp += n_matched
            lanes = np.flatnonzero((n_matched == 8) & (lcp < max_lcp))
            while len(lanes):
                lane_lcp = lcp[lanes]
                n_matched = count_matching_bytes(
                    current[lanes] + lane_lcp, previous[lanes] + lane_lcp
                )
                lcp[lanes] = lane_lcp = lane_lcp + n_matched
                lanes = lanes[(n_matched == 8) & (lane_lcp < max_lcp[lanes])]
            permuted_lcp[start:end:_LANE] = lcp = np.minimum(lcp, max_lcp)
            lcp = np.maximum(lcp - 1, 0) * (lcp < limit)
    return permuted_lcp.take(order)


def search(
    text: np.ndarray, order: np.ndarray, patterns: np.ndarray, side: str
) -> np.ndarray:
    """Binary-search a suffix array for fixed-width byte strings; see ``numpy.searchsorted``."""
    return np.searchsorted(
        sliding_windows(text, patterns.dtype), patterns, side, sorter=order
    )


def sliding_windows(
    text: np.ndarray, dtype: np.dtype | str, extra: int = 0
) -> np.ndarray:
    """Return a zero-padded view with a ``dtype`` value per byte offset, plus ``extra`` more."""
    padded = np.concatenate(
        (text, np.zeros(np.dtype(dtype).itemsize + extra, np.uint8))
    )
    return np.ndarray(len(text) + extra, dtype, padded, strides=(1,))


def sort_pairs(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integer pairs by key. Pairs that fit an int64 sort several times faster."""
    value_bits = int(values.max(initial=0)).bit_length()
    if int(keys.max(initial=0)).bit_length() + value_bits > 63:
        sort_order = np.argsort(keys)
        return keys[sort_order], values[sort_order]
    packed = keys << value_bits
    packed |= values
    packed.sort()
    values = packed & ((1 << value_bits) - 1)
    packed >>= value_bits
    return packed, values
