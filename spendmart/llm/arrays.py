"""NumPy and Arrow helpers shared by the corpus operators' task functions.

A ragged array is a flat array of values with ``offsets``: row ``i`` is
``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio: the standard odd multiplier for 64-bit Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit values."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to ragged array offsets."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that split ``values`` into maximal runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each maximal run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Build a boolean mask of length ``size`` that is true inside any of the ranges."""
    mask = np.zeros(size, bool)
    mask[concat_ranges(starts, ends - starts)] = True
    return mask


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert a string or binary array to a ragged byte array, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if not len(binary):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged byte array to an Arrow binary array, reversing :func:`flatten_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray, is_null: pa.Array | None = None
) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=is_null)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the lengths of Arrow lists, treating null lists as empty."""
    lengths = np.asarray(pc.list_value_length(lists).fill_null(0), np.int64)
    return np.asarray(pc.list_flatten(lists)), lengths


def iter_chunk_slices(
    texts: pa.Array, max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits. An oversized text gets its own."""
    offsets = lengths_to_offsets(np.asarray(pc.binary_length(texts).fill_null(0)))
    start = 0
    while start < len(texts):
        byte_limit_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        end = min(max(byte_limit_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def iter_text_chunks(
    batches: Iterable[pa.Array], max_bytes: int, max_rows: int = 1 << 16
) -> Iterator[pa.Array]:
    """Yield the texts of each batch in chunks defined by :func:`iter_chunk_slices`."""
    for texts in batches:
        for chunk_slice in iter_chunk_slices(texts, max_bytes, max_rows):
            yield texts[chunk_slice]
