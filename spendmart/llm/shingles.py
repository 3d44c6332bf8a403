"""Vectorized hashing of word shingles into 64-bit fingerprints."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from spendmart.llm.arrays import (
    find_run_offsets,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from spendmart.llm.suffix_arrays import sliding_windows

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_ALL_BITS = np.uint64(2**64 - 1)


def compute_shingle_sets(texts: pa.Array, n_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``n_words`` words yields one shingle. A null text, or one without words, yields none.
    """
    word_hashes, offsets = _hash_words(texts)
    # Zero-pad each text so that short texts yield one shingle and no shingle spans two texts.
    padded = np.insert(word_hashes, np.repeat(offsets[1:], n_words), 0)
    n_shingles = max(len(padded) - n_words + 1, 0)
    shingles = np.zeros(n_shingles, np.uint64)
    for i in range(n_words):
        shingles = mix64(shingles + padded[i : i + n_shingles])

    shingle_sets = []
    for row, (start, end) in enumerate(pairwise(offsets.tolist())):
        padded_start = start + row * n_words
        count = max(end - start - n_words + 1, min(end - start, 1))
        sorted_shingles = np.sort(shingles[padded_start : padded_start + count])
        shingle_sets.append(sorted_shingles[find_run_offsets(sorted_shingles)[:-1]])
    return shingle_sets


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word by summing its 8-byte chunks' hashes; return hashes and per-text offsets."""
    data, offsets = flatten_bytes(texts)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    n_chunks = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, n_chunks) + 8 * concat_ranges(
        np.zeros_like(starts), n_chunks
    )
    remaining = (np.repeat(ends, n_chunks) - chunk_starts).astype(np.uint64)
    chunks = sliding_windows(_LOWER_CASE[data], "<u8")[chunk_starts]
    chunks &= _ALL_BITS >> (64 - 8 * np.minimum(remaining, 8))
    hashes = mix64(mix64(mix64(chunks) + remaining))
    return np.add.reduceat(hashes, lengths_to_offsets(n_chunks)[:-1]), np.searchsorted(
        starts, offsets
    )
