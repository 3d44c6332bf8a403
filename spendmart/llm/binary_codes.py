"""Binary quantization of vectors, and multi-index hashing over one block of codes.

The codes use iterative quantization (Gong and Lazebnik). The index follows Norouzi, Punjani and
Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing".
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from spendmart.llm.arrays import lengths_to_offsets, concat_ranges

_ROTATION_PASSES = 25


@dataclass(frozen=True)
class BinaryCoder:
    """Encodes a vector as the sign bits of its projections onto the columns of ``directions``."""

    directions: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_substrings: int, substring_bits: int, seed: int
    ) -> BinaryCoder:
        """Rotate the sample's principal components to minimize the quantization error.

        Codes with more bits than the vectors have dimensions use several rotations with different
        random initializations. The sample is not centred, since that would change its angles.
        """
        rng = np.random.default_rng(seed)
        n_bits = n_substrings * substring_bits
        components = np.linalg.eigh(sample.T @ sample)[1][:, ::-1][:, :n_bits]
        projected = sample @ components
        n_components = components.shape[1]
        rotations = []
        for _ in range(-(-n_bits // n_components)):
            rotation = np.linalg.qr(rng.standard_normal((n_components, n_components)))[
                0
            ]
            for _ in range(_ROTATION_PASSES):
                # Regularize toward the previous rotation in case the sample is rank-deficient.
                cross_covariance = (
                    projected.T @ np.sign(projected @ rotation) + 1e-6 * rotation
                )
                u, _, vt = np.linalg.svd(cross_covariance)
                rotation = u @ vt
            rotations.append(components @ rotation)
        return cls(np.hstack(rotations)[:, :n_bits], substring_bits)

    @property
    def dimension(self) -> int:
        return self.directions.shape[0]

    @property
    def n_bits(self) -> int:
        return self.directions.shape[1]

    @property
    def n_substrings(self) -> int:
        return self.n_bits // self.substring_bits

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as one row of bit-packed substrings."""
        bits = (vectors @ self.directions > 0).reshape(
            -1, self.n_substrings, self.substring_bits
        )
        return (bits @ (1 << np.arange(self.substring_bits))).astype("<u2")


class MultiIndex:
    """An index with one hash table per substring, mapping substring values to row indices."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self._columns = np.ascontiguousarray(codes.T)
        self._n_tables = codes.shape[1]
        self._substring_bits = substring_bits
        self._tables = np.arange(self._n_tables)[:, None] << substring_bits
        buckets = (self._tables | self._columns).ravel()
        self._rows = np.argsort(buckets, kind="stable") % len(codes)
        self._sizes = np.bincount(buckets, minlength=self._n_tables << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)
        popcounts = np.bitwise_count(np.arange(1 << substring_bits))
        self._masks = np.argsort(popcounts, kind="stable")
        self._masks_below = lengths_to_offsets(np.bincount(popcounts))

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return exactly the rows within Hamming distance ``radius`` of ``code``."""
        candidates = self.probe(code, radius)
        distances = np.bitwise_count(
            self._columns.take(candidates, axis=1) ^ code[:, None]
        )
        return candidates[distances.sum(0, np.uint16) <= radius]

    def probe(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return candidate rows: every row within ``radius``, plus possible false positives.

        By the pigeonhole principle, a code within m * r + a bits is within r bits in one of the
        first a + 1 of the m substrings, or within r - 1 bits in one of the rest.
        """
        sub_radius, remainder = divmod(
            min(radius, self._n_tables * self._substring_bits), self._n_tables
        )
        query_buckets = self._tables | code[:, None]
        wide_probes = (
            query_buckets[: remainder + 1]
            ^ self._masks[: self._masks_below[sub_radius + 1]]
        )
        narrow_probes = (
            query_buckets[remainder + 1 :]
            ^ self._masks[: self._masks_below[sub_radius]]
        )
        buckets = np.concatenate((wide_probes.ravel(), narrow_probes.ravel()))
        is_candidate = np.zeros(self._columns.shape[1], bool)
        is_candidate[
            self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
        ] = True
        return np.flatnonzero(is_candidate)
