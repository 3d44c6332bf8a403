"""Tokenize chunks of concatenated text into pieces using suffix array matching.

A binary search over the chunk's suffix array finds all occurrences of each piece. Each occurrence
is a lattice edge from its start to its end. Relaxing the edges in position order records the last
piece of the best path to every position. A position that no edge spans is a cut point on every
path, so the *runs* between cut points are independent and are relaxed in parallel. Likewise, a
*segment*, the text between two byte pairs that occur in no piece, has the same ids in any context.
Segments are therefore deduplicated within a batch before indexing.

For a unigram model, the best path is the highest-scoring one. For a BPE model, it is the unique
path on which every pair of adjacent pieces re-encodes to the same two pieces (Berglund and van der
Merwe, "Formalizing BPE Tokenization"). In both cases the ids match the model's own output.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from spendmart.llm.arrays import (
    to_binary_array,
    find_run_offsets,
    flatten_bytes,
    concat_ranges,
)
from spendmart.llm.piece_model import NEVER, MergeHistory, PieceModel
from spendmart.llm.suffix_arrays import search, sort_pairs, suffix_array

# This byte never occurs in valid UTF-8. It terminates each text and is encoded as END_OF_TEXT.
SEPARATOR = 0xFF
END_OF_TEXT = -1
STRETCH_BYTES = 1 << 19

_REMEMBERED_PAIRS = 4_194_301


class PieceLattice:
    """Encoder for normalized text. Ids >= ``len(model.surfaces)`` represent unknown characters."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._n_pieces = len(model.surfaces)
        pieces = [model.surfaces[piece] for piece in model.matchable]
        self._width = width = max(map(len, pieces))
        self._lowest = np.array(pieces, f"S{width}")
        self._highest = np.array(
            [piece.ljust(width, b"\xff") for piece in pieces], f"S{width}"
        )
        self._lengths = np.array([*map(len, model.surfaces), 1, 2, 3, 4])
        self._is_character = np.array([len(piece.decode()) == 1 for piece in pieces])
        self._may_adjoin = np.zeros((256, 256), bool)
        self._may_adjoin[:, 0x80:0xC0] = True
        for left, right in {pair for piece in pieces for pair in pairwise(piece)}:
            self._may_adjoin[left, right] = True
        self._verdicts = np.full(_REMEMBERED_PAIRS if model.merges else 0, -1)

    def encode(self, text: np.ndarray) -> np.ndarray:
        """Encode concatenated texts, each terminated by ``SEPARATOR``, into token ids."""
        segments = to_binary_array(
            text, self._segment_offsets(text)
        ).dictionary_encode()
        dictionary_bytes, offsets = flatten_bytes(segments.dictionary)
        joined = np.insert(dictionary_bytes, offsets[1:], SEPARATOR)
        ids = self._encode_in_stretches(joined)

        # The input's separator is itself a segment, so not every END_OF_TEXT terminates a segment.
        terminator_idx = (
            np.cumsum(1 + (dictionary_bytes[offsets[:-1]] == SEPARATOR)) - 1
        )
        ends = np.flatnonzero(ids == END_OF_TEXT)[terminator_idx]
        starts = np.append(0, ends[:-1] + 1)
        segment_idx = np.asarray(segments.indices)
        ids = ids[concat_ranges(starts[segment_idx], (ends - starts)[segment_idx])]
        # Collapse consecutive unknown ids into one.
        is_unknown = ids == self._model.unknown_id
        return ids[~(is_unknown & np.append(False, is_unknown[:-1]))]

    def _segment_offsets(self, text: np.ndarray) -> np.ndarray:
        pairs = text[:-1].astype(np.uint16) << 8 | text[1:]
        return np.flatnonzero(
            np.concatenate(([True], ~self._may_adjoin.take(pairs), [True]))
        )

    def _encode_in_stretches(self, text: np.ndarray) -> np.ndarray:
        boundaries = self._segment_offsets(text)
        target_ends = np.linspace(0, len(text), -(-len(text) // STRETCH_BYTES) + 1)[1:]
        ends = np.unique(
            boundaries[np.searchsorted(boundaries, target_ends.astype(np.int64))]
        )
        chunks = (
            np.append(part, np.uint8(SEPARATOR)) for part in np.split(text, ends[:-1])
        )
        return np.concatenate([self._encode_stretch(chunk)[:-1] for chunk in chunks])

    def _encode_stretch(self, text: np.ndarray) -> np.ndarray:
        starts, pieces = self._edges(text)
        ends = starts + self._lengths[pieces]
        positions = np.arange(len(text) + 1)
        max_end = np.zeros_like(positions)
        np.maximum.at(max_end[1:], starts, ends)
        is_cut_point = np.maximum.accumulate(max_end) == positions
        run_start = np.maximum.accumulate(positions * is_cut_point)
        offset_in_run = positions - np.append(0, run_start[:-1])

        bits = len(text).bit_length()
        keys, pieces = sort_pairs((offset_in_run << bits | positions)[ends], pieces)
        last_piece = self._relax(
            keys & (1 << bits) - 1, pieces, find_run_offsets(keys >> bits), is_cut_point
        )

        is_end = np.zeros(len(positions), bool)
        cursors = positions[is_cut_point][1:]
        while len(cursors):
            is_end[cursors] = True
            cursors = cursors - self._lengths[last_piece[cursors]]
            cursors = cursors[~is_cut_point[cursors]]
        return self._spell_unknowns(text, last_piece[is_end], positions[is_end])

    def _edges(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and piece id of every match and out-of-vocabulary character."""
        suffixes = suffix_array(text, self._width)
        low = search(text, suffixes, self._lowest, "left")
        counts = search(text, suffixes, self._highest, "right") - low

        character_starts = np.flatnonzero(text & 0xC0 != 0x80)
        is_known = np.zeros(len(text), bool)
        is_known[
            suffixes[concat_ranges(low[self._is_character], counts[self._is_character])]
        ] = True
        is_unknown = ~is_known[character_starts]
        widths = np.diff(character_starts, append=len(text))[is_unknown]
        return (
            np.concatenate(
                (suffixes[concat_ranges(low, counts)], character_starts[is_unknown])
            ),
            np.concatenate(
                (np.repeat(self._model.matchable, counts), self._n_pieces - 1 + widths)
            ),
        )

    def _relax(
        self,
        ends: np.ndarray,
        pieces: np.ndarray,
        batch_offsets: np.ndarray,
        is_cut_point: np.ndarray,
    ) -> np.ndarray:
        """Return the last piece of the best path to each position.

        Edges that end at the same offset within their runs are relaxed as one batch.
        """
        last_piece = np.full(len(is_cut_point), self._n_pieces)
        best_scores = np.full(len(is_cut_point), -np.inf)
        unknown_score = self._model.scores[self._model.matchable].min() - 10
        scores = np.append(self._model.scores, [unknown_score] * 4).astype(float)
        for low, high in pairwise(batch_offsets.tolist()):
            end, piece = ends[low:high], pieces[low:high]
            start = end - self._lengths[piece]
            if self._model.merges:
                selected = is_cut_point[start]
                interior = np.flatnonzero(~selected)
                selected[interior] = self._stay_apart(
                    last_piece[start[interior]], piece[interior]
                )
                selected = np.flatnonzero(selected)
            else:
                path_scores = (
                    np.where(is_cut_point[start], 0, best_scores[start]) + scores[piece]
                )
                selected = np.lexsort((start, -path_scores, end))[
                    find_run_offsets(end)[:-1]
                ]
                best_scores[end[selected]] = path_scores[selected]
            last_piece[end[selected]] = piece[selected]
        return last_piece

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize :func:`_is_stable_boundary` in a fixed-size cache storing 2 * pair + result."""
        pairs = left * self._n_pieces + right
        entries = self._verdicts[pairs % _REMEMBERED_PAIRS]
        cache_misses = np.flatnonzero(entries >> 1 != pairs)
        if len(cache_misses):
            new_pairs, inverse = np.unique(pairs[cache_misses], return_inverse=True)
            new_entries = 2 * new_pairs + _is_stable_boundary(
                self._model.merges, *np.divmod(new_pairs, self._n_pieces)
            )
            self._verdicts[new_pairs % _REMEMBERED_PAIRS], entries[cache_misses] = (
                new_entries,
                new_entries[inverse],
            )
        return entries & 1 == 1

    def _spell_unknowns(
        self, text: np.ndarray, pieces: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Map unknown characters' bytes to byte fallback ids if available, else the unknown id."""
        model = self._model
        lengths = self._lengths[pieces]
        n_ids = np.where(pieces < self._n_pieces, 1, lengths)
        ids = np.repeat(pieces, n_ids)
        first_bytes = text[concat_ranges(ends - lengths, n_ids)]
        ids[first_bytes == SEPARATOR] = END_OF_TEXT
        is_unknown = ids >= self._n_pieces
        has_byte_fallback = model.byte_ids is not None
        ids[is_unknown] = (
            model.byte_ids[first_bytes[is_unknown]]
            if has_byte_fallback
            else model.unknown_id
        )
        return ids.astype(np.int32)


def _is_stable_boundary(
    merges: MergeHistory, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Check whether two adjacent pieces are fully merged before any merge crosses their boundary.

    Merges of equal rank are applied left to right.
    """
    is_stable, pending = np.ones(len(left), bool), np.arange(len(left))
    left_step, right_step = np.zeros((2, len(left)), np.int64)
    while len(pending):
        pair = merges.last[left, left_step] * np.int64(len(merges.rank))
        pair += merges.first[right, right_step]
        pair_idx = np.searchsorted(merges.pairs, pair)
        cross_rank = np.where(
            merges.pairs[pair_idx] == pair, merges.pair_ranks[pair_idx], NEVER
        )
        left_rank = merges.rank[left, left_step]
        right_rank = merges.rank[right, right_step]
        crosses_boundary = (cross_rank < left_rank) & (cross_rank <= right_rank)
        is_stable[pending[crosses_boundary]] = False
        left_step, right_step = left_step + (left_rank <= right_rank), right_step + (
            left_rank > right_rank
        )
        is_pending = ~crosses_boundary & (np.minimum(left_rank, right_rank) < NEVER)
        pending, left, right, left_step, right_step = (
            values[is_pending]
            for values in (pending, left, right, left_step, right_step)
        )
    return is_stable
