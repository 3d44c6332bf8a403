"""Load a SentencePiece model's vocabulary into arrays for the piece lattice."""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
from sentencepiece import SentencePieceProcessor

SPACE_MARK = "▁"
# Sentinel rank for a merge that is never applied.
NEVER = np.iinfo(np.int32).max

# Field numbers and enum values from the model file's protobuf schema.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TYPE, _USER_DEFINED, _UNUSED = 3, 4, 5
_MODEL_TYPE, _UNIGRAM, _BYTE_PAIR = 3, 1, 2
_SPACE_AS_SUFFIX_FIELD = 24
_ADD_DUMMY_PREFIX_FIELD = 3


@dataclass(frozen=True)
class MergeHistory:
    """The sequence of BPE merges that builds each piece from its characters.

    ``first[piece, step]`` and ``last[piece, step]`` are the piece's first and last symbols before
    merge ``step``, and ``rank[piece, step]`` is that merge's rank. Lower ranks merge first.
    """

    first: np.ndarray
    last: np.ndarray
    rank: np.ndarray
    # All piece pairs that concatenate to a piece, encoded as left * len(rank) + right and sorted.
    pairs: np.ndarray
    pair_ranks: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A unigram or BPE vocabulary. ``surfaces`` stores ``SPACE_MARK`` as a plain space."""

    definition: bytes
    surfaces: list[bytes]
    scores: np.ndarray
    # Ids of the pieces that can match text. Excludes unknown, control and byte pieces.
    matchable: np.ndarray
    unknown_id: int
    # The id of each byte value, if the model uses byte fallback for unknown characters.
    byte_ids: np.ndarray | None
    adds_prefix: bool
    # None for a unigram model.
    merges: MergeHistory | None

    @classmethod
    def load(cls, path: str) -> PieceModel:
        """Load a model file. Rejects word and character models, and user-defined or unused pieces."""
        model_proto = Path(path).read_bytes()
        fields = list(_iter_protobuf_fields(model_proto))
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields)[n]))
            for n in (_TRAINER, _NORMALIZER)
        )
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        piece_types = {
            dict(_iter_protobuf_fields(value)).get(_PIECE_TYPE)
            for n, value in fields
            if n == _PIECE
        }
        if model_type not in (_UNIGRAM, _BYTE_PAIR) or trainer.get(
            _SPACE_AS_SUFFIX_FIELD
        ):
            raise ValueError(
                f"{path} is no unigram or byte-pair model with leading spaces"
            )
        if piece_types & {_USER_DEFINED, _UNUSED}:
            raise ValueError(f"{path} has user-defined or unused pieces")

        processor = SentencePieceProcessor(model_proto=model_proto)
        surfaces, vocab, byte_ids = [], {}, {}
        for piece_id in range(len(processor)):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                vocab[piece] = piece_id
                surfaces.append(piece.replace(SPACE_MARK, " ").encode())
        scores = np.array(processor.get_score(list(range(len(processor)))), np.float32)
        merges, matchable = None, list(vocab.values())
        if model_type == _BYTE_PAIR:
            merges, matchable = _replay_merges(vocab, scores)
        return cls(
            model_proto,
            surfaces,
            scores,
            np.array(sorted(matchable, key=surfaces.__getitem__)),
            processor.unk_id(),
            np.array([byte_ids[value] for value in range(256)]) if byte_ids else None,
            bool(normalizer.get(_ADD_DUMMY_PREFIX_FIELD, True)),
            merges,
        )


def _replay_merges(
    vocab: dict[str, int], scores: np.ndarray
) -> tuple[MergeHistory, list[int]]:
    """Return every piece's merge history and the ids of the pieces reachable by BPE merges."""
    ranks = np.unique(-scores, return_inverse=True)[1].tolist()
    rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in vocab.items()}
    shape = len(scores), max(map(len, vocab))
    first = np.zeros(shape, np.int32)
    last = np.zeros(shape, np.int32)
    rank = np.full(shape, NEVER, np.int32)
    reachable = []
    rank_by_pair = {len(scores) ** 2: NEVER}
    for piece, piece_id in vocab.items():
        for split in range(1, len(piece)):
            if piece[:split] in vocab and piece[split:] in vocab:
                rank_by_pair[
                    vocab[piece[:split]] * len(scores) + vocab[piece[split:]]
                ] = rank_by_piece[piece]
        symbols = list(piece)
        if not all(symbol in vocab for symbol in symbols):
            raise ValueError(f"a character of the piece {piece!r} is no piece itself")
        for step in range(len(piece)):
            first[piece_id, step], last[piece_id, step] = (
                vocab[symbols[0]],
                vocab[symbols[-1]],
            )
            candidate_ranks = [
                rank_by_piece.get(left + right, NEVER)
                for left, right in pairwise(symbols)
            ]
            if (best_rank := min(candidate_ranks, default=NEVER)) == NEVER:
                break
            rank[piece_id, step], merge_idx = best_rank, candidate_ranks.index(
                best_rank
            )
            symbols[merge_idx : merge_idx + 2] = [
                "".join(symbols[merge_idx : merge_idx + 2])
            ]
        if len(symbols) == 1:
            reachable.append(piece_id)
    pairs, pair_ranks = np.array(sorted(rank_by_pair.items())).T.copy()
    return MergeHistory(first, last, rank, pairs, pair_ranks), reachable


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield protobuf (field number, value) pairs, to read settings SentencePiece doesn't expose."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        byte = stream.read(1)[0]
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            yield field_number, stream.read(
                {1: 8, 5: 4}.get(wire_type) or read_varint()
            )
