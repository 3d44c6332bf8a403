"""Tests that lattice encoding matches the SentencePiece library and decoding round-trips."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from spendmart.llm import piece_lattice, queries
from spendmart.llm.piece_model import PieceModel
from spendmart.llm.pieces import decode_pieces, encode_pieces
from spendmart.llm.tables import read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def model(piece_path) -> PieceModel:
    return PieceModel.load(piece_path)


@pytest.fixture(scope="module")
def library(piece_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=piece_path)


def write_model(path: Path, piece_scores: dict[str, float], model_type: int = 1) -> str:
    """Write a minimal SentencePiece model with a synthetic vocabulary; type 1 is unigram."""

    def encode_field(field_number: int, content: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(content)]) + content

    entries = [encode_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_field(1, p.encode()) + b"\x15" + np.float32(s).tobytes()
        for p, s in piece_scores.items()
    ]
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, encode_field(1, b"identity")
    )
    path.write_bytes(b"".join(encode_field(1, entry) for entry in entries) + specs)
    return str(path)


def encode_texts(spark, model, texts) -> list:
    encoded_df = encode_pieces(documents(spark, list(enumerate(texts))), model)
    return [ids for _, ids in sorted(encoded_df.select("doc_id", "ids").collect())]


def test_bpe_matches_sentencepiece_on_random_pieces_ties_and_edge_cases(
    spark, model, library, monkeypatch
):
    monkeypatch.setattr(piece_lattice, "STRETCH_BYTES", 50_000)
    rng = random.Random(1)
    pieces = [model.surfaces[piece_id].decode() for piece_id in model.matchable]
    texts = [
        *[
            *EDGE_CASE_TEXTS * 2,
            "<s> <0x41> ▁marked",
            "𒀀 \U0010ffff",
            generate_text(rng, 60_000, "south"),
        ],
        *(char * n + "x" for char in " =-.*a" for n in range(1, 70)),
        *("".join(rng.choices(pieces, k=20)) for _ in range(1000)),
        *("".join(rng.choices("aeinst  ", k=60)) for _ in range(500)),
    ]
    expected = [None if text is None else library.encode(text) for text in texts]
    assert encode_texts(spark, model, texts) == expected


def test_duplicate_segments_are_indexed_once(model, library, monkeypatch):
    indexed_lengths = []
    build_suffix_array = piece_lattice.suffix_array

    def record_and_build(text: np.ndarray, depth: int) -> np.ndarray:
        indexed_lengths.append(len(text))
        return build_suffix_array(text, depth)

    monkeypatch.setattr(piece_lattice, "suffix_array", record_and_build)
    text = "over and over, 𒀀 again " * 500
    separator = bytes([piece_lattice.SEPARATOR])
    batch = np.frombuffer((f" {text}".encode() + separator + separator) * 2, np.uint8)
    expected = [*library.encode(text), *[piece_lattice.END_OF_TEXT] * 2] * 2
    assert piece_lattice.PieceLattice(model).encode(batch).tolist() == expected
    assert sum(indexed_lengths) < 50


def test_unigram_matches_sentencepiece_with_unknown_characters(spark, tmp_path):
    rng = random.Random(2)
    multi_char_pieces = sorted(
        {"".join(rng.choices("abé▁", k=rng.randint(2, 4))) for _ in range(60)}
    )
    path = write_model(
        tmp_path / "m.model",
        {p: -rng.uniform(1, 9) for p in [*"abé▁", *multi_char_pieces]},
    )
    library = SentencePieceProcessor(model_file=path)
    model = PieceModel.load(path)
    texts = [
        "".join(rng.choices("aabbéé  世?", k=rng.randrange(40))) for _ in range(300)
    ]
    for text, ids in zip(texts, encode_texts(spark, model, texts)):
        # Ignore order: permutations of the same pieces tie, and rounding decides in SentencePiece.
        assert sorted(ids) == sorted(library.encode(text))
        assert library.decode(ids) == library.decode(library.encode(text))


def test_rejects_unsupported_model_type(tmp_path):
    with pytest.raises(ValueError, match="no unigram or byte-pair model"):
        PieceModel.load(write_model(tmp_path / "words.model", {"a": 0}, model_type=3))


def test_decoding_matches_sentencepiece_and_handles_invalid_ids(spark, model, library):
    rng = random.Random(3)
    valid = [
        [],
        [1, 2],
        [1, *library.encode("  two 😀"), 2],
        [0],
        [library.piece_to_id("<0xE4>")],
    ]
    valid += [rng.choices(range(259, 32_000), k=5) for _ in range(200)]
    invalid = [None, [None], [-1], [32_000]]
    ids_df = table(spark, list(enumerate(valid + invalid)), "n int, ids array<int>")
    texts = [row.text for row in sorted(decode_pieces(ids_df, model).collect())]
    assert texts[: len(valid)] == [library.decode(ids) or "" for ids in valid]
    assert texts[len(valid) :] == [None, *[library.decode([0])] * 3]


def test_round_trip_with_conflicting_columns_and_empty_input(spark, model):
    input_df = with_clashing_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS])
    )
    decoded = decode_pieces(
        encode_pieces(input_df, model), model, text_column="value"
    ).collect()
    assert len(decoded) == len(EDGE_CASE_TEXTS) and all(
        row.value == row.text for row in decoded
    )
    assert (
        decode_pieces(encode_pieces(documents(spark, []), model), model).collect() == []
    )


def test_encoding_matches_sentencepiece_on_sample_corpus(spark, small_dir, library):
    docs = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    rows = queries.document_piece_ids(spark, small_dir).collect()
    assert {row.doc_id: row.ids for row in rows} == {
        doc_id: library.encode(text) for doc_id, text in docs
    }
    assert all(row.round_trip and row.n_ids == len(row.ids) for row in rows)
