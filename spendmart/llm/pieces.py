"""Encode texts into the ids of a SentencePiece model, and decode ids back. Nothing is shuffled."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, when
from sentencepiece import SentencePieceProcessor

from spendmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    iter_text_chunks,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from spendmart.llm.piece_lattice import (
    END_OF_TEXT,
    SEPARATOR,
    STRETCH_BYTES,
    PieceLattice,
)
from spendmart.llm.piece_model import SPACE_MARK, PieceModel

_DECODE_BATCH_SIZE = 128


def encode_pieces(
    documents: DataFrame,
    model: PieceModel,
    *,
    text_column: str = "text",
    ids_column: str = "ids",
) -> DataFrame:
    """Add each whole text's ids, without start or end markers, as ``ids_column``.

    A null text has null ids and an empty text has none. Invalid UTF-8 is read as U+FFFD. Equal
    merges go from the left, and equal unigram scores to the longer last piece. Repeated rows get
    equal ids, an empty table gives an empty result, and a column named ``ids_column`` is replaced.
    """

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        normalizer = SentencePieceProcessor(model_proto=model.definition)
        lattice = PieceLattice(model)
        for texts in iter_text_chunks(batches, 4 * STRETCH_BYTES):
            normalized = map(normalizer.normalize, texts.fill_null("").to_pylist())
            joined = b"".join(text.encode() + bytes([SEPARATOR]) for text in normalized)
            ids = lattice.encode(
                np.frombuffer(joined.replace(SPACE_MARK.encode(), b" "), np.uint8)
            )
            ends = np.flatnonzero(ids == END_OF_TEXT) - np.arange(len(texts))
            yield to_list_array(
                ids[ids != END_OF_TEXT], np.append(0, ends), texts.is_null()
            )

    # Declared nondeterministic, the function is evaluated once however often the ids are read.
    ids = encode.asNondeterministic()(make_valid_utf8(text_column))
    return documents.withColumn(ids_column, ids)


def decode_pieces(
    rows: DataFrame,
    model: PieceModel,
    *,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the text of each row's ids as ``text_column``.

    Null ids give a null text. Control ids give nothing; an id that is null or out of range counts
    as unknown; stray bytes become U+FFFD. Decoding undoes encoding, but for the model's
    normalization, unknown characters, and a space mark in the text, which returns as a space.
    An empty table gives an empty result, and a column named ``text_column`` is replaced.
    """
    table, bounds = flatten_bytes(pa.array(model.surfaces, pa.binary()))
    n_pieces = len(model.surfaces)
    unknown_id = model.unknown_id
    has_prefix = np.zeros(n_pieces, bool)
    has_prefix[model.matchable] = model.adds_prefix & (
        table[bounds[model.matchable]] == 0x20
    )

    def spell(lists: pa.Array) -> pa.Array:
        ids = np.asarray(pc.list_flatten(lists).fill_null(unknown_id))
        ids = np.where((ids >= 0) & (ids < n_pieces), ids, unknown_id)
        offsets = lengths_to_offsets(
            np.asarray(pc.list_value_length(lists).fill_null(0))
        )
        starts, ends = bounds[ids], bounds[ids + 1]
        # The first piece of a row that spells anything loses the space that encoding put first.
        spelling = np.append(np.flatnonzero(ends > starts), len(ids))
        openers = spelling[np.searchsorted(spelling, offsets[:-1])]
        openers = openers[openers < offsets[1:]]
        starts[openers] += has_prefix[ids[openers]]
        lengths = ends - starts
        return to_binary_array(
            table[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)[offsets]
        )

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            for start in range(0, len(lists), _DECODE_BATCH_SIZE):
                yield spell(lists[start : start + _DECODE_BATCH_SIZE])

    text = make_valid_utf8(decode(ids_column).cast("string"))
    return rows.withColumn(text_column, when(col(ids_column).isNotNull(), text))
