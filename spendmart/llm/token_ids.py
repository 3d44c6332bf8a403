"""Batch encoding of texts to token ids using a ``tokenizers`` file."""

from __future__ import annotations

import os
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from spendmart.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

CHUNK_BYTES = 4 << 20

_MAX_CACHE_BYTES = 16 << 20
_WORDS_PER_TEXT = 128
_ENCODE_BATCH_SIZE = 64


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"], name))


def read_tokenizer_json(path: str) -> str:
    """Read a tokenizer's JSON. It is shipped with the job, so executors do not need the file."""
    return Path(path).read_text(encoding="utf-8")


class TextEncoder:
    """Batch encoder that matches the tokenizer's output with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    each distinct word is encoded once. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str, *, special_tokens_as_text: bool = False):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = special_tokens_as_text
        self._token_bytes = (
            _token_bytes(tokenizer) if _supports_per_word_encoding(tokenizer) else None
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode valid UTF-8 texts as a ragged array of token ids. Null texts yield no ids."""
        data, text_offsets = flatten_bytes(texts)
        if self._token_bytes is None:
            return self._encode_whole(to_binary_array(data, text_offsets))
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        cache_indices = self._remember(words.dictionary)[np.asarray(words.indices)]
        lengths = np.diff(self._offsets)[cache_indices]
        words_before = np.searchsorted(word_offsets, text_offsets)
        return (
            self._ids[concat_ranges(self._offsets[cache_indices], lengths)],
            lengths_to_offsets(lengths)[words_before],
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.binary())
        self._ids, self._offsets = self._encode_whole(self._words)

    def _remember(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct word, encoding and caching any misses."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        new_words = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(new_words))
        ids, offsets = self._encode_words(new_words)
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.append(self._offsets, len(self._ids) + offsets[1:])
        self._ids = np.append(self._ids, ids)
        return indices

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode concatenated words to amortize call overhead, then split ids by byte length."""
        data, offsets = flatten_bytes(words)
        is_text_start = ~_find_word_boundaries(data)[offsets]
        is_text_start[::_WORDS_PER_TEXT] = True
        ids, _ = self._encode_whole(to_binary_array(data, offsets[is_text_start]))
        return ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string())
        id_chunks = [np.zeros(0, np.int32)]
        lengths = []
        for start in range(0, len(strings), _ENCODE_BATCH_SIZE):
            batch = strings[start : start + _ENCODE_BATCH_SIZE].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            lengths += map(len, encodings)
            id_chunks.append(
                np.fromiter(chain.from_iterable(e.ids for e in encodings), np.int32)
            )
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether tokens reproduce the input byte for byte and never cross a word boundary."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, BPE)
        and not (
            model.continuing_subword_prefix or model.end_of_word_suffix or model.dropout
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(set(token.content) & set(" \n.,") for token in added_tokens)
    )


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where the byte-level split pattern always ends a word.

    These are a space or newline after a known non-space character (visible ASCII, or U+00C0 to
    U+07FF), and a full stop or comma after an ASCII letter.
    """
    lead_byte = data[:-2]
    prev_byte = data[1:-1]
    next_byte = data[2:]
    is_visible = (prev_byte > 0x20) & (prev_byte < 0x7F) | (lead_byte > 0xC2) & (
        lead_byte < 0xE0
    )
    is_letter = (prev_byte | 0x20 >= ord("a")) & (prev_byte | 0x20 <= ord("z"))
    mask = np.zeros(len(data) + 1, bool)
    mask[2:-1] = is_visible & ((next_byte == ord(" ")) | (next_byte == ord("\n")))
    mask[2:-1] |= is_letter & ((next_byte == ord(".")) | (next_byte == ord(",")))
    return mask
