"""Brute-force reference implementations of the corpus operators."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def remove_duplicate_spans(
    rows: Sequence[tuple], window_size: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the removed spans and remaining bytes for each ``(doc_id, text)``."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - window_size + 1):
            min_doc_ids.setdefault(data[start : start + window_size], doc_id)

    results = []
    for doc_id, data in encoded_docs:
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and min_doc_ids[data[start : start + window_size]] < doc_id
            ):
                mask[start : start + window_size] = b"\1" * window_size
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def text_counts(text: str | None) -> dict[str, int]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def shingles(text: str | None, n_words: int) -> set[tuple]:
    words = WORD.findall((text or "").encode().lower().decode())
    starts = range(max(len(words) - n_words, 0) + 1) if words else ()
    return {tuple(words[start : start + n_words]) for start in starts}


def near_duplicate_groups(
    rows: Sequence[tuple], n_words: int
) -> dict[int, tuple[int, int]]:
    """Map each ``doc_id`` to its shingle count and the smallest id in its connected component."""
    shingle_sets = {doc_id: shingles(text, n_words) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 80 * (len(left) + len(right) - overlap)
            and b not in groups[a]
        ):
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {
        doc_id: (len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    }
