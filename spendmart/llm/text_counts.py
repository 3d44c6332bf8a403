"""Text metrics for the quality rules, computed in a single Spark expression with no shuffle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    coalesce,
    concat_ws,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

# Words are delimited by ASCII whitespace. The symbols are those typical of markup and spam.
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
REPEAT_WINDOW = 5

COUNT_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)


def text_counts(text: Column) -> Column:
    """Return a Spark generator that yields one row of ``COUNT_NAMES``, all 0 for a null text.

    - ``word_chars``: code points in words.
    - ``n_lines``: non-blank lines; ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.

    A generator is evaluated only once, no matter how many filters and columns use its counts.
    """

    def build_counts(full_text: Column, words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": _count_matching_chars(full_text, SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _let(
                _count_words_in_repeated_ngrams, _word_ngrams(words)
            ),
            "n_lines": size(lines),
            "n_capitals": _count_matching_chars(full_text, r"\p{Lu}+"),
        }
        return struct(
            *(counts[name].cast("bigint").alias(name) for name in COUNT_NAMES)
        )

    def split_and_count(full_text: Column) -> Column:
        words = regexp_extract_all(full_text, lit(WORD), 0)
        lines = F.filter(split(full_text, "\n"), lambda line: line.rlike(WORD))
        return _let(lambda *args: build_counts(full_text, *args), words, lines)

    return inline(transform(array(coalesce(text, lit(""))), split_and_count))


def _let(body: Callable[..., Column], first: Column, *rest: Column) -> Column:
    """Apply ``body`` to the columns, evaluating each once even if it is referenced in a loop."""

    def bind(value: Column) -> Column:
        return _let(lambda *args: body(value, *args), *rest) if rest else body(value)

    return transform(array(first), bind)[0]


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(concat_ws("", regexp_extract_all(text, lit(pattern), 0)))


def _word_ngrams(words: Column) -> Column:
    start_words = F.slice(words, 1, greatest(size(words) - (REPEAT_WINDOW - 1), lit(0)))
    return transform(
        start_words,
        lambda _, idx: concat_ws(" ", *(words[idx + i] for i in range(REPEAT_WINDOW))),
    )


def _count_words_in_repeated_ngrams(windows: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n)."""

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, idx: Column) -> Column:
            prev_entry = get(sorted_entries, idx - 1)
            next_entry = get(sorted_entries, idx + 1)
            return (entry["window"] == prev_entry["window"]) | (
                entry["window"] == next_entry["window"]
            )

        return sort_array(F.filter(sorted_entries, has_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, idx: least(start - get(starts, idx - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    entries = transform(
        windows, lambda ngram, idx: struct(ngram.alias("window"), idx.alias("start"))
    )
    count = _let(count_covered_words, _let(find_duplicate_starts, sort_array(entries)))
    return when(size(array_distinct(windows)) < size(windows), count).otherwise(0)
