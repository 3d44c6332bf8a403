"""Segment concatenated names such as ``bestcasinobonus`` into words with a unigram model.

The vocabulary table can be arbitrarily large. It is joined to each name's substrings, so a task
only receives the few words that can occur in its names.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    when,
)

from spendmart.operators.lookups import lookup_join, sparse_lookup_join
from spendmart.sources.scratch import materialize

# A hostname label has at most 63 characters; longer runs are split into names of that length.
NAME_PATTERN = r"\p{L}{1,63}"
# Each letter of an out-of-vocabulary word divides its probability by this factor.
_UNKNOWN_LETTER_ODDS = 10


def count_words(texts: DataFrame, text_column: str = "text") -> DataFrame:
    """Return ``word`` and ``count`` for each lowercased run of letters across all texts."""
    words = regexp_extract_all(lower(text_column), lit(NAME_PATTERN), 0)
    return texts.select(explode(words).alias("word")).groupBy("word").count()


def segment_names(names: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return each distinct ``name`` with its most likely segmentation as ``words``.

    Names should be short. Out-of-vocabulary substrings are penalized by length, so an unknown name
    is not split. Ties are broken by the longer last word. Null and empty names, null words and
    counts below 1 are ignored, and counts of duplicate words are summed. ``word_counts`` is read
    twice, so it should be materialized.
    """
    valid_counts_df = word_counts.where(col("word").isNotNull() & (col("count") >= 1))
    log_total = math.log(valid_counts_df.agg(F.sum("count")).first()[0] or 1)

    names = materialize(
        names.select("name").where(length("name") > 0).distinct(), "names"
    )
    substrings_df = (
        names.withColumn("start", explode(sequence(lit(0), length("name") - 1)))
        .withColumn("end", explode(sequence(col("start") + 1, length("name"))))
        .withColumn(
            "word", col("name").substr(col("start") + 1, col("end") - col("start"))
        )
    )
    candidate_words_df = materialize(
        substrings_df.select("word").distinct(), "substrings"
    )
    matched_counts_df = (
        sparse_lookup_join(valid_counts_df, candidate_words_df, ["word"], "semi")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )
    edge = when(col("count").isNotNull(), struct("start", "end", "count"))
    lattices_df = (
        lookup_join(
            substrings_df, materialize(matched_counts_df, "word-counts"), ["word"]
        )
        .groupBy("name")
        .agg(collect_list(edge).alias("edges"))
    )

    @arrow_udf("array<string>")
    def segment(name: pa.Array, edges: pa.Array) -> pa.Array:
        lattices = zip(name.to_pylist(), edges.to_pylist())
        words = [_viterbi(*lattice, log_total) for lattice in lattices]
        return pa.array(words, pa.list_(pa.string()))

    return lattices_df.select("name", segment("name", "edges").alias("words"))


def _viterbi(name: str, edges: list[dict], log_total: float) -> list[str]:
    log_counts = {
        (edge["start"], edge["end"]): math.log(edge["count"]) for edge in edges
    }
    letter_cost = math.log(_UNKNOWN_LETTER_ODDS)

    def word_cost(start: int, end: int) -> float:
        return log_total - log_counts.get(
            (start, end), -letter_cost * (end - start + 1)
        )

    # For each prefix: the cost of its best segmentation and the start index of the last word.
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(
            min((best[start][0] + word_cost(start, end), start) for start in range(end))
        )
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]
