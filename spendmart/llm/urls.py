"""Allow or block pages by URL, using rules first and a classifier as the fallback.

The classifier is multinomial naive Bayes over words segmented from the host name and alphabetic
tokens in the path. Its weights are stored in a DataFrame, so the vocabulary is never truncated to
fit in a task's memory.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    explode,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_extract_all,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from spendmart.functions.text import ascii_lower
from spendmart.llm.frames import wrap_rows, unwrap_rows
from spendmart.llm.host_words import NAME_PATTERN, segment_names
from spendmart.operators.lookups import lookup_join
from spendmart.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a verdict is {ALLOW!r} or {BLOCK!r}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """Log odds of blocking: ``prior``, plus a ``weight`` for each occurrence of a known token."""

    word_counts: DataFrame
    weights: DataFrame
    prior: float


def match_rules(
    pages: DataFrame, rules: Sequence[UrlRule], url_column: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the ``rule`` and ``verdict`` of the longest matching rule.

    The host follows the first ``://`` and is lowercased (ASCII only); the path ends before ``?``
    or ``#``. Both are empty for a null URL or one without ``://``. Block rules take precedence on
    ties. ``rule`` and ``verdict`` are null if no rule matches.
    """
    parsed = wrap_rows(pages, **_parse_url(col(url_column)))
    url_parts = {name: col(name) for name in ("host", "path")}
    return unwrap_rows(parsed, **url_parts, **_rule_match_columns(rules))


def train_url_model(
    labelled: DataFrame,
    word_counts: DataFrame,
    *,
    smoothing: float = 1.0,
    url_column: str = "url",
    verdict_column: str = "verdict",
) -> UrlModel:
    """Train the classifier on all rows labelled ``allow`` or ``block``, including duplicates.

    ``word_counts`` provides the ``word`` and ``count`` columns used to segment host names. Without
    labelled rows, the model predicts a probability of 0.5 for every URL.
    """
    word_counts = materialize(word_counts, "word-counts")
    label_counts = [
        count_if(col("verdict") == label).alias(label) for label in (ALLOW, BLOCK)
    ]
    parsed = wrap_rows(
        labelled, verdict=col(verdict_column), **_parse_url(col(url_column))
    )
    training_rows = parsed.where(col("verdict").isin(ALLOW, BLOCK))
    examples = materialize(
        training_rows.groupBy(*_names()).agg(*label_counts), "examples"
    )
    sums = [coalesce(F.sum(label), lit(0)).alias(label) for label in (ALLOW, BLOCK)]
    tokens = materialize(
        _tokenize_urls(examples, word_counts).groupBy("token").agg(*sums), "tokens"
    )
    n_pages = examples.agg(*sums).first()
    n_tokens = tokens.agg(*sums).first()
    smoothing_mass = smoothing * tokens.count()

    def log_likelihood(label: str) -> Column:
        return log((col(label) + smoothing) / (n_tokens[label] + smoothing_mass))

    weight = (log_likelihood(BLOCK) - log_likelihood(ALLOW)).alias("weight")
    prior = math.log((n_pages[BLOCK] + smoothing) / (n_pages[ALLOW] + smoothing))
    return UrlModel(word_counts, tokens.select("token", weight), prior)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    *,
    threshold: float = 0.5,
    url_column: str = "url",
) -> DataFrame:
    """Add the columns of :func:`match_rules` and ``block_probability`` to every row.

    If no rule matches, a page is blocked when its probability is strictly above ``threshold``.
    Out-of-vocabulary tokens are ignored, and a null or empty URL gets the prior probability.
    Duplicate rows get identical results, empty input gives empty output, and input columns that
    share a name with an output column are overwritten.
    """
    # URLs that differ only in digits and punctuation share a compact hash key and are scored once.
    key = unhex(sha2(to_json(struct(*_names())), 256))
    parsed = wrap_rows(pages, **_parse_url(col(url_column))).withColumn("key", key)
    distinct_urls = materialize(parsed.select("key", *_names()).distinct(), "urls")
    weighted_tokens = lookup_join(
        _tokenize_urls(distinct_urls, model.word_counts),
        model.weights,
        ["token"],
        "inner",
    )
    # Sum as decimals so the result does not depend on row order.
    weight_sum = (
        F.sum(col("weight").cast("decimal(24,12)")).cast("double").alias("evidence")
    )
    scores = materialize(weighted_tokens.groupBy("key").agg(weight_sum), "evidence")

    probability = 1 / (1 + exp(-model.prior - coalesce("evidence", lit(0.0))))
    rule_match = _rule_match_columns(rules)
    prediction = when(probability > threshold, BLOCK).otherwise(ALLOW)
    return unwrap_rows(
        lookup_join(parsed, scores, ["key"]),
        host=col("host"),
        path=col("path"),
        rule=rule_match["rule"],
        verdict=coalesce(rule_match["verdict"], prediction),
        block_probability=probability,
    )


def _parse_url(url: Column) -> dict[str, Column]:
    host, path = (
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    return {"host": ascii_lower(host), "path": path}


def _rule_match_columns(rules: Sequence[UrlRule]) -> dict[str, Column]:
    dotted_host = concat(lit("."), "host")
    candidates = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            array(lit(rule.name), lit(rule.verdict)),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.name), rule.verdict), reverse=True
        )
    ]
    best_match = coalesce(*candidates, lit(None).cast("array<string>"))
    return {"rule": best_match[0], "verdict": best_match[1]}


def _names() -> list[Column]:
    return [
        regexp_extract_all(lower(part), lit(NAME_PATTERN), 0).alias(f"{part}_names")
        for part in ("host", "path")
    ]


def _tokenize_urls(urls: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Explode URLs into one row per token occurrence, preserving the other columns."""
    other_columns = urls.drop("host_names", "path_names").columns
    host_names = urls.select(*other_columns, explode("host_names").alias("name"))
    segmented = materialize(segment_names(host_names, word_counts), "host-words")
    host_words = lookup_join(host_names, segmented, ["name"]).withColumn(
        "word", explode("words")
    )
    path_words = urls.withColumn("word", explode("path_names"))
    host_tokens, path_tokens = (
        words.select(*other_columns, concat(lit(prefix), "word").alias("token"))
        for prefix, words in (("host:", host_words), ("path:", path_words))
    )
    return host_tokens.unionByName(path_tokens)
