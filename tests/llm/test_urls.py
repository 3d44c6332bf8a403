"""Tests for URL rules, host segmentation and the URL classifier. All URLs are synthetic."""

from __future__ import annotations

import math
import random
from itertools import combinations, pairwise

import pytest

from spendmart.llm import queries, sql
from spendmart.llm.host_words import count_words, segment_names
from spendmart.llm.queries import URL_RULES
from spendmart.llm.urls import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    match_rules,
    train_url_model,
)
from tests.compare import assert_matches_sql
from tests.llm.samples import table, with_clashing_columns

SPAM_WORDS = "casino poker jackpot bonus slots wager lucky spin".split()
BENIGN_WORDS = "garden library recipe museum school river travel craft".split()


def vocabulary(spark, words):
    return count_words(
        table(spark, [(" ".join(words).title(),), (None,)], "text string")
    )


def pages(spark, rows):
    return with_clashing_columns(table(spark, rows, "url string, label_of string"))


def train_model(spark, rows, words):
    return train_url_model(
        pages(spark, rows), vocabulary(spark, words), verdict_column="label_of"
    )


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://M.Example.NET/en/a?x=/b#c": (
            "m.example.net",
            "/en/a",
            "example.net/en/",
            ALLOW,
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", BLOCK),
        "http://example.net?/en/": ("example.net", "", None, None),
        "http://example.com:80/de/": ("example.com:80", "/de/", None, None),
        "://org/fr/\n://net/": ("org", "/fr/\n://net/", "org/fr/", ALLOW),
        "x://É.planet/": ("É.planet", "/", None, None),
        **dict.fromkeys(["example.net/en/", "", None], ("", "", None, None)),
    }
    rule_matches = match_rules(pages(spark, [(url,) for url in expected]), URL_RULES)
    assert {row.url: row[-4:] for row in rule_matches.collect()} == expected
    tied_rules = [UrlRule(ALLOW, "test"), UrlRule(BLOCK, "test")]
    assert (
        match_rules(pages(spark, [("x://a.test/",)]), tied_rules).first().verdict
        == BLOCK
    )


def test_segmentation_has_maximum_likelihood(spark):
    rng = random.Random(1)
    counts = {
        "".join(rng.choices("abc", k=n % 4 + 1)): rng.randint(1, 99) for n in range(30)
    }
    names = ["".join(rng.choices("aabbccx", k=rng.randint(1, 9))) for _ in range(60)]

    def log_likelihood(words) -> float:
        weights = (counts.get(word, 0.1 ** (len(word) + 1)) for word in words)
        return sum(math.log(weight / sum(counts.values())) for weight in weights)

    def iter_segmentations(name: str):
        for n_splits in range(len(name)):
            for split_points in combinations(range(1, len(name)), n_splits):
                yield [
                    name[start:end]
                    for start, end in pairwise([0, *split_points, len(name)])
                ]

    segmented = segment_names(
        table(spark, [(name,) for name in [*names, None, ""]], "name string"),
        table(
            spark,
            [*counts.items(), (None, 5), ("x", None)],
            "word string, count bigint",
        ),
    ).collect()
    assert sorted(row.name for row in segmented) == sorted(set(names))
    for name, words in segmented:
        assert "".join(words) == name
        assert log_likelihood(words) == pytest.approx(
            max(map(log_likelihood, iter_segmentations(name)))
        )


def test_classifies_unseen_hosts_by_their_words(spark):
    rng = random.Random(2)
    rows = [
        (f"https://{first}{second}.example/{rng.choice(['news', 'page'])}/7", verdict)
        for words, verdict in ((SPAM_WORDS, BLOCK), (BENIGN_WORDS, ALLOW))
        for first, second in combinations(words, 2)
    ]
    rng.shuffle(rows)
    model = train_model(spark, rows[:36], SPAM_WORDS + BENIGN_WORDS)
    predictions = classify_urls(pages(spark, rows[36:]), model).collect()
    assert len(predictions) == 20 and all(
        row.verdict == row.label_of for row in predictions
    )


def test_probabilities_match_hand_computed_values(spark, no_lookup_is_small):
    examples = [
        ("x://luckyspin/win", BLOCK),
        *[("x://river/win/1", ALLOW)] * 2,
        ("x://spin", None),
    ]
    model = train_model(spark, examples, ["lucky", "spin", "river"])
    # Four distinct tokens, with three occurrences in the BLOCK class and four in the ALLOW class.
    prior = 2 / 3
    spin_ratio = (2 / 7) / (1 / 8)
    win_ratio = (2 / 7) / (3 / 8)
    odds = {
        "x://spinspin/win/new": prior * spin_ratio**2 * win_ratio,
        "x://win/spin": prior,
        None: prior,
    }
    urls = [*odds, *["x://spinspin/win/new"] * 9]
    predictions = classify_urls(
        pages(spark, [(url,) for url in urls]), model, [UrlRule(BLOCK, "win")]
    )
    rows = predictions.collect()
    assert len(rows) == len(urls)
    for row in rows:
        assert row.block_probability == pytest.approx(
            odds[row.url] / (1 + odds[row.url])
        )
        assert (row.verdict, row.token) == (BLOCK if row.url else ALLOW, "extra")


def test_handles_untrained_model_long_urls_and_empty_input(spark):
    model = train_model(spark, [], [])
    (row,) = classify_urls(
        pages(spark, [(f"x://{'ab' * 50_000}/{'c/' * 50_000}",)]), model
    ).collect()
    assert (len(row.host), row.block_probability, row.verdict) == (100_000, 0.5, ALLOW)
    assert classify_urls(pages(spark, []), model).collect() == []


def test_sample_page_verdicts_match_reference_sql(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    rule_matches = result.selectExpr(
        *result.columns[:4], "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_matches_sql(rule_matches, sql.URL_VERDICTS, medium_dir)
    assert {row.verdict for row in result.where("rule IS NULL").collect()} == {
        ALLOW,
        BLOCK,
    }
