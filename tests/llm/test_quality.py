"""Tests for text statistics against a brute-force reference and for calibrated cutoff guarantees."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import accumulate
from math import comb

import pytest

from spendmart.llm import queries, sql
from spendmart.llm.quality import (
    POOLED_STRATUM,
    with_allowed_failures,
    calibrate_cutoffs,
    apply_quality_rules,
)
from spendmart.llm.tables import read_corpus_table
from tests.compare import assert_matches_sql, get_formatted_plan
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
    with_clashing_columns,
)


def labels(spark, rows):
    return table(spark, rows, "doc_id bigint, quality int")


def make_text_with_symbols(rng: random.Random, n_symbols: int) -> str:
    """Generate a 20-word text containing `n_symbols` symbol characters."""
    words = generate_text(rng, 20).split()
    for i in range(n_symbols):
        words[i % 20] = words[i % 20][1:] + "#"
    return " ".join(words)


@pytest.fixture(scope="module")
def uncalibrated(spark):
    return calibrate_cutoffs(documents(spark, []), labels(spark, []))


def test_counts_and_base_rules_on_edge_case_and_long_texts(spark, uncalibrated):
    rng = random.Random(1)
    passage = generate_text(rng, 5)
    at_repeat_threshold = f"{passage} {generate_text(rng, 40)} {passage}"
    texts = [
        *[
            *EDGE_CASE_TEXTS,
            at_repeat_threshold,
            f"{passage} {generate_text(rng, 39)} {passage}",
            generate_text(rng, 9),
        ],
        *[
            generate_text(rng, 10),
            "a\r\na\na\n \n \n\n#<>\n#<>",
            generate_text(rng, 60_000) + f" {passage}" * 2,
        ],
        *(
            "".join(rng.choices(["a ", "b ", "\n", "é*"], k=rng.randrange(80)))
            for _ in range(80)
        ),
    ]
    result = apply_quality_rules(
        documents(spark, [(None, text) for text in texts * 2]), uncalibrated
    )
    rows = result.collect()
    assert len(rows) == 2 * len(texts)
    for row in rows:
        counts = brute_force.text_counts(row.text)
        assert {name: row[name] for name in counts} == counts
        should_fail = (
            counts["n_words"] < 10 or 5 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert (row.base_failed, row.kept) == (should_fail, not should_fail)


def test_binomial_bound_is_exact(spark):
    def compute_exact_bound(n: int) -> int | None:
        terms = (
            Fraction(comb(n, k) * 19 ** (n - k), 20**n) for k in range(n // 10 + 1)
        )
        accepted = [
            k for k, tail in enumerate(accumulate(terms)) if tail <= Fraction(1, 1000)
        ]
        return max(accepted, default=None)

    sizes = [0, 1, 134, 135, 500, 12_000]
    strata = table(spark, [(n,) for n in sizes], "n_good bigint")
    bounds = dict(with_allowed_failures(strata, risk=0.05, test_level=0.001).collect())
    assert bounds == {n: compute_exact_bound(n) for n in sizes}
    assert (bounds[134], bounds[135]) == (None, 0)


def test_each_stratum_meets_risk_bound_on_holdout_documents(spark):
    rng = random.Random(2)
    # Symbol count ranges for good and bad texts, per source. Symbols are mostly harmless in code.
    symbol_ranges = {
        "news": [(0, 0), (6, 12)],
        None: [(0, 0), (6, 12)],
        "code": [(0, 24), (16, 60)],
    }

    def generate_samples(n_good: int, n_bad: int) -> list[tuple]:
        return [
            (
                source,
                int(is_good),
                make_text_with_symbols(rng, rng.randint(*(good if is_good else bad))),
            )
            for source, (good, bad) in symbol_ranges.items()
            for is_good in [True] * n_good + [False] * n_bad
        ]

    def to_documents(samples: list[tuple]):
        rows = [(n, text, None, source) for n, (source, _, text) in enumerate(samples)]
        return with_clashing_columns(documents(spark, rows))

    training = generate_samples(500, 1500)
    holdout = generate_samples(400, 100)
    labels_df = labels(spark, [(n, label) for n, (_, label, _) in enumerate(training)])
    calibration = calibrate_cutoffs(
        to_documents(training), with_clashing_columns(labels_df), risk=0.05
    )
    assert all(row.good_rejected <= row.allowed for row in calibration.collect())
    kept_by_id = dict(
        apply_quality_rules(to_documents(holdout), calibration)
        .select("doc_id", "kept")
        .collect()
    )

    def compute_pass_rate(*source_and_label) -> float:
        outcomes = [
            kept_by_id[n]
            for n, row in enumerate(holdout)
            if row[:2] == source_and_label
        ]
        return sum(outcomes) / len(outcomes)

    assert all(compute_pass_rate(source, 1) >= 0.95 for source in symbol_ranges)
    assert (
        compute_pass_rate("news", 0)
        == compute_pass_rate(None, 0)
        == 0
        < compute_pass_rate("code", 0)
        < 0.5
    )


def test_calibration_pools_small_strata_and_ignores_duplicates(spark):
    rng = random.Random(3)
    rows = [
        (n, make_text_with_symbols(rng, 9 * (n % 10 == 0)), None, f"site{n % 7}")
        for n in range(400)
    ]
    label_rows = [(n, int(n % 10 > 0)) for n in range(400)]
    unseen_source_df = documents(
        spark, [(1, make_text_with_symbols(rng, 9), None, "unseen")]
    )

    pooled = calibrate_cutoffs(
        documents(spark, rows), labels(spark, [*label_rows, (None, 1), (3, None)])
    )
    assert [(row.stratum, row.n_good) for row in pooled.collect()] == [
        (POOLED_STRATUM, 360)
    ]
    assert apply_quality_rules(unseen_source_df, pooled).first().failed_rules == [
        "symbols"
    ]

    small_calibration = calibrate_cutoffs(
        documents(spark, rows[:40] * 10), labels(spark, label_rows * 2)
    )
    assert [(row.n_good, row.cutoffs) for row in small_calibration.collect()] == [
        (36, None)
    ]
    assert apply_quality_rules(unseen_source_df, small_calibration).first().kept


def test_handles_column_name_collisions_and_empty_input(spark, uncalibrated):
    row = apply_quality_rules(
        with_clashing_columns(documents(spark, [(1, "a b")])), uncalibrated
    ).first()
    assert (row.n_words, row.kept, row.level, row.stratum) == (
        2,
        False,
        "extra",
        "extra",
    )
    assert uncalibrated.collect() == []
    assert apply_quality_rules(documents(spark, []), uncalibrated).collect() == []


def test_filters_sample_corpus_without_python_udfs(spark, medium_dir, written_plans):
    result = queries.quality_verdicts(spark, medium_dir)
    assert not re.search(
        "Python|Arrow|Pandas", " ".join([*written_plans, get_formatted_plan(result)])
    )
    assert "hashpartitioning" not in get_formatted_plan(result)
    assert_matches_sql(
        result.drop("kept", "failed_rules"), sql.BASE_QUALITY_COUNTS, medium_dir
    )
    labeled_df = result.join(read_corpus_table(spark, medium_dir, "labels"), "doc_id")
    rows = labeled_df.where("NOT base_failed").collect()
    assert sum(row.kept == bool(row.quality) for row in rows) > 0.98 * len(rows)
