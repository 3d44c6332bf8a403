"""Tests for language identification on held-out texts, unknown languages and edge cases."""

from __future__ import annotations

import random

import numpy as np
import pytest

from spendmart.llm import queries
from spendmart.llm.language import identify_languages, train_language_model
from spendmart.llm.tables import read_corpus_table
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)


def make_training_rows() -> list[tuple]:
    """Build training rows where "north" uses two scripts, which a single centroid fits poorly."""
    rng = random.Random(1)
    styles = [("north", "north"), ("east", "north"), ("south", "south")]
    rows = [
        (None, generate_text(rng, rng.randint(3, 200), style), language)
        for style, language in styles
        for _ in range(60)
    ]
    return [
        *rows,
        *rows[:5],
        (1, None, "void"),
        (2, "123", "void"),
        (3, "no label", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    training_df = with_clashing_columns(documents(spark, make_training_rows()))
    return train_language_model(training_df, sample_per_language=50)


def predict_languages(spark, model, texts) -> list:
    predictions_df = identify_languages(documents(spark, list(enumerate(texts))), model)
    return sorted(
        predictions_df.select("doc_id", "lang_pred", "score", "rejected").collect()
    )


@pytest.mark.parametrize(
    ("style", "language"), [("north", "north"), ("east", "north"), ("south", "south")]
)
def test_identifies_unseen_texts_regardless_of_length_and_case(
    spark, model, style, language
):
    rng = random.Random(2)
    texts = [generate_text(rng, n_words, style) for n_words in (4, 10, 100, 100_000)]
    rows = predict_languages(spark, model, [*texts, texts[2].upper()])
    assert {(row.lang_pred, row.rejected) for row in rows} == {(language, False)}
    assert rows[2].score == rows[4].score > 0.9


def test_unknown_language_is_rejected_but_assigned_known_label(spark, model):
    texts = [
        generate_text(random.Random(3), 80, "west"),
        "完全に別の文字で書かれた文章です" * 5,
    ]
    assert all(
        r.rejected and r.lang_pred in model.languages
        for r in predict_languages(spark, model, texts)
    )


def test_prediction_uses_full_text(spark, model):
    rng = random.Random(4)
    text = f"{generate_text(rng, 1000, 'north')} {generate_text(rng, 50_000, 'south')}"
    assert predict_languages(spark, model, [text])[0].lang_pred == "south"


def test_only_texts_without_letters_are_undetermined(spark, model):
    rows = predict_languages(spark, model, EDGE_CASE_TEXTS * 2)
    assert model.languages == ["north", "south"]
    for text, row, duplicate_row in zip(
        EDGE_CASE_TEXTS, rows, rows[len(EDGE_CASE_TEXTS) :]
    ):
        has_letter = any(map(str.isalpha, text or ""))
        assert (row[1:] != ("und", 0, True)) == (row.lang_pred != "und") == has_letter
        assert 0 <= row.score <= 1 and row[1:] == duplicate_row[1:]


def test_training_is_independent_of_row_order(spark, model):
    reversed_df = documents(spark, make_training_rows()[::-1], n_parts=3)
    retrained = train_language_model(reversed_df, sample_per_language=50)
    assert np.array_equal(retrained.idf, model.idf) and np.array_equal(
        retrained.centroids, model.centroids
    )


def test_breaks_ties_alphabetically_by_language(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "same text", "b"), (2, "same text", "a")])
    )
    assert predict_languages(spark, tied_model, ["same text"]) == [(0, "a", 1, False)]


def test_handles_conflicting_columns_and_empty_input(spark, model):
    row = identify_languages(
        with_clashing_columns(documents(spark, [(1, None)])), model
    ).first()
    assert (row.score, row.verdict, row.row) == (0, "extra", "extra")
    assert predict_languages(spark, model, []) == []
    empty_model = train_language_model(documents(spark, []))
    assert predict_languages(spark, empty_model, ["word", ""]) == [
        (0, "und", 0, False),
        (1, "und", 0, True),
    ]


def test_held_out_accuracy_on_sample_corpus(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, medium_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == labels_df.count() and 0.2 < len(held_out) / len(rows) < 0.3
    assert (
        np.mean([row.lang_pred == row.lang and not row.rejected for row in held_out])
        > 0.98
    )
