"""End-to-end and per-stage tests for the corpus pipeline."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from spendmart.llm.tables import SCHEMAS
from spendmart.sources.folders import table_path
from tests.compare import collect_row_counts
from tests.llm.samples import (
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_clashing_columns,
)

_RNG = random.Random(1)
FIRST = generate_text(_RNG, 60)
SECOND = generate_text(_RNG, 60)
LONG = generate_text(_RNG, 50_000)
VALID_ROWS = [
    (1, FIRST, "north"),
    (1, FIRST, "north"),
    (None, SECOND),
    (2, LONG, "north", "web"),
]
BLANK_ROWS = [(3, None), (4, ""), (None, None)]


@pytest.fixture
def folder_with(spark, tmp_path):
    def write_tables(**tables) -> str:
        for name, rows in tables.items():
            table(spark, rows, SCHEMAS[name]).write.parquet(
                table_path(str(tmp_path), name)
            )
        return str(tmp_path)

    return write_tables


def test_removes_injected_defects_and_preserves_clean_documents(
    spark, folder_with, byte_pair_path
):
    rng = random.Random(2)
    languages = {doc_id: rng.choice(["north", "south"]) for doc_id in range(300)}
    clean = {
        doc_id: generate_text(rng, 120, language)
        for doc_id, language in languages.items()
    }
    spam = {
        doc_id: generate_text(rng, 50).replace(" ", "$$$ ")
        for doc_id in range(300, 330)
    }
    unique_prefix = generate_text(rng, 80, languages[2]) + "!"
    defective = {
        400: "too short",
        401: generate_text(rng, 120, "west"),
        402: clean[0],
        403: apply_random_edits(rng, clean[1], 1),
        404: unique_prefix + clean[2][:400],
    }
    rows = [
        (doc_id, text, languages.get(doc_id), "web")
        for doc_id, text in (clean | spam | defective).items()
    ]
    labels = [(doc_id, int(doc_id in clean)) for doc_id in range(320)]

    pieces_df = corpus_pipeline.run(spark, folder_with(documents=rows, labels=labels))
    token_ids: dict[int, list[int]] = {}
    for piece in sorted(pieces_df.collect()):
        token_ids.setdefault(piece.doc_id, []).extend(piece.ids)
    tokenizer = Tokenizer.from_file(byte_pair_path)
    assert {
        doc_id: tokenizer.decode(token_ids[doc_id][:-1]) for doc_id in token_ids
    } == clean | {404: unique_prefix}


@pytest.mark.parametrize(
    ("stage", "survivors"),
    [
        (corpus_pipeline.keep_good_quality, VALID_ROWS),
        (corpus_pipeline.keep_known_languages, VALID_ROWS),
        (corpus_pipeline.keep_one_near_copy, VALID_ROWS[1:] + BLANK_ROWS),
        (corpus_pipeline.cut_repeated_passages, VALID_ROWS + BLANK_ROWS),
    ],
)
def test_stage_preserves_all_columns_of_edge_case_rows(
    spark, folder_with, stage, survivors
):
    input_df = with_clashing_columns(documents(spark, VALID_ROWS + BLANK_ROWS))
    result_df = stage(
        spark, input_df, folder_with(labels=[(1, 1), (None, 0), (3, None)])
    )
    assert result_df.dtypes == input_df.dtypes
    assert collect_row_counts(result_df) == collect_row_counts(
        with_clashing_columns(documents(spark, survivors))
    )


def test_span_deduplication_updates_length_and_drops_emptied_documents(spark):
    texts = [FIRST, f"é{FIRST}", FIRST[:70]]
    input_df = documents(
        spark,
        [(doc_id, text, None, None, len(text)) for doc_id, text in enumerate(texts)],
    )
    deduped_df = corpus_pipeline.cut_repeated_passages(spark, input_df, "unused")
    assert dict(deduped_df.select("text", "n_chars").collect()) == {
        FIRST: len(FIRST),
        "é": 1,
    }


def test_packing_stage_includes_all_edge_case_rows(spark):
    input_df = with_clashing_columns(documents(spark, VALID_ROWS + BLANK_ROWS))
    first_pieces_df = corpus_pipeline.pack_sequences(spark, input_df, "unused").where(
        "piece = 0"
    )
    assert collect_row_counts(first_pieces_df.select("doc_id")) == Counter(
        row[:1] for row in VALID_ROWS + BLANK_ROWS
    )


def test_empty_corpus_returns_no_rows(spark, folder_with):
    assert (
        corpus_pipeline.run(spark, folder_with(documents=[], labels=[])).collect() == []
    )
