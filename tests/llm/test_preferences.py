"""Tests for preference pair prompts, completions and loss masks. All chat turns are synthetic."""

from __future__ import annotations

from itertools import compress

import pytest
from tokenizers import Tokenizer

from spendmart.llm.preferences import SECTIONS, ChatTemplate, format_preferences
from spendmart.llm.tables import SCHEMAS
from tests.llm.samples import table, with_clashing_columns

SHORT_TEMPLATE = ChatTemplate(
    before_role="[", after_role="]", end_of_turn=";", learned_role="bot"
)


@pytest.fixture(scope="module")
def tokenizer(byte_pair_path) -> Tokenizer:
    return Tokenizer.from_file(byte_pair_path)


@pytest.fixture
def formatted(spark, byte_pair_path):
    def format_and_collect(
        chosen, rejected, template=SHORT_TEMPLATE, **options
    ) -> list:
        input_dfs = (
            table(spark, rows, SCHEMAS["conversations"]) for rows in (chosen, rejected)
        )
        input_dfs = map(with_clashing_columns, input_dfs)
        return sorted(
            format_preferences(
                *input_dfs, byte_pair_path, template, **options
            ).collect()
        )

    return format_and_collect


def make_chat_rows(conv_id: int, *texts: str) -> list[tuple]:
    return [
        (conv_id, turn, "bot" if turn % 2 else "me", text)
        for turn, text in enumerate(texts)
    ]


def sections(row) -> tuple:
    return row.fork_turn, row.trainable, row.prompt, row.chosen, row.rejected


def test_prompt_is_longest_common_prefix_of_turns(formatted):
    pairs = {
        1: (["q", "a", "r", "good"], ["q", "a", "r", "bad"]),
        2: (["q", "good", "same"], ["q", "Good", "same"]),
        3: (["q", "a"], ["q", "a"]),
        4: (["q", "a"], ["q"]),
        5: (["q", "a"], ["other", "a"]),
        6: ([], ["q"]),
    }
    chosen, rejected = (
        [
            turn
            for conv_id in pairs
            for turn in make_chat_rows(conv_id, *pairs[conv_id][side])
        ]
        for side in (0, 1)
    )
    assert list(map(sections, formatted(chosen, rejected))) == [
        (3, True, "[me]q;[bot]a;[me]r;", "[bot]good;", "[bot]bad;"),
        (1, True, "[me]q;", "[bot]good;[me]same;", "[bot]Good;[me]same;"),
        (None, False, "[me]q;[bot]a;", "", ""),
        (1, False, "[me]q;", "[bot]a;", ""),
        (0, True, "", "[me]q;[bot]a;", "[me]other;[bot]a;"),
        (0, False, "", "", "[me]q;"),
    ]


def test_loss_masks_cover_exactly_responses_and_end_of_turn_tokens(
    formatted, tokenizer
):
    long_response = "word é 😀 " * 20_000
    end_token = "<|endoftext|>"
    chosen = make_chat_rows(
        1, "hello", "shared", "go on", f"spelled {end_token}", "more?", long_response
    )
    rejected = make_chat_rows(1, "hello", "shared", "go on", "")
    (row,) = formatted(chosen, rejected, ChatTemplate(learned_role="bot"))

    def decode_ids(ids) -> str:
        return tokenizer.decode(list(ids), skip_special_tokens=False)

    assert all(decode_ids(row[f"{name}_ids"]) == row[name] for name in SECTIONS)
    assert len(row.chosen_mask) == len(row.chosen_ids)
    target_text = decode_ids(compress(row.chosen_ids, row.chosen_mask))
    assert target_text == f"spelled {end_token}{end_token}{long_response}{end_token}"
    # The completion has three turns; a literal end token in a response is encoded as plain text.
    assert row.chosen_ids.count(tokenizer.token_to_id(end_token)) == 3
    assert row.rejected_mask == [0] * (len(row.rejected_ids) - 1) + [1]


def test_handles_nulls_duplicates_and_tied_turn_numbers(formatted):
    shared_turns = [
        (1, None, None, "x"),
        (1, 1, "me", "b"),
        (1, 1, "me", "a"),
        (None, 0, "me", "lost"),
    ]
    chosen = [*shared_turns, *shared_turns, (1, 2, "me", None), (1, 3, "bot", "yes")]
    rejected = [
        *shared_turns,
        (1, 2, "me", ""),
        (1, 3, "bot", "yes"),
        (1, 4, "bot", "late"),
    ]
    (row,) = formatted(chosen, rejected)
    expected_prompt = "[unknown]x;[me]a;[me]b;[me];[bot]yes;"
    assert sections(row)[1:] == (False, expected_prompt, "", "[bot]late;")


def test_splits_long_conversation_across_rows(formatted):
    texts = list(map(str, range(25)))
    chosen = make_chat_rows(1, *texts)
    rejected = make_chat_rows(1, *texts[:13], "no")
    (unsplit_row,) = formatted(chosen, rejected)
    split_rows = formatted(chosen, rejected, turns_per_row=10)
    assert [row.part for row in split_rows] == [0, 1, 2]
    for name in (*SECTIONS, "chosen_mask", "prompt_ids"):
        assert [value for row in split_rows for value in row[name]] == list(
            unsplit_row[name]
        )


def test_empty_input_returns_no_rows(formatted):
    assert formatted([], []) == []
