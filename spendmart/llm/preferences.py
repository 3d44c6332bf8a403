"""Format conversation pairs for preference training.

The common prefix of the chosen and rejected conversations is rendered once as the prompt. The
remaining turns on each side form its completion, with a loss mask marking the tokens to train on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    lit,
    make_valid_utf8,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
)

from spendmart.llm.arrays import to_list_array, lengths_to_offsets, concat_ranges
from spendmart.llm.token_ids import TextEncoder, read_tokenizer_json
from spendmart.operators.lookups import lookup_join
from spendmart.sources.scratch import materialize

SIDES = ("chosen", "rejected")
SECTIONS = ("prompt", *SIDES)

_TOKENIZE_BATCH_SIZE = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role`` + role + ``after_role`` + text + ``end_of_turn``."""

    before_role: str = "<|"
    after_role: str = "|>\n"
    end_of_turn: str = "<|endoftext|>"
    learned_role: str = "assistant"
    unknown_role: str = "unknown"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_path: str,
    template: ChatTemplate = ChatTemplate(),
    *,
    id_column: str = "conv_id",
    turns_per_row: int = 1024,
) -> DataFrame:
    """Match chosen and rejected conversations by id and format them as preference pairs.

    Both inputs need ``id_column``, ``turn``, ``role`` and ``text``. The prompt ends before
    ``fork_turn``, the first turn number at which the sides differ. Returns the id, ``part``,
    ``fork_turn``, ``trainable`` (both completions have a ``learned_role`` turn), the texts
    ``prompt``, ``chosen`` and ``rejected`` with their ``_ids`` columns, and the loss masks
    ``chosen_mask`` and ``rejected_mask``, which are 1 on the text and end marker of
    ``learned_role`` turns. Special token strings inside a turn are tokenized as plain text. To
    bound row size, a new ``part`` starts every ``turns_per_row`` turn numbers.

    Identical conversations have only a prompt and a null ``fork_turn``; an unmatched conversation
    has only a completion. Null text defaults to an empty string, a null role to ``unknown_role``,
    and a null turn number to -1. Rows are deduplicated, and distinct rows with the same turn number
    are ordered by role and text. Rows with a null id cannot be paired and are dropped. Empty inputs
    return an empty result, and other input columns are ignored.
    """
    turns = _prepare_turns(chosen, "chosen", id_column, template).unionByName(
        _prepare_turns(rejected, "rejected", id_column, template)
    )
    turns_with_fork = lookup_join(
        turns, materialize(_find_fork_turns(turns, template), "forks"), ["pair"]
    )
    section = when(col("turn") >= col("fork_turn"), col("side")).otherwise("prompt")
    part = call_function("div", col("turn"), lit(turns_per_row)).alias("part")

    def collect_section(name: str) -> Column:
        section_turns = collect_set(
            when(section == name, struct("turn", "role", "text"))
        )
        return transform(
            sort_array(section_turns), lambda turn: _build_turn_segments(turn, template)
        ).alias(name)

    def render_section(name: str) -> Column:
        def render_turn(turn: Column) -> Column:
            return concat(turn["header"], turn["text"], lit(template.end_of_turn))

        return concat_ws("", transform(name, render_turn)).alias(name)

    tokenize = _tokenizer(read_tokenizer_json(tokenizer_path), template.end_of_turn)
    tokens = {name: col("tokens")[idx] for idx, name in enumerate(SECTIONS)}
    return (
        turns_with_fork.where((section != "prompt") | (col("side") == "chosen"))
        .groupBy("pair", part, "fork_turn", "trainable")
        .agg(*map(collect_section, SECTIONS))
        .withColumn("tokens", tokenize(array(*SECTIONS)))
        .select(
            col("pair").alias(id_column),
            "part",
            "fork_turn",
            "trainable",
            *map(render_section, SECTIONS),
            *(tokens[name]["ids"].alias(f"{name}_ids") for name in SECTIONS),
            *(tokens[name]["mask"].alias(f"{name}_mask") for name in SIDES),
        )
    )


def _prepare_turns(
    df: DataFrame, side: str, id_column: str, template: ChatTemplate
) -> DataFrame:
    return df.where(col(id_column).isNotNull()).select(
        col(id_column).alias("pair"),
        lit(side).alias("side"),
        coalesce(col("turn").cast("bigint"), lit(-1)).alias("turn"),
        coalesce(make_valid_utf8("role"), lit(template.unknown_role)).alias("role"),
        coalesce(make_valid_utf8("text"), lit("")).alias("text"),
    )


def _find_fork_turns(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Compute ``fork_turn`` and ``trainable`` per pair by partial aggregation of turn hashes."""
    is_learned_role = (col("role") == template.learned_role).alias("learned")
    digest = unhex(sha2(to_json(struct("role", "text")), 256))
    side_flags = turns.groupBy("pair", "turn", is_learned_role, digest).agg(
        *(bool_or(col("side") == side).alias(side) for side in SIDES)
    )
    fork_turn = F.min(when(col("chosen") != col("rejected"), col("turn")))
    chosen_trainable, rejected_trainable = (
        F.max(when(col(side) & col("learned"), col("turn"))) >= fork_turn
        for side in SIDES
    )
    trainable = coalesce(chosen_trainable & rejected_trainable, lit(False))
    return side_flags.groupBy("pair").agg(
        fork_turn.alias("fork_turn"), trainable.alias("trainable")
    )


def _build_turn_segments(turn: Column, template: ChatTemplate) -> Column:
    header = concat(lit(template.before_role), turn["role"], lit(template.after_role))
    is_learned_role = turn["role"] == template.learned_role
    return struct(
        header.alias("header"),
        turn["text"].alias("text"),
        is_learned_role.alias("learned"),
    )


def _tokenizer(tokenizer_json: str, end_of_turn: str) -> Callable[[Column], Column]:
    """Build a UDF that returns each section's ids and loss mask. Tokens never span segments."""
    end_ids, _ = TextEncoder(tokenizer_json).encode(pa.array([end_of_turn]))

    @arrow_udf("array<struct<ids: array<int>, mask: array<tinyint>>>")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(
                tokenizer_json, special_tokens_as_text=True
            )
            for start in range(0, len(batch), _TOKENIZE_BATCH_SIZE):
                yield _tokenize_rows(
                    batch[start : start + _TOKENIZE_BATCH_SIZE], encoder, end_ids
                )

    return tokenize


def _tokenize_rows(
    rows: pa.Array, encoder: TextEncoder, end_ids: np.ndarray
) -> pa.Array:
    sections = rows.flatten()
    headers, texts, is_learned_role = sections.flatten().flatten()
    n_turns = len(texts)
    is_learned_role = np.asarray(is_learned_role)
    ids, offsets = encoder.encode(pa.concat_arrays([headers, texts]))
    # Each turn uses three segments of ``ids``: its header, its text, and the shared end marker.
    ids, offsets = np.append(ids, end_ids), np.append(offsets, len(ids) + len(end_ids))
    turn_idx = np.arange(n_turns)
    segments = np.column_stack(
        (turn_idx, n_turns + turn_idx, np.full(n_turns, 2 * n_turns))
    ).ravel()
    lengths = np.diff(offsets)[segments]
    mask = (
        np.column_stack((np.zeros(n_turns, np.int8), is_learned_role, is_learned_role))
        .ravel()
        .repeat(lengths)
    )
    bounds = lengths_to_offsets(lengths)[
        3 * lengths_to_offsets(np.asarray(sections.value_lengths()))
    ]
    tokens = pa.StructArray.from_arrays(
        [
            to_list_array(ids[concat_ranges(offsets[segments], lengths)], bounds),
            to_list_array(mask, bounds),
        ],
        ["ids", "mask"],
    )
    return to_list_array(tokens, lengths_to_offsets(np.asarray(rows.value_lengths())))
