"""Tests that sequence packing preserves tokens, respects capacity and leaves little padding."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spendmart.llm import queries
from spendmart.llm.packing import (
    assemble_sequences,
    solve_subset_sum,
    pack_documents,
    plan_bins,
)
from spendmart.llm.token_ids import TextEncoder, read_tokenizer_json, get_tokenizer_path
from tests.compare import collect_row_counts
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

many_examples = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_reference_tokenizer(vocabulary):
    rng = random.Random(1)
    fragments = [*"   \n\t\u00a0\u2003\x85aé世😀1'.,Z", "the", "'s", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(2000)
    ] + EDGE_CASE_TEXTS
    ids, offsets = TextEncoder(
        read_tokenizer_json(get_tokenizer_path(vocabulary))
    ).encode(pa.array(texts))
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@many_examples
@given(st.lists(st.integers(1, 30), max_size=9), st.integers(0, 70))
def test_subset_sum_solution_is_optimal(lengths, capacity):
    solution = solve_subset_sum(Counter(lengths), capacity)
    sums = (
        sum(subset)
        for n in range(len(lengths) + 1)
        for subset in combinations(lengths, n)
    )
    assert solution <= Counter(lengths)
    assert sum(solution.elements()) == max(total for total in sums if total <= capacity)


@many_examples
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_bin_plan_assigns_each_piece_once_at_any_corpus_size(histogram):
    assigned_counts = Counter()
    for pattern, n_bins in plan_bins(histogram, 40):
        assert sum(pattern.elements()) <= 40
        assigned_counts.update(
            {length: count * n_bins for length, count in pattern.items()}
        )
    assert assigned_counts == histogram


def test_minimum_slack_needs_fewer_bins_than_greedy_best_fit():
    # Best-fit decreasing would put 5 and 4 in the same bin and need a third bin.
    assert sum(n_bins for _, n_bins in plan_bins({5: 1, 4: 1, 3: 3, 2: 1}, 10)) == 2


def test_documents_round_trip_through_packed_sequences(
    spark, many_slices, byte_pair_path
):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        generate_text(rng, 20_000),
    ]
    texts += [generate_text(rng, rng.randrange(30)) for _ in range(100)]
    input_df = with_clashing_columns(documents(spark, list(enumerate(texts))))
    pieces_df = pack_documents(input_df, byte_pair_path, capacity=64)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    assert max(len(sequence.ids) for sequence in sequences.values()) == 64

    tokenizer = Tokenizer.from_file(byte_pair_path)
    pieces = sorted(pieces_df.collect())
    for doc_id, text in enumerate(texts):
        doc_pieces = [row for row in pieces if row.doc_id == doc_id]
        chunks = [
            sequences[row.sequence_id].ids[row.offset :][: row.length]
            for row in doc_pieces
        ]
        assert sum(chunks, []) == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            0,
        ]
        assert all(len(chunk) == 64 for chunk in chunks[1:])
        starts = accumulate(map(len, chunks[:-1]), initial=0)
        assert [(row.piece, row.start) for row in doc_pieces] == list(enumerate(starts))
        assert [row.ids_crc32 for row in doc_pieces] == [
            zlib.crc32(np.array(chunk, "<u4")) for chunk in chunks
        ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, byte_pair_path):
    rows = [(1, " a a"), (1, " a a"), (None, " a a"), (None, None), (2, " b b")]
    pieces_df = pack_documents(documents(spark, rows), byte_pair_path, capacity=7).drop(
        "ids"
    )
    assert collect_row_counts(pieces_df.select("doc_id", "length")) == Counter(
        [(1, 3), (1, 3), (None, 3), (None, 1), (2, 3)]
    )
    repacked_df = pack_documents(
        documents(spark, rows[::-1], n_parts=3), byte_pair_path, capacity=7
    )
    assert collect_row_counts(repacked_df.drop("ids")) == collect_row_counts(pieces_df)
    assert pack_documents(documents(spark, []), byte_pair_path).collect() == []


def test_sample_corpus_packs_within_one_sequence_of_lower_bound(spark, medium_dir):
    sizes_df = (
        queries.packed_pieces(spark, medium_dir).groupBy("sequence_id").sum("length")
    )
    sizes = [size for _, size in sizes_df.collect()]
    assert max(sizes) == 2048
    assert len(sizes) <= -(-sum(sizes) // 2048) + 1
