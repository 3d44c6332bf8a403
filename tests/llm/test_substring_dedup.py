"""Tests for suffix arrays and substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendmart.llm import queries, substring_dedup, suffix_arrays
from spendmart.llm.substring_dedup import remove_duplicate_substrings
from spendmart.llm.suffix_arrays import compute_lcp_array, suffix_array
from spendmart.llm.tables import read_corpus_table
from tests.compare import get_formatted_plan
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def assert_matches_brute_force(spark, rows, min_bytes=50, **options):
    deduplicated = remove_duplicate_substrings(
        documents(spark, rows), min_bytes=min_bytes, **options
    ).collect()
    actual = [
        (r.doc_id, r.text, tuple(r.removed_spans), bytes(r.kept_bytes or b""))
        for r in deduplicated
    ]
    reference = brute_force.remove_duplicate_spans(rows, min_bytes)
    expected = [
        (*row, tuple(spans), kept_bytes)
        for row, (spans, kept_bytes) in zip(rows, reference)
    ]
    assert Counter(actual) == Counter(expected)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.sampled_from([b"\0", b"\0" * 9, b"a", b"ab" * 9, b"\xff"]), max_size=40)
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    data = b"".join(parts)
    text = np.frombuffer(data, np.uint8)
    order = suffix_array(text)
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    suffixes = [data[start:] for start in order]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *suffixes], suffixes)
    ]
    assert compute_lcp_array(text, order, 21).tolist() == [
        min(length, 21) for length in lcp_lengths
    ]


@pytest.mark.parametrize("depth", [6, 12, 24, 50])
def test_depth_limited_suffix_and_lcp_arrays_match_brute_force(monkeypatch, depth):
    monkeypatch.setattr(suffix_arrays, "_LANES_AT_ONCE", 3)
    rng = random.Random(depth)
    parts = [b"\0", b"\0" * 30, b"a", b"ab" * 30, b"\xff"]
    for n_parts in range(120):
        data = b"".join(rng.choices(parts, k=n_parts % 40))
        text = np.frombuffer(data, np.uint8)
        order = suffix_array(text, depth)
        prefixes = [data[start : start + depth] for start in order]
        assert prefixes == sorted(
            data[start : start + depth] for start in range(len(data))
        )
        lcp_lengths = [
            len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
        ]
        assert compute_lcp_array(text, order, depth).tolist() == lcp_lengths


@pytest.mark.parametrize("shard_bytes", [2000, 1 << 20])
def test_duplicates_and_edge_cases_match_brute_force_across_shard_sizes(
    spark, monkeypatch, shard_bytes
):
    monkeypatch.setattr(substring_dedup, "MANY_OCCURRENCES", 30)
    rng = random.Random(1)
    rare, common, boilerplate = (generate_text(rng, 30, "south") for _ in range(3))
    texts = [
        *[
            rare,
            apply_random_edits(rng, rare, 2),
            apply_random_edits(rng, rare, 3),
            *[common] * 12,
            *EDGE_CASE_TEXTS * 2,
        ],
        *(
            f"{generate_text(rng, 9)} {boilerplate[rng.randrange(20) :]} {generate_text(rng, 9)}"
            for _ in range(60)
        ),
        *(generate_text(rng, 40) for _ in range(20)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -20))
    id_edge_cases = [
        (None, rare),
        (None, None),
        (2**63 - 1, rare + "!"),
        (5, common),
        *rows[:30],
    ]
    assert_matches_brute_force(spark, rows + id_edge_cases, shard_bytes=shard_bytes)


@pytest.mark.parametrize("min_bytes", [8, 19])
def test_low_entropy_texts_match_brute_force(spark, min_bytes):
    rng = random.Random(min_bytes)
    texts = (
        "".join(rng.choices("\0a", [3, 1], k=rng.randrange(90))) for _ in range(150)
    )
    assert_matches_brute_force(
        spark, list(enumerate(texts)), min_bytes, shard_bytes=300
    )


def test_removes_only_full_window_matches_with_earlier_documents(spark):
    text = generate_text(random.Random(2), 40)
    rows = [
        (1, text[:49]),
        (2, text[49:99]),
        (3, text[:60]),
        (4, text[49:99]),
        (5, text[99:] * 2),
    ]
    spans = remove_duplicate_substrings(documents(spark, rows)).select(
        "doc_id", "removed_spans"
    )
    assert dict(spans.collect()) == {1: [], 2: [], 3: [], 4: [(0, 50)], 5: []}


def test_handles_text_much_longer_than_shard_size(spark):
    long_text = random.Random(3).randbytes(1_200_000).hex()
    rows = [
        (1, long_text[-70:]),
        (2, long_text),
        (3, "x" + long_text[1_000_000:1_000_100]),
    ]
    spans = remove_duplicate_substrings(documents(spark, rows)).select(
        "doc_id", "removed_spans"
    )
    assert dict(spans.collect()) == {1: [], 2: [(2_399_930, 2_400_000)], 3: [(1, 101)]}


def test_whole_characters_option_preserves_valid_utf8(spark):
    # The two-byte characters on either side of the repeated run share one byte across both texts.
    df = documents(spark, [(1, "é" + "x" * 50 + "é"), (2, "aĩ" + "x" * 50 + "èb")])
    for whole_characters, expected in ((False, b"a\xc4\xa8b"), (True, b"ab")):
        deduplicated = remove_duplicate_substrings(
            df, whole_characters=whole_characters
        ).where("doc_id = 2")
        assert deduplicated.first().kept_bytes == expected


def test_handles_column_name_collisions_nulls_and_empty_input(spark):
    df = with_clashing_columns(documents(spark, [(1, None, "north")]))
    assert remove_duplicate_substrings(df).collect() == [(*df.first(), [], None)]
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_deduplicates_sample_corpus_with_single_text_shuffle(spark, medium_dir):
    rows = (
        read_corpus_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = {
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in zip(
            rows, brute_force.remove_duplicate_spans(rows, 50)
        )
        for size in [len((text or "").encode())]
    }
    result = queries.repeated_passages(spark, medium_dir)
    assert {row[:5] for row in result.collect()} == expected
    assert (
        get_formatted_plan(result).partition("Initial Plan")[0].count("Scan parquet")
        == 1
    )
