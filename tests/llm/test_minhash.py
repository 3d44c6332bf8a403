"""Tests for MinHash near-duplicate detection and its helpers against brute-force references."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from spendmart.llm import linking, queries
from spendmart.llm.linking import build_group_edges
from spendmart.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from spendmart.llm.shingles import compute_shingle_sets
from spendmart.llm.stars import star_components
from spendmart.llm.tables import read_corpus_table
from tests.brute_force import components
from tests.compare import collect_row_counts
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    table,
    with_clashing_columns,
)


def collect_groups(groups_df) -> dict[int, tuple[int, int]]:
    rows = groups_df.collect()
    assert all(row.kept == (row.doc_id == row.component_id) for row in rows)
    return {row.doc_id: (row.n_shingles, row.component_id) for row in rows}


def get_component_ids(edges) -> dict[int, int]:
    return {
        node: min(component) for component in components(edges) for node in component
    }


def test_fingerprint_counts_match_distinct_shingle_counts():
    rng = random.Random(1)
    words = [
        "a",
        "A",
        "a\0",
        "É",
        "é",
        "abcdefgh",
        "abcdefgH\0",
        "abcdefghabcdefgi",
        "\n",
        "\x0b",
    ]
    texts = [
        " ".join(rng.choices(words, k=rng.randrange(12))) for _ in range(3000)
    ] + EDGE_CASE_TEXTS
    actual = compute_shingle_sets(pa.array(texts), 3)
    expected = [brute_force.shingles(t, 3) for t in texts]
    assert list(map(len, actual)) == list(map(len, expected))
    assert len(np.unique(np.concatenate(actual))) == len(set().union(*expected))


def test_star_components_on_shuffled_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((1100, leaf) for leaf in range(1000, 1100)),
        *(tuple(rng.sample(range(2000, 2100), 2)) for _ in range(50)),
    ]
    labels = dict(
        star_components(table(spark, [*edges, (7, 7)], "a int, b int")).collect()
    )
    assert labels == get_component_ids(edges)


def test_large_groups_with_outliers_preserve_connectivity(spark, monkeypatch):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 8)
    rng = random.Random(3)
    points = [rng.choice([0, 1, rng.randrange(200)]) for _ in range(150)]
    members = [
        (node % 2, node, bytes([point]), -point) for node, point in enumerate(points)
    ]

    def make_comparator(payloads):
        values = np.array([payload[0] for payload in payloads.to_pylist()])
        return lambda index, candidates: abs(values[candidates] - values[index]) <= 6

    members_df = table(
        spark, members, "group bigint, node bigint, payload binary, centrality int"
    )
    all_edges = [
        (a, b)
        for a in range(150)
        for b in range(a + 2, 150, 2)
        if abs(points[a] - points[b]) <= 6
    ]
    edges = build_group_edges(members_df, make_comparator).collect()
    assert get_component_ids(edges) == get_component_ids(all_edges)
    assert len(edges) < len(all_edges) / 4


def test_groups_match_brute_force_on_chains_large_clusters_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr(linking, "BLOCK_ROWS", 40)
    rng = random.Random(4)
    chain = [generate_text(rng, 60)]
    base_text = generate_text(rng, 80)
    long_text = generate_text(rng, 40_000)
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    # Sharing 80 of 100 shingles exactly meets the Jaccard threshold; 79 falls below it.
    at_threshold = generate_text(rng, 103).split()
    below_threshold = generate_text(rng, 103).split()
    texts = [
        *[
            *chain,
            *EDGE_CASE_TEXTS * 2,
            long_text,
            apply_random_edits(rng, long_text, 300),
            base_text.upper(),
        ],
        *map(
            " ".join,
            (at_threshold, at_threshold[:83], below_threshold, below_threshold[:82]),
        ),
        *(apply_random_edits(rng, base_text, rng.randrange(5)) for _ in range(150)),
    ]
    rng.shuffle(texts)
    rows = list(enumerate(texts, -9))
    groups_df = find_near_duplicate_groups(
        documents(spark, rows), MinHashConfig(shingle_words=4)
    )
    assert collect_groups(groups_df) == brute_force.near_duplicate_groups(rows, 4)


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark, no_lookup_is_small):
    rng = random.Random(5)
    a, b, c, d = (generate_text(rng, 90) for _ in range(4))
    expected = [(1, a), (None, b), (7, c), (1, d), (8, None), (8, None), (None, " ")]
    duplicates = [
        (1, a),
        (2, apply_random_edits(rng, a, 1)),
        (None, b),
        (None, c),
        *[(9, c)] * 9,
    ]
    input_df = with_clashing_columns(documents(spark, expected + duplicates))
    deduped_df = drop_near_duplicates(input_df)
    assert deduped_df.columns == input_df.columns
    assert collect_row_counts(deduped_df.select("doc_id", "text", "kept")) == Counter(
        (*row, "extra") for row in expected
    )


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_corpus(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = collect_groups(queries.near_duplicates(spark, small_dir))
    assert actual == brute_force.near_duplicate_groups(rows, 4)
