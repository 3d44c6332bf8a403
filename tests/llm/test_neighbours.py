"""Tests for nearest neighbour search with multi-index hashing against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from spendmart.llm import queries
from spendmart.llm.binary_codes import BinaryCoder, MultiIndex
from spendmart.llm.neighbours import build_index, find_nearest_neighbours
from spendmart.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.samples import table, with_clashing_columns


def embeddings(spark, rows):
    return table(spark, rows, SCHEMAS["embeddings"])


def compute_recall(
    neighbours: list, vectors: np.ndarray, query_ids: range, k: int
) -> float:
    """Return recall@k after asserting that all scores are exact cosine similarities."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T - 9 * np.eye(len(unit_vectors))
    expected_scores = [similarities[row.query_id, row.vec_id] for row in neighbours]
    assert [row.score for row in neighbours] == pytest.approx(
        expected_scores, abs=1e-12
    )
    assert len(neighbours) == k * len(query_ids)
    true_pairs = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in np.argsort(-similarities[query_id])[:k]
    }
    return len(true_pairs & {(row.query_id, row.vec_id) for row in neighbours}) / len(
        true_pairs
    )


def test_radius_search_matches_brute_force_hamming_distances():
    codes = np.random.default_rng(1).integers(64, size=(3000, 4)).astype("<u2")
    index = MultiIndex(codes, substring_bits=6)
    for code in codes[:10]:
        distances = np.bitwise_count(codes ^ code).sum(1)
        for radius in range(27):
            assert np.array_equal(
                index.within(code, radius), np.flatnonzero(distances <= radius)
            )
        assert len(index.probe(code, 3)) < 0.1 * len(codes)


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(2)
    random_rotation = np.linalg.qr(rng.standard_normal((8, 8)))[0]
    sample = rng.choice([-1.0, 1.0], (12, 8)).repeat(20, axis=0) @ random_rotation
    directions = BinaryCoder.fit(sample, 2, 4, seed=0).directions
    assert directions.T @ directions == pytest.approx(np.eye(8))
    assert np.abs(sample @ directions).mean() > np.abs(sample).mean() + 0.05


@pytest.mark.parametrize("shape", ["even", "clustered", "narrow cone", "wide"])
def test_recall_across_multiple_blocks(spark, shape):
    rng = np.random.default_rng(3)
    noise = rng.standard_normal((1500, 300 if shape == "wide" else 24))
    centroids = rng.standard_normal((30, noise.shape[1]))[rng.integers(30, size=1500)]
    vectors = {"even": noise, "narrow cone": noise + 4}.get(
        shape, centroids + 0.3 * noise
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    block_bytes = 140 * vectors[0].nbytes
    neighbours_df = find_nearest_neighbours(
        build_index(df, sample_rows=500),
        df.where("vec_id < 150"),
        5,
        block_bytes=block_bytes,
    )
    assert compute_recall(neighbours_df.collect(), vectors, range(150), 5) >= 0.95


def test_handles_invalid_rows_ties_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 0]),
        (5, [3, 4]),
        (4, [3e200, 4e200]),
        (4, [9e200, 0]),
        (2, [-1e-200, 0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        *valid_rows,
        valid_rows[1],
        (3, [3, 4]),
        (None, [1, 0]),
        *enumerate(invalid_vectors, 10),
    ]
    df = with_clashing_columns(embeddings(spark, rows))
    neighbours = find_nearest_neighbours(build_index(df), df, 9).collect()
    assert sorted(row.query_id for row in neighbours) == sorted([1, 2, 3, 4, 5] * 4)
    first_query_rows = sorted(row for row in neighbours if row.query_id == 1)
    assert [row.score for row in first_query_rows] == pytest.approx([0.6, 0.6, 0.6, -1])
    assert [row.vec_id for row in first_query_rows if row.vec_id != 4] == [3, 5, 2]


def test_low_recall_target_still_returns_k_neighbours(spark):
    rng = np.random.default_rng(4)
    vectors = rng.standard_normal((40, 16)).repeat(4, axis=0) + rng.normal(
        0, 0.2, (160, 16)
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    neighbours = find_nearest_neighbours(build_index(df), df, 3, recall=0.3).collect()
    assert compute_recall(neighbours, vectors, range(160), 3) > 0.3


def test_identical_vectors_break_ties_by_smallest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(600)])
    neighbours_df = find_nearest_neighbours(
        build_index(df), df.where("vec_id = 1"), 3, block_bytes=2400
    )
    assert [row[1:3] for row in sorted(neighbours_df.collect())] == [
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_empty_index_or_queries_return_no_neighbours(spark):
    empty_df = embeddings(spark, [])
    single_row_df = embeddings(spark, [(1, [1.0])])
    assert (
        find_nearest_neighbours(build_index(empty_df), single_row_df, 5).collect() == []
    )
    assert (
        find_nearest_neighbours(build_index(single_row_df), empty_df, 5).collect() == []
    )


def test_recall_on_sample_embeddings(spark, medium_dir):
    rows = sorted(read_corpus_table(spark, medium_dir, "embeddings").collect())
    vectors = np.array([row.embedding for row in rows])
    neighbours = queries.embedding_neighbours(spark, medium_dir).collect()
    assert compute_recall(neighbours, vectors, range(0, len(rows), 50), 5) >= 0.95
