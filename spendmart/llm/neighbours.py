"""Approximate nearest neighbour search by cosine similarity, using multi-index hashing.

Each vector is given a binary code and assigned to one block of bounded size. Query blocks are
cogrouped with index blocks. Within each pair, a query retrieves all codes within its Hamming
radius, and those candidates are reranked by exact cosine similarity.

No single radius suits both dense and sparse regions, so a cheap first pass finds k initial
neighbours per query, and a second pass uses a radius that contains any closer vector with high
probability. Recall therefore does not drop as the table grows or loses structure; only cost rises.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    mode,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
)

from spendmart.llm.arrays import to_binary_array, flatten_bytes, flatten_lists
from spendmart.llm.binary_codes import BinaryCoder, MultiIndex
from spendmart.llm.frames import get_shuffle_partitions, repartition_and_group
from spendmart.operators.ranking import top_n_per_key
from spendmart.sources.scratch import materialize

_MATCH_SCHEMA = "query_id bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class VectorIndex:
    """A materialized table of ``vec_id``, ``vector`` and ``code``, and the coder that built it."""

    coder: BinaryCoder
    rows: DataFrame


def build_index(
    vectors: DataFrame,
    *,
    n_substrings: int = 20,
    substring_bits: int = 12,
    sample_rows: int = 4096,
    seed: int = 0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> VectorIndex:
    """Encode all valid rows, using rotations fitted on at most ``sample_rows`` of them.

    A row is dropped if its id is null, or if its vector is null, is all zeros, contains a null or
    non-finite value, or does not have the most common dimension. Rows are deduplicated by id,
    keeping the lexicographically smallest vector.
    """
    if not (n_substrings >= 1 and 1 <= substring_bits <= 16):
        raise ValueError("a code needs at least one substring, of 1 to 16 bits")
    valid_df = materialize(
        _filter_valid_vectors(vectors, id_column, vector_column), "vectors"
    )
    dimension = valid_df.agg(mode(size("vector"), deterministic=True)).first()[0] or 1
    # Prefilter by hash so that each partition does not return a full sample of its own.
    sample_key = pmod(xxhash64(lit(seed), "vec_id"), max(valid_df.count(), 1))
    sampled_df = valid_df.where(
        (size("vector") == dimension) & (sample_key < sample_rows)
    )
    sample = sampled_df.orderBy(sample_key, "vec_id").take(sample_rows)
    scaled, norms = _scale_vectors(
        np.array([row.vector for row in sample]).reshape(-1, dimension)
    )
    coder = BinaryCoder.fit(scaled / norms[:, None], n_substrings, substring_bits, seed)
    return VectorIndex(coder, materialize(_with_binary_codes(valid_df, coder), "index"))


def find_nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    *,
    recall: float = 0.98,
    block_bytes: int = 32 << 20,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top k as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    ``recall`` is the target probability that a true neighbour lies within the search radius. Ranks
    start at 1. Scores are exact double-precision cosine similarities, with ties broken by the
    smaller id. The row with the query's own id is excluded; if there are fewer than k candidates,
    all are returned. Queries are validated as in :func:`build_index`, and invalid ones produce no
    rows. Empty input gives empty output, and other input columns are ignored.
    """
    if k < 1 or not 0 < recall < 1:
        raise ValueError("k must be at least 1, and recall between 0 and 1")
    encoded_df = materialize(
        _with_binary_codes(
            _filter_valid_vectors(queries, id_column, vector_column), index.coder
        ),
        "queries",
    )
    n_blocks = _count_blocks(index, encoded_df.count(), block_bytes)

    def search_top_k(queries_df: DataFrame) -> DataFrame:
        matches_df = _search(index, queries_df, n_blocks, k)
        return top_n_per_key(
            matches_df, ["query_id"], [desc("score"), col("vec_id")], k
        )

    first_pass_df = search_top_k(encoded_df.withColumn("radius", lit(None).cast("int")))
    kth_score_df = first_pass_df.where(col("position") == k).select(
        col("query_id").alias("vec_id"), "score"
    )
    radius = _hamming_radius(coalesce("score", lit(-1.0)), index.coder.n_bits, recall)
    neighbours_df = search_top_k(
        encoded_df.join(kth_score_df, "vec_id", "left").withColumn("radius", radius)
    )
    return neighbours_df.select(
        "query_id", col("position").alias("rank"), "vec_id", "score"
    )


def _hamming_radius(cosine: Column, n_bits: int, recall: float) -> Column:
    """Return the Hamming radius that achieves ``recall`` at the given cosine similarity.

    Each bit of two vectors' codes differs with probability angle / pi, almost independently.
    """
    flip_prob = acos(least(greatest(cosine, lit(-1.0)), lit(1.0))) / math.pi
    margin = NormalDist().inv_cdf(recall) * sqrt(n_bits * flip_prob * (1 - flip_prob))
    return ceil(n_bits * flip_prob + margin).cast("int")


def _filter_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    typed_df = vectors.select(
        col(id_column).cast("bigint").alias("vec_id"),
        col(vector_column).cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < math.inf)
    is_nonzero = exists("vector", lambda value: value != 0)
    valid_df = typed_df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _with_binary_codes(valid_df: DataFrame, coder: BinaryCoder) -> DataFrame:
    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            codes = coder.encode(
                _scale_vectors(flatten_lists(vectors)[0].reshape(-1, coder.dimension))[
                    0
                ]
            )
            offsets = np.arange(len(codes) + 1) * 2 * coder.n_substrings
            yield to_binary_array(codes.view(np.uint8).ravel(), offsets)

    return valid_df.where(size("vector") == coder.dimension).withColumn(
        "code", encode("vector")
    )


def _scale_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and their norms, scaled losslessly by powers of two to avoid overflow."""
    exponents = np.frexp(np.abs(vectors).max(1, initial=0, keepdims=True))[1]
    scaled = np.ldexp(vectors, -exponents)
    return scaled, np.sqrt((scaled * scaled).sum(1))


def _count_blocks(
    index: VectorIndex, n_queries: int, block_bytes: int
) -> dict[str, int]:
    """Choose the fewest blocks that fit in memory, as each side is shuffled per block of the other.

    The index is split further to use idle tasks, as long as each block still fills its hash tables.
    """
    block_rows = max(block_bytes // (8 * index.coder.dimension), 1)
    n_rows = index.rows.count()
    n_query_blocks = n_queries // block_rows + 1
    n_parallel_blocks = min(
        get_shuffle_partitions(index.rows) // n_query_blocks,
        n_rows >> index.coder.substring_bits,
    )
    return {
        "index_block": max(n_rows // block_rows + 1, n_parallel_blocks),
        "query_block": n_query_blocks,
    }


def _search(
    index: VectorIndex, queries: DataFrame, n_blocks: dict[str, int], k: int
) -> DataFrame:
    """Return the top k matches from each index block for each query."""
    coder = index.coder

    def group_by_tile(
        df: DataFrame, block_column: str, other_column: str
    ) -> GroupedData:
        block_id = pmod(xxhash64("vec_id"), n_blocks[block_column]).cast("int")
        other_block_ids = explode(sequence(lit(0), lit(n_blocks[other_column] - 1)))
        replicated_df = df.withColumn(block_column, block_id).withColumn(
            other_column, other_block_ids
        )
        return repartition_and_group(replicated_df, *n_blocks)

    index_tiles = group_by_tile(index.rows, "index_block", "query_block")
    return index_tiles.cogroup(
        group_by_tile(queries, "query_block", "index_block")
    ).applyInArrow(
        lambda index_rows, query_rows: _search_tile(index_rows, query_rows, coder, k),
        _MATCH_SCHEMA,
    )


def _search_tile(
    index_rows: pa.Table, query_rows: pa.Table, coder: BinaryCoder, k: int
) -> pa.Table:
    """Return each query's top k among rows that share a code substring or lie within its radius.

    The second pass therefore sees every first-pass candidate and never returns fewer matches.
    """

    def unpack(table: pa.Table) -> tuple[np.ndarray, ...]:
        vectors = flatten_lists(table["vector"])[0].reshape(-1, coder.dimension)
        codes = (
            flatten_bytes(table["code"])[0].view("<u2").reshape(-1, coder.n_substrings)
        )
        return np.asarray(table["vec_id"]), codes, *_scale_vectors(vectors)

    ids, codes, vectors, norms = unpack(index_rows)
    hash_tables = MultiIndex(codes, coder.substring_bits)
    matches = [(ids[:0], ids[:0], norms[:0])]
    radii = query_rows["radius"].to_pylist()
    for radius, query_id, code, vector, norm in zip(radii, *unpack(query_rows)):
        candidates = hash_tables.probe(code, coder.n_substrings - 1)
        if radius is not None:
            candidates = np.union1d(candidates, hash_tables.within(code, radius))
        candidates = candidates[ids[candidates] != query_id]
        # Unlike a matrix product, a row-wise sum gives identical vectors exactly equal scores.
        scores = (vectors[candidates] * vector).sum(1) / (norms[candidates] * norm)
        top_k = np.lexsort((ids[candidates], -scores))[:k]
        matches.append(
            (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
        )
    return pa.table(
        list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
    )
