"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute each text's MinHash signature: the minima of many universal hash functions over its
   shingles. Texts with identical shingle sets collapse into one node.
2. Assign nodes that match on an entire signature band to the same LSH bucket.
3. Verify full signatures within each bucket. The resulting connected components are *clusters*.
4. Confirm matches on the full shingle sets within each cluster. Their components are the result.

A text is therefore shuffled only if its signature resembles another, and only for one cluster.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    substring,
    to_json,
    xxhash64,
)

from spendmart.llm.arrays import (
    flatten_bytes,
    lengths_to_offsets,
    iter_chunk_slices,
    concat_ranges,
)
from spendmart.llm.frames import wrap_rows, unwrap_rows, materialize_narrow
from spendmart.llm.linking import build_group_edges
from spendmart.llm.shingles import compute_shingle_sets
from spendmart.llm.stars import star_components
from spendmart.operators.lookups import lookup_join, sparse_lookup_join
from spendmart.operators.ranking import first_per_key
from spendmart.sources.scratch import materialize, materialize_result

_CHUNK_BYTES = 1 << 19
_SHINGLE_BATCH_SIZE = 512
# Signature agreement may be this many standard deviations below that of a pair at the threshold.
_VERIFICATION_MARGIN = 5
# Row join key: the id cast to a null-safe string, and the hash of the text.
_ROW_KEY = ("id_key", "text_hash")
_SKETCH_SCHEMA = "doc_id bigint, text_hash bigint, n_shingles bigint, digest binary, signature binary"


@dataclass(frozen=True)
class MinHashConfig:
    """Shingle size, similarity threshold and LSH parameters for near-duplicate detection.

    With the default 48 bands of 6, banding and verification miss about one in a million pairs with
    a similarity of exactly 0.8. The false negative rate is far lower for more similar pairs.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 48
    band_size: int = 6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_size) < 1
            or not 0 < self.similarity <= 1
        ):
            raise ValueError(
                "sizes must be at least 1, and similarity above 0 and at most 1"
            )

    @property
    def n_hashes(self) -> int:
        return self.bands * self.band_size

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace ``text`` with its shingle set's size, digest and signature (16 bits per minimum).

        The hash functions are Dietzfelbinger's strongly universal multiply-add-shift family.
        """
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(
            2**64, size=(2, self.n_hashes, 1), dtype=np.uint64
        )

        def compute_signature(shingles: np.ndarray) -> bytes:
            keys = shingles >> np.uint64(32)
            minima = np.full(self.n_hashes, 2**64 - 1, np.uint64)
            for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
                hashes = multipliers * keys[start : start + _SHINGLE_BATCH_SIZE]
                hashes += addends
                np.minimum(minima, hashes.min(1), out=minima)
            return (minima >> np.uint64(32)).astype("<u2").tobytes()

        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], _CHUNK_BYTES):
                shingle_sets = compute_shingle_sets(
                    batch["text"][chunk_slice], self.shingle_words
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk_slice],
                        "text_hash": batch["text_hash"][chunk_slice],
                        "n_shingles": [len(shingles) for shingles in shingle_sets],
                        "digest": [
                            hashlib.sha256(shingles).digest()[:20]
                            for shingles in shingle_sets
                        ],
                        "signature": [
                            compute_signature(shingles) for shingles in shingle_sets
                        ],
                    }
                )

    def compare_signatures(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a predicate for whether signatures agree enough to warrant comparing the texts."""
        minima = flatten_bytes(signatures)[0].view("<u2").reshape(-1, self.n_hashes)
        stddev = math.sqrt(self.n_hashes * self.similarity * (1 - self.similarity))
        min_matches = self.n_hashes * self.similarity - _VERIFICATION_MARGIN * stddev
        return (
            lambda index, candidates: (minima[candidates] == minima[index]).sum(
                1, np.int32
            )
            >= min_matches
        )

    def compare_texts(self, texts: pa.Array) -> Callable[[int, np.ndarray], np.ndarray]:
        """Return a Jaccard threshold predicate over full shingle sets, using integer arithmetic."""
        shingle_sets = compute_shingle_sets(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        shingles = np.concatenate(shingle_sets)
        _, shingle_ids, doc_counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        # Only shingles in multiple texts can be in an intersection, so their count bounds its size.
        is_shared = doc_counts[shingle_ids] > 1
        shingle_ids, offsets = (
            shingle_ids[is_shared],
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes)],
        )
        n_shared = np.diff(offsets)
        threshold = Fraction(self.similarity).limit_denominator(1_000_000)

        def is_similar(index: int, candidates: np.ndarray) -> np.ndarray:
            def meets_threshold(intersection: np.ndarray) -> np.ndarray:
                union = sizes[index] + sizes[candidates] - intersection
                return (
                    intersection * threshold.denominator >= union * threshold.numerator
                )

            intersection = np.minimum(n_shared[index], n_shared[candidates])
            can_match = meets_threshold(intersection)
            starts = offsets[candidates[can_match]]
            lengths = n_shared[candidates[can_match]]
            has_shingle = np.zeros(len(doc_counts), bool)
            has_shingle[shingle_ids[offsets[index] : offsets[index + 1]]] = True
            hits = has_shingle[shingle_ids[concat_ranges(starts, lengths)]]
            intersection[can_match] = np.add.reduceat(
                hits, lengths_to_offsets(lengths)[:-1], dtype=np.int64
            )
            return meets_threshold(intersection)

        return is_similar


def find_near_duplicate_groups(
    documents: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and the row is kept if
    that is its own id. The similarity threshold is inclusive. Shingles are compared by 64-bit
    fingerprints.

    A text that is null or has no words has no shingles and no matches. Rows are matched by text,
    so duplicate rows get identical results. A null id is the smallest only if its group has no
    other id. Empty input gives empty output, and other input columns are ignored.
    """
    keyed_df = _with_row_key(documents, id_column, text_column)
    return _assign_duplicate_groups(keyed_df, minhash).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame,
    minhash: MinHashConfig = MinHashConfig(),
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicate_groups` keeps, with all their columns.

    Exactly one row per group is retained, even if several share the smallest id.
    """
    keyed_df = _with_row_key(documents, id_column, text_column)
    grouped_df = _assign_duplicate_groups(keyed_df, minhash).where(
        col("group").isNotNull()
    )
    # Find the keys of rows to drop and of rows that need a tie-break within their group.
    key_counts_df = grouped_df.groupBy("group", "kept", *_ROW_KEY).count()
    tied_groups_df = (
        grouped_df.where("kept").groupBy("group").count().where(col("count") > 1)
    )
    tied_keys_df = key_counts_df.where("kept").join(tied_groups_df, "group", "semi")
    flagged_keys_df = materialize_narrow(
        key_counts_df.where(~col("kept")).unionByName(tied_keys_df), "notes"
    )

    deduplicated_df = sparse_lookup_join(
        keyed_df, flagged_keys_df, _ROW_KEY, "anti"
    ).select("row")
    if not flagged_keys_df.where("kept").isEmpty():
        tied_df = sparse_lookup_join(
            keyed_df, flagged_keys_df.where("kept"), _ROW_KEY, "inner"
        )
        resolved_df = first_per_key(tied_df, ["group"], [xxhash64(to_json("row"))])
        deduplicated_df = deduplicated_df.unionByName(resolved_df.select("row"))
    return unwrap_rows(deduplicated_df)


def _with_row_key(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    doc_id = col(id_column).cast("bigint")
    text = col(text_column).cast("binary")
    return _with_id_key(
        wrap_rows(documents, doc_id=doc_id, text=text, text_hash=xxhash64(text))
    )


def _with_id_key(df: DataFrame) -> DataFrame:
    return df.withColumn("id_key", coalesce(col("doc_id").cast("string"), lit("")))


def _assign_duplicate_groups(keyed_df: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Materialize each row's key and results. ``group`` is null for rows with no duplicates."""

    def compute_groups() -> DataFrame:
        sketches_df = _sketch_rows(keyed_df, minhash)
        is_node = (col("n_shingles") > 0) & (col("number") == col("node"))
        components_df = _find_node_components(
            sketches_df.where(is_node), keyed_df, minhash
        )
        grouped_df = lookup_join(sketches_df, components_df, ["node"]).select(
            *_ROW_KEY,
            "doc_id",
            "n_shingles",
            coalesce("component", "first_copy").alias("group"),
        )
        min_ids_df = (
            grouped_df.dropna(subset="group")
            .groupBy("group")
            .agg(F.min("doc_id").alias("least"))
        )
        component_id = coalesce("least", "doc_id")
        return lookup_join(
            grouped_df, materialize_narrow(min_ids_df, "leaders"), ["group"]
        ).withColumns(
            {
                "component_id": component_id,
                "kept": col("doc_id").eqNullSafe(component_id),
            }
        )

    return materialize_result(keyed_df.sparkSession, compute_groups, "groups")


def _sketch_rows(keyed_df: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Sketch and number each row. ``node`` is the smallest ``number`` with the same shingle set."""
    raw_sketches_df = keyed_df.select("doc_id", "text_hash", "text").mapInArrow(
        minhash.sketch, _SKETCH_SCHEMA
    )
    numbered_df = raw_sketches_df.withColumn("number", monotonically_increasing_id())
    sketches_df = _with_id_key(materialize(numbered_df, "sketches"))
    duplicates_df = (
        sketches_df.where(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(F.min("number").alias("first_copy"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    joined_df = sparse_lookup_join(
        sketches_df, materialize_narrow(duplicates_df, "copies"), ["digest"]
    )
    return joined_df.withColumn("node", coalesce("first_copy", "number"))


def _find_node_components(
    nodes_df: DataFrame, keyed_df: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Return ``(node, component)`` for each node with a confirmed match."""
    buckets_df = materialize_narrow(_find_shared_buckets(nodes_df, minhash), "buckets")
    candidates_df = sparse_lookup_join(nodes_df, buckets_df, ["node"], "inner")
    signatures_df = candidates_df.withColumn("group", explode("groups")).select(
        "group", "node", "centrality", col("signature").alias("payload")
    )
    clusters_df = star_components(
        build_group_edges(signatures_df, minhash.compare_signatures)
    )

    clustered_df = lookup_join(candidates_df, clusters_df, ["node"], "inner").select(
        *_ROW_KEY, col("component").alias("group"), "node", "centrality"
    )
    texts_df = sparse_lookup_join(
        keyed_df, materialize(clustered_df, "clusters"), _ROW_KEY, "inner"
    ).select("group", "node", "centrality", col("text").alias("payload"))
    return star_components(
        build_group_edges(texts_df.distinct(), minhash.compare_texts)
    )


def _find_shared_buckets(nodes_df: DataFrame, minhash: MinHashConfig) -> DataFrame:
    """Return the nodes that share a bucket, with those buckets (at most one per band) as ``groups``.

    Near duplicates collide in most bands, so buckets with identical members are deduplicated. A
    node's ``centrality`` increases with the sizes of its buckets.
    """
    band_bytes = 2 * minhash.band_size
    band_hashes = (
        xxhash64(lit(band), substring("signature", band * band_bytes + 1, band_bytes))
        for band in range(minhash.bands)
    )
    node_buckets_df = nodes_df.select(
        "node", explode(array(*band_hashes)).alias("group")
    )
    shared_buckets_df = (
        node_buckets_df.groupBy("group")
        .agg(count("*").alias("size"), bit_xor(xxhash64("node")).alias("roster"))
        .where(col("size") > 1)
        .groupBy("roster", "size")
        .agg(F.min("group").alias("group"), F.sum("size").alias("weight"))
        .select("group", "weight")
    )
    return (
        sparse_lookup_join(
            node_buckets_df,
            materialize_narrow(shared_buckets_df, "shared"),
            ["group"],
            "inner",
        )
        .groupBy("node")
        .agg(collect_list("group").alias("groups"), F.sum("weight").alias("centrality"))
    )
