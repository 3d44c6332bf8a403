"""Find near-duplicate texts without an all-pairs comparison.

MinHash LSH (Broder 1997; Indyk and Motwani 1998) assigns the texts to buckets. Templated texts can
create large buckets of pairs below the threshold, so each bucket is split further by prefix
filtering on the rarest trigrams (Xiao et al. 2008), which drops no true match. The remaining
candidates are scored exactly on the full texts, so there are no false positives and few false
negatives.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendmart.functions.text import trigrams
from spendmart.operators.filters import filter_without_pushdown
from spendmart.operators.lookups import lookup_join
from spendmart.sources.scratch import materialize


@dataclass(frozen=True)
class LshConfig:
    """Settings for LSH candidate generation.

    ``miss_rate`` is the false negative rate for pairs exactly at the threshold; it is much lower
    for more similar pairs. ``tile_size`` is the approximate number of texts from one group on each
    side of the self-join in a single task.
    """

    miss_rate: float = 0.001
    tile_size: int = 1000

    def shape(self, n_texts: int, threshold: float) -> tuple[int, int]:
        """Return the number of bands and the number of hashes per band.

        Hashes per band increase with the number of texts, as random collisions would otherwise
        grow quadratically. The band count increases to keep the miss rate constant.
        """
        n_hashes = max(6, math.ceil(math.log(n_texts + 1, 5)) + 1)
        band_miss_rate = 1 - threshold**n_hashes
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        ), n_hashes


DEFAULT_LSH_CONFIG = LshConfig()


def find_similar_pairs(
    df: DataFrame,
    text_col: str,
    threshold: float,
    config: LshConfig = DEFAULT_LSH_CONFIG,
) -> DataFrame:
    """Find pairs of rows whose texts have a trigram Jaccard similarity of at least ``threshold``.

    The texts must be distinct, so deduplicate them first. Returns ``(a, b, similarity)``, where
    ``a`` and ``b`` are the full rows as structs and the text of ``a`` sorts first.
    """
    if not 0 < threshold <= 1:
        raise ValueError(f"threshold must be above 0 and at most 1, not {threshold}")
    texts = df.where(length(text_col) >= 3).select(
        xxhash64(text_col).alias("id"),
        trigrams(col(text_col)).alias("grams"),
        struct("*").alias("row"),
    )
    texts = materialize(texts, "texts")
    is_ordered = col("row_a")[text_col] < col("row_b")[text_col]
    scored_pairs = (
        generate_candidate_pairs(texts, threshold, config)
        .join(texts.toDF("id_a", "grams_a", "row_a"), "id_a")
        .join(texts.toDF("id_b", "grams_b", "row_b"), "id_b")
        .withColumn("shared", F.size(array_intersect("grams_a", "grams_b")))
        .select(
            when(is_ordered, col("row_a")).otherwise(col("row_b")).alias("a"),
            when(is_ordered, col("row_b")).otherwise(col("row_a")).alias("b"),
            _jaccard(col("shared"), F.size("grams_a"), F.size("grams_b")).alias(
                "similarity"
            ),
        )
    )
    return filter_without_pushdown(scored_pairs, col("similarity") >= threshold)


def generate_candidate_pairs(
    texts: DataFrame, threshold: float, config: LshConfig = DEFAULT_LSH_CONFIG
) -> DataFrame:
    """Return the distinct ``(id_a, id_b)`` candidate pairs for rows of ``(id, grams)``."""
    n_bands, n_hashes = config.shape(texts.count(), threshold)
    buckets = materialize(_assign_lsh_buckets(texts, n_bands, n_hashes), "buckets")
    members = _filter_pairable_members(buckets, "bucket", leads=lit(True))
    groups = materialize(_split_by_rare_grams(members, texts, threshold), "groups")
    pairable_groups = _filter_pairable_members(groups, "group", leads=col("leads"))
    return _tiled_self_join(pairable_groups, threshold, config.tile_size)


def _assign_lsh_buckets(texts: DataFrame, n_bands: int, n_hashes: int) -> DataFrame:
    """Return one ``(id, bucket)`` row per text and band, bucketed by the band's MinHash values."""
    # Hashing is CPU-heavy relative to the input size, so repartition first for full parallelism.
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_hashes = [
        F.min(xxhash64(lit(seed), "band", "gram")) for seed in range(n_hashes)
    ]
    return (
        _hashed_grams(texts.repartition(n_partitions, "id"))
        .withColumn("band", explode(sequence(lit(1), lit(n_bands))))
        .groupBy("id", "band")
        .agg(xxhash64(*min_hashes).alias("bucket"))
        .drop("band")
    )


def _split_by_rare_grams(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Split each bucket into one ``group`` per rare trigram of its members (prefix filtering).

    A matching pair always appears in the group of its rarest shared trigram, where no rarer
    trigram can add to the overlap. ``shareable`` is the resulting upper bound on the overlap. A
    text is assigned only to groups where this bound can reach the threshold, and ``leads`` is true
    only where it can do so against a text of the same size.
    """
    grams = _hashed_grams(texts)
    frequencies = materialize(grams.groupBy("gram").count(), "gram-counts")
    frequency_window = Window.partitionBy("id").orderBy(desc("count"), "gram")
    size = col("size")
    max_overlap = col("shareable")
    return (
        lookup_join(grams, frequencies, ["gram"])
        .withColumn("shareable", row_number().over(frequency_window))
        .where(max_overlap / size >= threshold)
        .join(members, "id")
        .select("id", size, xxhash64("bucket", "gram").alias("group"), max_overlap)
        .withColumn("leads", _jaccard(max_overlap, size, size) >= threshold)
    )


def _jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
    return overlap / (size_a + size_b - overlap)


def _hashed_grams(texts: DataFrame) -> DataFrame:
    grams = texts.select(
        "id", F.size("grams").alias("size"), explode("grams").alias("gram")
    )
    return grams.withColumn("gram", xxhash64("gram"))


def _filter_pairable_members(members: DataFrame, key: str, leads: Column) -> DataFrame:
    """Keep members whose ``key`` can produce a pair, adding ``n_members`` and ``n_leaders``."""
    counts = (
        members.groupBy(key)
        .agg(count("*").alias("n_members"), count_if(leads).alias("n_leaders"))
        .where((col("n_members") > 1) & (col("n_leaders") > 0))
    )
    return lookup_join(members, materialize(counts, "sizes"), [key]).dropna(
        subset="n_members"
    )


def _tiled_self_join(groups: DataFrame, threshold: float, tile_size: int) -> DataFrame:
    """Pair each ``leads`` row with the larger members of its group that could reach the threshold.

    To handle skew, both sides of a large group are split into tiles, and each pair of tiles is a
    separate join key. No pairs are dropped, and no task receives an entire large group.
    """

    def assign_tiles(
        df: DataFrame, side: str, count_col: str, other_side: str, other_count_col: str
    ) -> DataFrame:
        other_tiles = sequence(lit(0), ceil(col(other_count_col) / tile_size) - 1)
        return df.select(
            "group",
            *(
                col(name).alias(f"{name}_{side}")
                for name in ("id", "size", "shareable")
            ),
            pmod("id", ceil(col(count_col) / tile_size)).alias(f"tile_{side}"),
            explode(other_tiles).alias(f"tile_{other_side}"),
        )

    left_df = assign_tiles(groups.where("leads"), "a", "n_leaders", "b", "n_members")
    right_df = assign_tiles(groups, "b", "n_members", "a", "n_leaders")
    is_smaller = array("size_a", "id_a") < array("size_b", "id_b")
    upper_bound = _jaccard(
        least("shareable_a", "shareable_b"), col("size_a"), col("size_b")
    )
    return (
        left_df.join(right_df, ["group", "tile_a", "tile_b"])
        .where(is_smaller & (upper_bound >= threshold))
        .select("id_a", "id_b")
        .distinct()
    )
