"""Lookup joins that tolerate heavy skew, such as a third of rows having the same or a null key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from spendmart.sources.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
# Every broadcast passes through the driver, so per-batch broadcasts need a lower limit.
MAX_RECURRING_BROADCAST_ROWS = 50_000
MIN_HOT_KEY_ROWS = 100_000
MAX_KEYS_IN_PLACE = 1000
# Minimum target size of a salt bucket, as a fraction of all hot-key rows.
SMALLEST_SHARE = 1e-6
# Maximum Bloom filter size in 64-bit words; additional keys only raise the false positive rate.
MAX_FILTER_WORDS = 16_000_000

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4
_WORDS_PER_BLOCK = 16
_SUSPECT = "_is_suspect"


def can_broadcast(n_rows: int, *, recurring: bool = False) -> bool:
    """Return whether ``n_rows`` narrow rows can be broadcast once, or per batch if ``recurring``."""
    if recurring and n_rows > MAX_RECURRING_BROADCAST_ROWS:
        return False
    return n_rows <= MAX_BROADCAST_ROWS


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    recurring: bool = False,
) -> DataFrame:
    """Left, inner, semi or anti join to a materialized lookup table with one narrow row per key.

    The lookup is broadcast if its row count is small enough. Otherwise, rows with the hottest keys
    are broadcast-joined to the matching subset of the lookup. The remaining rows are shuffled, with
    any other hot keys salted. Spark's built-in skew handling relies on compressed size, so it
    misses large numbers of identical rows and serves only as a fallback here.
    """
    keys = list(keys)
    if can_broadcast(lookup_df.count(), recurring=recurring):
        return rows.join(broadcast(lookup_df), keys, how)

    key_hash = _key_hash(rows, keys)
    counts_df = rows.groupBy(key_hash.alias("_key_hash")).count()
    hot_keys_df = materialize(
        counts_df.where(col("count") >= MIN_HOT_KEY_ROWS), "hot-keys"
    )
    top_keys = hot_keys_df.orderBy(desc("count")).take(MAX_KEYS_IN_PLACE)
    is_top_key = key_hash.isin([hash_value for hash_value, _ in top_keys])
    top_joined_df = rows.where(is_top_key).join(
        broadcast(lookup_df.where(is_top_key)), keys, how
    )
    if len(top_keys) < MAX_KEYS_IN_PLACE:
        # Without the hint, Spark might still broadcast the lookup based on its compressed size.
        right_df = lookup_df.hint("merge") if recurring else lookup_df
        return (
            rows.where(~is_top_key).join(right_df, keys, how).unionByName(top_joined_df)
        )
    return _salted_join(
        rows.where(~is_top_key), lookup_df, keys, how, hot_keys_df
    ).unionByName(top_joined_df)


def sparse_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    recurring: bool = False,
) -> DataFrame:
    """Run a :func:`lookup_join` optimized for wide rows with a low match rate.

    If the lookup is too large to broadcast, a bounded-size Bloom filter is built from its keys.
    Only rows that pass the filter are shuffled for the exact join.
    """
    n_keys = lookup_df.count()
    if can_broadcast(n_keys, recurring=recurring):
        return rows.join(broadcast(lookup_df), list(keys), how)

    flagged_df = _flag_bloom_matches(rows, lookup_df, keys, n_keys)
    candidates_df = flagged_df.where(_SUSPECT).drop(_SUSPECT)
    joined_df = lookup_join(candidates_df, lookup_df, keys, how, recurring=recurring)
    if how in ("inner", "semi"):
        return joined_df
    unmatched_df = flagged_df.where(~col(_SUSPECT)).drop(_SUSPECT)
    return joined_df.unionByName(unmatched_df, allowMissingColumns=True)


def prefilter_matches(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return all rows matching ``keys_df`` without shuffling them. May include false positives."""
    n_keys = keys_df.count()
    if can_broadcast(n_keys, recurring=True):
        return rows.join(broadcast(keys_df), keys_df.columns, "semi")
    return (
        _flag_bloom_matches(rows, keys_df, keys_df.columns, n_keys)
        .where(_SUSPECT)
        .drop(_SUSPECT)
    )


def flag_candidate_matches(
    rows: DataFrame, key_dfs: Mapping[str, DataFrame]
) -> DataFrame:
    """Filter like :func:`prefilter_matches` against several tables of distinct keys in one pass.

    Each candidate row is returned once, with a flag column named after each table that is true if
    the row may match that table.
    """
    flagged_df = rows
    for flag_col, keys_df in key_dfs.items():
        n_keys = keys_df.count()
        if can_broadcast(n_keys, recurring=True):
            broadcast_df = broadcast(keys_df.withColumn(_SUSPECT, lit(True)))
            flagged_df = flagged_df.join(broadcast_df, keys_df.columns, "left")
        else:
            flagged_df = _flag_bloom_matches(
                flagged_df, keys_df, keys_df.columns, n_keys
            )
        flagged_df = flagged_df.withColumnRenamed(_SUSPECT, flag_col)
    return flagged_df.where(reduce(or_, map(col, key_dfs))).select(
        *rows.columns, *key_dfs
    )


def materialize_exact_matches(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Materialize the rows matching ``keys_df`` to scratch storage, scanning the input once."""
    candidates_df = materialize(prefilter_matches(rows, keys_df), "matches")
    if can_broadcast(keys_df.count(), recurring=True):
        return candidates_df
    matched_df = lookup_join(
        candidates_df, keys_df, keys_df.columns, "semi", recurring=True
    )
    return materialize(matched_df, "matches")


def _flag_bloom_matches(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], n_keys: int
) -> DataFrame:
    """Flag rows that pass a Bloom filter built from the lookup keys.

    Filter words are broadcast in blocks, which halves the size compared with one row per word.
    """
    key_hash = _key_hash(rows, keys)
    word_idx = pmod(key_hash, min(n_keys // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS))
    block = floor(word_idx / _WORDS_PER_BLOCK)
    slot = (word_idx % _WORDS_PER_BLOCK).cast("int")
    shifts = (
        pmod(xxhash64(key_hash, lit(n)), 64).cast("int") for n in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), shift) for shift in shifts
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)

    masks_df = lookup_df.select(
        block.alias("_block"), slot.alias("slot"), key_mask.alias("bits")
    )
    words = (expr(f"bit_or(if(slot = {n}, bits, 0))") for n in range(_WORDS_PER_BLOCK))
    bloom_df = materialize(
        masks_df.groupBy("_block").agg(array(*words).alias("_words")), "filter"
    )
    joined_df = rows.join(broadcast(bloom_df), block == col("_block"), "left")
    is_candidate = get("_words", slot).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined_df.withColumn(_SUSPECT, is_candidate).drop(*bloom_df.columns)


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the join keys consistently on both sides, even if their types differ in width."""
    return xxhash64(*(col(key).cast(rows.schema[key].dataType) for key in keys))


def _salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot_keys_df: DataFrame,
) -> DataFrame:
    """Join with hot keys split into salt buckets, replicating the lookup row for each bucket.

    Fewer than 1 / SMALLEST_SHARE keys can need multiple buckets, which bounds the broadcast size.
    """
    total = hot_keys_df.agg(F.sum("count")).first()[0]
    salt_factor = ceil(
        col("count") / max(MIN_HOT_KEY_ROWS, total * SMALLEST_SHARE)
    ).cast("int")
    factors_df = broadcast(
        hot_keys_df.where(salt_factor > 1).select(
            "_key_hash", salt_factor.alias("_n_parts")
        )
    )
    has_hot_key = _key_hash(rows, keys) == col("_key_hash")
    n_buckets = coalesce("_n_parts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(factors_df, has_hot_key, "left")
            .withColumn("_part", salt)
            .drop(*factors_df.columns)
        )

    # Salt by input partition ID, which spreads identical rows and is stable across task retries.
    salted_df = add_salt(rows, spark_partition_id() % n_buckets)
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), n_buckets - 1)))
    return salted_df.join(replicated_df, [*keys, "_part"], how).drop("_part")
