"""Deterministically shuffle a table into shards using only DataFrame operations.

Rows are numbered once. A keyed Feistel network then permutes the numbers, and a row's shard and
slot are the remainder and quotient of its new position. Since the network is invertible, a
reader can compute which row is in any slot without a lookup table.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from spendmart.llm.frames import wrap_rows, add_row_numbers, unwrap_rows


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers from 0 to ``size - 1``.

    The network's domain size is the smallest perfect square that is at least ``size``. An
    out-of-range output is permuted again until it is in range. This is cycle walking; see
    Black and Rogaway, "Ciphers with Arbitrary Finite Domains".
    """

    size: int
    seed: int = 0
    layers: int = 8

    def forward(self, row_number: Column) -> Column:
        """Map a row number to its shuffled position."""

        def forward_round(
            left: Column, right: Column, key: Column
        ) -> tuple[Column, Column]:
            return right, pmod(left + self._noise(key, right), self._side)

        return self._walk(row_number, forward_round, range(self.layers))

    def backward(self, position: Column) -> Column:
        """Map a shuffled position back to its row number."""

        def inverse_round(
            left: Column, right: Column, key: Column
        ) -> tuple[Column, Column]:
            return pmod(right - self._noise(key, left), self._side), left

        return self._walk(position, inverse_round, range(self.layers)[::-1])

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size, 1) - 1) + 1

    def _noise(self, key: Column, half: Column) -> Column:
        return pmod(xxhash64(lit(self.seed).cast("bigint"), key, half), self._side)

    def _walk(self, start: Column, round_fn: Callable, round_keys: range) -> Column:
        def apply_round(value: Column, key: Column) -> Column:
            left, right = round_fn(
                _integer_divide(value, self._side), value % self._side, key
            )
            return left * self._side + right

        def permute(value: Column) -> Column:
            return aggregate(lit(list(round_keys)), value, apply_round)

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(permute(value))

        def cycle_walk(value: Column) -> Column:
            # No out-of-range value is visited twice, so their count bounds the number of steps.
            steps = array_repeat(value, self._side**2 - self.size)
            return when(value < self.size, value).otherwise(
                aggregate(steps, value, permute_if_out_of_range)
            )

        return aggregate(
            lit(list(round_keys)), start.cast("bigint"), apply_round, cycle_walk
        )


def assign_shards(
    df: DataFrame,
    n_shards: int,
    *,
    seed: int = 0,
    order_by: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Row numbers follow ``order_by``. Slots are contiguous from 0, and shard row counts differ by at
    most one. The result depends only on the rows and the seed, not on the input partitioning.

    Null keys sort first, and ties are broken by a hash of the whole row, which also spreads a
    skewed key over many tasks. Duplicate rows each get a slot. Other columns pass through
    unchanged, including null, empty or very long values. Empty input gives an empty result, and
    input columns with the same names as the output columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = wrap_rows(df, key=struct(*order_by))
    numbered, n_rows = add_row_numbers(
        keyed.withColumn("content", xxhash64(to_json("row"))), ["key", "content"]
    )
    position = FeistelPermutation(n_rows, seed).forward(col("row_number"))
    return unwrap_rows(
        numbered.withColumn("position", position),
        row_number=col("row_number"),
        shard=(col("position") % n_shards).cast("int"),
        slot=_integer_divide(col("position"), n_shards),
    )


def row_number_at(
    shard: Column, slot: Column, size: int, n_shards: int, seed: int = 0
) -> Column:
    """Return the row number that :func:`assign_shards` assigns to a slot, given ``size`` rows."""
    return FeistelPermutation(size, seed).backward(
        slot.cast("bigint") * n_shards + shard
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet directory, partitioned by shard.

    Multiple tasks write each shard. Reading its files in name order yields its rows in slot order.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
