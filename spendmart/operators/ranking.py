"""Ranking operators that avoid shuffling an entire group or table to a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, row_number, spark_partition_id

from spendmart.sources.literals import literal_table
from spendmart.sources.scratch import materialize

SLICE = "_slice"


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based ``position`` column.

    For ``n`` below 1000, Spark limits each key to ``n`` rows per task before the shuffle, so large
    groups do not cause skew.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per key in the given sort order."""
    return top_n_per_key(df, keys, order_by, 1).drop("position")


def assign_range_slices(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Split rows into roughly equal range partitions and add the ascending ID as ``SLICE``.

    Range boundaries are sampled, so materialize any derived result before reading it twice.
    """
    return df.repartitionByRange(*order_by).withColumn(SLICE, spark_partition_id())


def rank_globally(
    df: DataFrame, order_by: Sequence[Column], amount: Column
) -> DataFrame:
    """Compute a global row number and running total of ``amount``. The order must have no ties.

    Adds ``position`` (1-based), ``running_amount``, and the constants ``overall_rows`` and
    ``overall_amount``. Each range partition is ranked in its own task, then offset by the totals
    of preceding partitions. One row is collected per shuffle partition, regardless of input size.
    """
    partitioned_df = materialize(assign_range_slices(df, order_by), "slices")
    totals_df = partitioned_df.groupBy(SLICE).agg(
        F.count("*").alias("_rows_before"), F.sum(amount).alias("_amount_before")
    )
    partition_totals = sorted(totals_df.collect())
    row_offsets = list(
        accumulate((count for _, count, _ in partition_totals), initial=0)
    )
    amount_offsets = list(
        accumulate((total or 0 for _, _, total in partition_totals), initial=0)
    )
    offsets_df = literal_table(
        df.sparkSession,
        zip((row[SLICE] for row in partition_totals), row_offsets, amount_offsets),
        totals_df.schema,
    )

    window = (
        Window.partitionBy(SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(broadcast(offsets_df), SLICE).select(
        *df.columns,
        (col("_rows_before") + row_number().over(window)).alias("position"),
        (col("_amount_before") + F.sum(amount).over(window)).alias("running_amount"),
        lit(row_offsets[-1]).cast("bigint").alias("overall_rows"),
        lit(amount_offsets[-1]).alias("overall_amount"),
    )
