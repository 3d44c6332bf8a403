"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from spendmart.sources.literals import literal_table
from spendmart.sources.scratch import materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_INDEX_BITS = 33
# A table of ids and counts is at least this many times smaller than its source texts.
_NARROW_PARTITION_DIVISOR = 32


def wrap_rows(rows: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name clashes; add ``extra_columns``."""
    return rows.select(struct("*").alias("row"), *_alias_columns(extra_columns))


def unwrap_rows(wrapped_df: DataFrame, **results: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``results``, replacing input columns of the same name."""
    names = wrapped_df.schema["row"].dataType.names
    inputs = {name: col("row")[name] for name in names if name.lower() not in results}
    return wrapped_df.select(*_alias_columns(inputs), *_alias_columns(results))


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_and_group(rows: DataFrame, *keys: str) -> GroupedData:
    """Group with a fixed partition count so Spark cannot coalesce small but costly partitions."""
    return rows.repartition(get_shuffle_partitions(rows), *keys).groupBy(*keys)


def materialize_narrow(rows: DataFrame, label: str) -> DataFrame:
    """Coalesce and materialize ids and counts, since shuffle partitions are sized for texts."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return materialize(
        rows.coalesce(
            max(n_cores, get_shuffle_partitions(rows) // _NARROW_PARTITION_DIVISOR)
        ),
        label,
    )


def add_row_numbers(rows: DataFrame, order_by: Sequence[str]) -> tuple[DataFrame, int]:
    """Add a consecutive, zero-based ``row_number`` in ``order_by`` order, and count the rows.

    The rows are sorted with a single range shuffle and materialized. Each partition's row indices
    are then offset by the number of preceding rows. Only one count per partition is collected.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_index = monotonically_increasing_id() % (1 << _ROW_INDEX_BITS)
    indexed_df = materialize(
        sorted_df.withColumns({"_slice": spark_partition_id(), "_place": row_index}),
        "numbered",
    )
    partition_sizes = dict(sorted(indexed_df.groupBy("_slice").count().collect()))
    offsets_df = literal_table(
        rows.sparkSession,
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0)),
        "_slice int, _before bigint",
    )
    numbered_df = indexed_df.join(broadcast(offsets_df), "_slice").select(
        *rows.columns, (col("_before") + col("_place")).alias("row_number")
    )
    return numbered_df, sum(partition_sizes.values())


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
