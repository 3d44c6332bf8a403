"""Helpers that size shuffles and scans by row count."""

from __future__ import annotations

from itertools import pairwise
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, xxhash64

from spendmart.operators.unions import union_all

ROWS_PER_TASK = 500_000
# This many narrow rows take about 300 MB in the shuffle write buffer.
ROWS_PER_SCAN_TASK = 3_000_000

_ROWS_WORTH_A_TASK = 20_000
# The minimum support accepted by DataFrame.freqItems.
_MIN_SUPPORT = 1e-4


def spread(rows: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into enough partitions for ``n_rows``. The keys must not be skewed.

    Spark sizes partitions by compressed bytes, so narrow rows produce oversized tasks that spill.
    A later aggregation whose grouping includes ``keys`` needs no further shuffle, and its memory
    per task stays constant as the input grows.
    """
    return rows.repartition(task_count(rows, n_rows), *keys)


def task_count(rows: DataFrame, n_rows: int) -> int:
    """Return the number of partitions that :func:`spread` uses for ``n_rows``."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    min_partitions = min(cores, n_rows // _ROWS_WORTH_A_TASK + 1)
    return max(min_partitions, ceil(n_rows / ROWS_PER_TASK))


def scan_in_small_tasks(df: DataFrame, n_rows: int) -> DataFrame:
    """Scan a stored table with enough tasks to shuffle ``n_rows`` without spilling.

    Spark packs files into tasks by compressed size, and a task that writes to more than 200 shuffle
    partitions buffers all of its rows. Since every scan is parallelized across all cores, a large
    table is read as several scans over disjoint file ranges. A task still reads whole row groups.
    DataFrames that are not file-backed are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_names = sorted(uri.rpartition("/")[2] for uri in df.inputFiles())
    n_scans = min(len(file_names), ceil(n_rows / (cores * ROWS_PER_SCAN_TASK)))
    if n_scans <= 1:
        return df
    try:
        file_name = coalesce(df.metadataColumn("_metadata")["file_name"], lit(""))
    except AnalysisException:
        return df
    bounds = (file_names[len(file_names) * i // n_scans] for i in range(1, n_scans))
    below_bounds = lit(False), *(file_name < bound for bound in bounds), lit(True)
    return union_all(df.where(~start & end) for start, end in pairwise(below_bounds))


def count_values(rows: DataFrame, n_rows: int, n_distinct: int) -> DataFrame:
    """Return each distinct row of a stored table with its exact ``count``, using bounded memory.

    ``n_rows`` and ``n_distinct`` may be estimates, as they only select the strategy.
    Low-cardinality inputs and hot keys use map-side partial aggregation. All other values are
    repartitioned first, so no single task has to hold them all.
    """
    if n_distinct <= ROWS_PER_TASK:
        return rows.groupBy(*rows.columns).count()
    row_hash = xxhash64(*rows.columns)
    support = min(max(ROWS_PER_TASK / n_rows, _MIN_SUPPORT), 1.0)
    (frequent_hashes,) = (
        rows.select(row_hash.alias("hash")).freqItems(["hash"], support).first()
    )
    is_frequent = row_hash.isin(frequent_hashes)
    frequent_counts = rows.where(is_frequent).groupBy(*rows.columns).count()
    infrequent_df = spread(rows.where(~is_frequent), n_rows, *rows.columns)
    return infrequent_df.groupBy(*rows.columns).count().union(frequent_counts)
