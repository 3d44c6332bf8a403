"""Filtering on columns that are expensive to compute."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, isnotnull


def filter_without_pushdown(rows: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like ``where``, but prevent predicate pushdown.

    A predicate on a computed column, such as a parsed JSON field, cannot be pushed into the scan.
    Pushdown would only make Spark evaluate the column twice, in the filter and in the projection.
    The ``explode`` generator acts as an optimization barrier.
    """
    return (
        rows.withColumn("_keep", explode(array(condition))).where("_keep").drop("_keep")
    )


def having_values(rows: DataFrame, *columns: str) -> DataFrame:
    """Return rows where all the given payload fields are non-null."""
    return filter_without_pushdown(rows, reduce(and_, map(isnotnull, columns)))
