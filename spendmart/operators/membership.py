"""Find rows whose keys are missing from another relation, regardless of size or skew.

Spark plans a plain ``NOT IN`` as a broadcast of the whole subquery, and several combined with
``OR`` as nested loop joins. Neither plan scales to a dimension with billions of keys.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, isnotnull, isnull, lit

from spendmart.operators.lookups import lookup_join
from spendmart.sources.scratch import materialize

ANY_NOT_IN = "_any_not_in"


def filter_unmatched(df: DataFrame, column: str, lookup_df: DataFrame) -> DataFrame:
    """Return rows whose non-null ``column`` has no match in the same column of ``lookup_df``."""
    joined_df = lookup_join(
        df.dropna(subset=column), _materialize_keys(lookup_df, column), [column]
    )
    return joined_df.where(is_unmatched(column)).select(*df.columns)


def any_not_in(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Return each row once if at least one ``column NOT IN lookup`` predicate is true.

    Follows SQL null semantics: the predicate is always true for an empty lookup, even for a null
    value. Otherwise, it is never true if the value is null or the lookup contains a null.
    """
    return look_up_keys(df, lookups).where(ANY_NOT_IN).select(*df.columns)


def look_up_keys(df: DataFrame, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Look up several columns in one pass, adding ``ANY_NOT_IN`` and :func:`is_unmatched` flags."""
    is_missing = lit(False)
    for column, lookup_df in lookups.items():
        keys_df = _materialize_keys(lookup_df, column)
        df = lookup_join(df, keys_df, [column])
        # Evaluates to null rather than false when the lookup is empty.
        has_null = keys_df.agg(bool_or(isnull(column))).scalar()
        is_missing |= has_null.isNull() | (is_unmatched(column) & ~has_null)
    return df.withColumn(ANY_NOT_IN, is_missing)


def is_unmatched(column: str) -> Column:
    """Return a predicate that is true if ``column`` is non-null and its lookup found no match."""
    return isnotnull(column) & isnull(_found_column_name(column))


def _materialize_keys(df: DataFrame, column: str) -> DataFrame:
    keys_df = materialize(df.select(column).distinct(), "keys")
    return keys_df.withColumn(_found_column_name(column), lit(True))


def _found_column_name(column: str) -> str:
    return f"_found_{column}"
