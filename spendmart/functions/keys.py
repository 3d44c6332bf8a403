"""Deterministic hash keys. They depend only on the input values, so are stable across builds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, concat_ws, lit, md5

# The separator and null placeholder match the key format of existing spend marts.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: Column) -> Column:
    """Return the hex MD5 of the columns as strings. Never null: nulls hash as a placeholder."""
    string_cols = [
        coalesce(column.cast("string"), lit(NULL_KEY_PART)) for column in columns
    ]
    return md5(concat_ws(KEY_SEPARATOR, *string_cols))


def nullable_key(first: Column, second: Column) -> Column:
    """Return the hex MD5 of two string columns, or null if either is null."""
    return md5(concat(first, lit(KEY_SEPARATOR), second))
