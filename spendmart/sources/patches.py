"""Merge-on-read patches: upserts and deletes stored alongside a large base table.

A change record has the table's columns, its patch ``_version``, and a ``_gone`` tombstone flag.
Tombstones populate only the key columns. A key's latest change replaces all of its base rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, lit
from pyspark.sql.types import BooleanType, IntegerType, StructField, StructType

from spendmart.operators.lookups import (
    materialize_exact_matches,
    flag_candidate_matches,
    lookup_join,
    sparse_lookup_join,
)
from spendmart.operators.ranking import first_per_key
from spendmart.sources.scratch import materialize

IS_NEW = "is_new"


def change_schema(schema: StructType) -> StructType:
    """Return the table schema extended with the change metadata columns."""
    metadata_fields = StructField("_version", IntegerType()), StructField(
        "_gone", BooleanType()
    )
    return StructType([*schema, *metadata_fields])


def build_changes(
    df: DataFrame,
    deletes: DataFrame | None,
    keys: Sequence[str],
    schema: StructType,
    version: int,
) -> DataFrame:
    """Build upserts from ``df``, cast to ``schema``, and tombstones for the keys in ``deletes``."""
    changes = df.select(*(col(field.name).cast(field.dataType) for field in schema))
    changes = changes.withColumns({"_version": lit(version), "_gone": lit(False)})
    if deletes is None:
        return changes
    tombstones = deletes.select(
        *keys, lit(version).alias("_version"), lit(True).alias("_gone")
    )
    return changes.unionByName(tombstones, allowMissingColumns=True)


def get_latest_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change per key. Each window partition holds at most one row per patch."""
    return first_per_key(changes, keys, [desc("_version")])


def apply_changes(df: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Apply upserts and deletes to ``df`` without shuffling unchanged rows."""
    unchanged_df = sparse_lookup_join(
        df, changes.select(*keys), keys, "anti", recurring=True
    )
    upserts_df = get_latest_changes(changes, keys).where(~col("_gone"))
    return unchanged_df.select(*df.columns).union(upserts_df.select(*df.columns))


def get_current_matches(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], lookup: DataFrame
) -> DataFrame:
    """Return the rows of :func:`apply_changes` that match a row in ``lookup``.

    Filtering for matches before dropping superseded versions avoids joining all changed keys
    against the full table.
    """
    versions = df.unionByName(changes, allowMissingColumns=True)
    matches = materialize_exact_matches(
        versions.select(*df.columns, "_version", "_gone"), lookup
    )
    if set(lookup.columns) <= set(keys):
        # A lookup on key columns alone returns every version of each matched key.
        changes = matches.where(isnotnull("_version"))
    latest = changes.groupBy(*keys).agg(F.max("_version").alias("_latest"))
    is_current = col("_version").eqNullSafe(col("_latest")) & ~col("_gone").eqNullSafe(
        True
    )
    return (
        lookup_join(matches, latest, keys, recurring=True)
        .where(is_current)
        .select(*df.columns)
    )


def get_current_flagged_matches(
    df: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    lookups: Mapping[str, DataFrame],
    version: int,
) -> DataFrame:
    """Return ``flag_candidate_matches`` for the patched table, scanning ``df`` only once.

    ``IS_NEW`` flags the rows written by the given patch version.
    """
    versions = df.unionByName(changes, allowMissingColumns=True)
    matches = flag_candidate_matches(
        versions.where(~col("_gone").eqNullSafe(True)), lookups
    )
    latest = changes.groupBy(*keys).agg(F.max("_version").alias("_latest"))
    return (
        lookup_join(materialize(matches, "matches"), latest, keys, recurring=True)
        .where(col("_version").eqNullSafe(col("_latest")))
        .select(
            *df.columns, *lookups, col("_version").eqNullSafe(version).alias(IS_NEW)
        )
    )


def apply_changes_sql(
    base: str, changes: str, keys: Sequence[str], columns: Sequence[str]
) -> str:
    """Build view SQL equivalent to :func:`apply_changes` from the base and change queries."""
    key_list = ", ".join(keys)
    column_list = ", ".join(columns)
    return f"""
        SELECT {column_list} FROM ({base}) LEFT ANTI JOIN ({changes}) USING ({key_list})
        UNION ALL
        SELECT {column_list}
        FROM (SELECT *, max(_version) OVER (PARTITION BY {key_list}) AS _latest FROM ({changes}))
        WHERE _version = _latest AND NOT _gone
    """
