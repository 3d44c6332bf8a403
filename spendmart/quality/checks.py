"""Data quality checks on DataFrames. Most return violations, so an empty result is a pass."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    col,
    collect_set,
    count,
    explode,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spendmart.functions.dates import build_time, date_literal, time_literal
from spendmart.functions.money import TOTAL_TYPE
from spendmart.operators.lookups import sparse_lookup_join
from spendmart.operators.membership import any_not_in, filter_unmatched
from spendmart.operators.unions import tagged_union
from spendmart.sources.scratch import materialize

PASS, WARN, ERROR = "pass", "warn", "error"

MIN_NOT_NULL_PROPORTION = 0.99
MAX_AGE = timedelta(days=7)


def has_negative_cost() -> Column:
    """Return a predicate for staged rows with a negative cost."""
    return col("ad_cost") < 0


def has_future_date(today: date | None = None) -> Column:
    """Return a predicate for staged rows dated after ``today`` (default: the current UTC date)."""
    return col("ad_date") > date_literal(today or build_time().date())


def not_null_proportion(column: str, weight: str | None = None) -> Column:
    """Return an aggregate for a column's non-null proportion, which is null for empty input.

    ``weight`` names a column holding the number of source rows that each row represents.
    """
    if weight:
        return try_divide(
            F.sum(isnotnull(column).cast("int") * col(weight)), F.sum(weight)
        )
    return try_divide(count(column), count("*"))


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the column named in ``column_name``."""
    null_columns = array(*(when(col(column).isNull(), column) for column in columns))
    return df.withColumn("column_name", explode(null_columns)).dropna(
        subset="column_name"
    )


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate non-null values, with counts in ``n_records``."""
    duplicates = check_no_duplicates(df.dropna(subset=column), [column])
    return duplicates.withColumnRenamed("num_records", "n_records")


def check_no_duplicates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate composite keys, with counts in ``num_records``. Nulls compare as equal."""
    counts = df.groupBy(*keys).agg(count("*").alias("num_records"))
    return counts.where(col("num_records") > 1)


def find_duplicate_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the stored rows that share a key hash. For other rows, only the hash is shuffled.

    The result includes every duplicate, so :func:`check_no_duplicates` gives the same output on
    it as on the full input.
    """
    hashed = df.withColumn("_hash", xxhash64(*keys))
    duplicate_hashes = materialize(
        check_unique(hashed, "_hash").select("_hash"), "shared-hashes"
    )
    return sparse_lookup_join(hashed, duplicate_hashes, ["_hash"], "semi").drop("_hash")


def check_accepted_values(
    df: DataFrame, column: str, accepted: Collection
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted``, with counts in ``n_records``."""
    violations = df.where(col(column).isNotNull() & ~col(column).isin(*accepted))
    return violations.groupBy(col(column).alias("value")).agg(
        count("*").alias("n_records")
    )


def check_expected_platforms(
    df: DataFrame, column: str, expected: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return the ``missing`` and ``extra`` platform names, overall or grouped by ``keys``.

    Null names are ignored: they are not reported as extra and do not mask a missing name.
    """
    name = col("platform_name")
    actual = df.select(*keys, col(column).alias("platform_name")).distinct()
    # Collect only expected names, so the set size is bounded by the expected list.
    seen = collect_set(when(name.isin(*expected), name))
    missing = actual.groupBy(*keys).agg(
        array_except(lit(list(expected)), seen).alias("names")
    )
    violations = {
        "missing": missing.select(*keys, explode("names").alias("platform_name")),
        "extra": actual.where(~name.isin(*expected)),
    }
    return tagged_union(violations, "validation_type").select(
        *keys, "validation_type", name
    )


def check_relationships(
    child: DataFrame, column: str, parent: DataFrame, parent_key: str | None = None
) -> DataFrame:
    """Return child rows whose non-null key has no parent; ``parent_key`` defaults to ``column``."""
    return filter_unmatched(
        child, column, parent.select(col(parent_key or column).alias(column))
    )


def find_orphaned_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each fact row once per orphaned foreign key, with the key named in ``column_name``."""
    orphans = {
        key: check_relationships(fact, key, parent)
        for key, parent in dimensions.items()
    }
    return tagged_union(orphans, "column_name")


def check_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row with the count of fact rows that have orphaned keys and a pass/warn status."""
    orphan_count = count("*")
    return any_not_in(fact, dimensions).agg(
        orphan_count.alias("invalid_foreign_keys"), _warn_if(orphan_count > 0)
    )


def check_not_null_proportion(
    df: DataFrame,
    columns: Sequence[str],
    min_proportion: float = MIN_NOT_NULL_PROPORTION,
) -> DataFrame:
    """Return the columns whose non-null proportion is below ``min_proportion``.

    All columns are checked in a single scan. Empty input passes.
    """
    column_stats = [
        struct(
            lit(column).alias("column_name"),
            count("*").alias("n_rows"),
            count(column).alias("n_filled"),
            not_null_proportion(column).alias("proportion"),
        )
        for column in columns
    ]
    stats_df = df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
    return stats_df.where(col("proportion") < min_proportion)


def check_recency(
    df: DataFrame,
    column: str,
    max_age: timedelta = MAX_AGE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one row with a column's latest timestamp, the freshness threshold and a status.

    A relation with no non-null timestamps passes.
    """
    most_recent = F.max(column)
    threshold = time_literal(build_time(as_of) - max_age)
    return df.agg(
        most_recent.alias("most_recent"),
        threshold.alias("threshold"),
        _warn_if(most_recent < threshold),
    )


def check_negative_costs(staged: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count of negative costs for each staged feed that has any."""
    violations = tagged_union(_select_column("ad_cost", staged), "tbl").where(
        has_negative_cost()
    )
    return violations.groupBy("tbl").agg(count("*").alias("count_negative"))


def check_future_dates(
    staged: Mapping[str, DataFrame], today: date | None = None
) -> DataFrame:
    """Return the latest date and count of rows dated after ``today``, per affected staged feed."""
    violations = tagged_union(_select_column("ad_date", staged), "tbl").where(
        has_future_date(today)
    )
    return violations.groupBy("tbl").agg(
        F.max("ad_date").alias("max_future_date"),
        count("*").alias("count_future_records"),
    )


def check_range(
    df: DataFrame, bounds: Mapping[str, tuple[int | Decimal, int | Decimal]]
) -> DataFrame:
    """Return one row per out-of-range value, with its ``column_name`` and ``value``.

    Bounds are inclusive, and nulls pass.
    """
    violation_exprs = [
        when(
            ~col(column).between(low, high),
            struct(
                lit(column).alias("column_name"),
                col(column).cast(TOTAL_TYPE).alias("value"),
            ),
        )
        for column, (low, high) in bounds.items()
    ]
    violations = df.withColumn("violation", explode(array(*violation_exprs)))
    return violations.where(col("violation").isNotNull()).select(
        *df.columns, "violation.*"
    )


def _select_column(
    column: str, relations: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    return {name: df.select(column) for name, df in relations.items()}


def _warn_if(condition: Column) -> Column:
    return when(condition, WARN).otherwise(PASS).alias("status")
