"""Audits of staged data: latest rows, column profiles and campaign id collisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_join,
    col,
    collect_list,
    count_if,
    desc,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from spendmart.functions.money import total
from spendmart.models.spend import spend_rows
from spendmart.models.staging import PAYLOAD_COLUMNS
from spendmart.operators.filters import having_values
from spendmart.operators.ranking import top_n_per_key
from spendmart.operators.spreading import count_values
from spendmart.operators.unions import union_all
from spendmart.sources.feeds import Feeds
from spendmart.sources.scratch import LARGE_DICTIONARY_OPTIONS, materialize

PROFILED_COLUMNS = ("raw_id", *PAYLOAD_COLUMNS)


def get_latest_rows(feeds: Feeds, n: int = 5) -> DataFrame:
    """Return the ``n`` most recently synced rows per feed, staged and ranked deterministically."""
    candidates = spend_rows(
        {spec: _prefilter_latest_rows(raw, n) for spec, raw in feeds.items()}
    )
    order = [
        desc(column) for column in ("synced_timestamp", "raw_id", *PAYLOAD_COLUMNS)
    ]
    return top_n_per_key(candidates, ["platform"], order, n).select(
        "platform", "position", "raw_id", "synced_timestamp", *PAYLOAD_COLUMNS
    )


def _prefilter_latest_rows(raw: DataFrame, n: int) -> DataFrame:
    """Keep rows synced at or after the ``n``-th latest row, to avoid parsing the rest.

    Return all rows if fewer than ``n`` have a sync timestamp.
    """
    synced_at = col("synced_timestamp")
    latest = raw.select(synced_at).orderBy(synced_at.desc()).limit(n)
    cutoff = latest.agg(when(F.count(synced_at) == n, F.min(synced_at))).scalar()
    return raw.where(cutoff.isNull() | (synced_at >= cutoff))


def profile_columns(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS, group_by: str = "platform"
) -> DataFrame:
    """Compute exact null and distinct counts, min, max and the most frequent value of each column.

    The input is materialized once to scratch storage. Value counts are computed separately for each
    column in its native type, and values are cast to string only in the final aggregation.
    """
    materialized = materialize(
        df.select(*dict.fromkeys([group_by, *columns])),
        "values",
        LARGE_DICTIONARY_OPTIONS,
    )
    cardinalities = (
        approx_count_distinct(xxhash64(group_by, column)) for column in columns
    )
    n_rows, *n_distinct = materialized.agg(F.count("*"), *cardinalities).first()
    value, count = col("value"), col("count")
    is_not_null = value.isNotNull()
    most_frequent = F.min(when(is_not_null, struct(-count, value)))

    def profile_column(column: str, cardinality: int) -> DataFrame:
        values = materialized.select(
            col(group_by).alias("group"), col(column).alias("value")
        )
        return (
            count_values(values, n_rows, cardinality)
            .groupBy(col("group").alias(group_by))
            .agg(
                lit(column).alias("column_name"),
                F.sum(count).alias("n_rows"),
                F.sum(when(is_not_null, 0).otherwise(count)).alias("n_null"),
                count_if(is_not_null).alias("n_distinct"),
                F.min(value).cast("string").alias("min_value"),
                F.max(value).cast("string").alias("max_value"),
                most_frequent["value"].cast("string").alias("top_value"),
                F.max(when(is_not_null, count).otherwise(0)).alias("top_count"),
            )
        )

    return union_all(map(profile_column, columns, n_distinct))


def find_id_collisions(spend: DataFrame) -> DataFrame:
    """Find campaign ids used by multiple platforms, which grouping by id alone would merge."""
    per_platform = (
        having_values(spend, "campaign_id")
        .groupBy("campaign_id", "platform")
        .agg(F.count("*").alias("n_rows"), total("ad_cost").alias("cost"))
    )
    per_id = per_platform.groupBy("campaign_id").agg(
        F.count("*").cast("int").alias("n_platforms"),
        array_join(sort_array(collect_list("platform")), ",").alias("platforms"),
        F.sum("n_rows").alias("n_rows"),
        total("cost").alias("total_ad_cost"),
    )
    return per_id.where(col("n_platforms") > 1)
