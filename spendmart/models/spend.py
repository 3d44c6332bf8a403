"""Union staged feeds into spend rows keyed by campaign, and aggregate their daily totals."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, isnotnull, when, xxhash64

from spendmart.functions.keys import nullable_key, surrogate_key
from spendmart.functions.money import total
from spendmart.models.staging import STAGED_COLUMNS, stage_feed
from spendmart.operators.spreading import (
    ROWS_PER_SCAN_TASK,
    scan_in_small_tasks,
    spread,
)
from spendmart.operators.unions import union_all
from spendmart.sources.feeds import Feeds, FeedSpec
from spendmart.sources.scratch import LARGE_DICTIONARY_OPTIONS, materialize

# The natural key hashed into ``campaign_sk``. These columns are shorter and compress far better.
CAMPAIGN_PARTS = ("campaign_id", "platform")
MIN_FLOOD_ROWS = 100_000

# Ids and sync times are nearly unique and mostly increasing, so they are delta-encoded. Dictionary
# encoding would store each value in full, plus an index that widens as the files grow.
_SPEND_ENCODING = {
    **LARGE_DICTIONARY_OPTIONS,
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#raw_id": "false",
    "parquet.enable.dictionary#synced_timestamp": "false",
}


def campaign_key(campaign_id: Column, platform: Column) -> Column:
    """Build the star schema's campaign surrogate key.

    The same id gets different keys on different platforms. Null ids share one key per platform.
    """
    return surrogate_key(campaign_id, platform)


def with_campaign_key(rows: DataFrame) -> DataFrame:
    """Prepend a ``campaign_sk`` column derived from the natural key columns."""
    return rows.select(
        campaign_key(*map(col, CAMPAIGN_PARTS)).alias("campaign_sk"), "*"
    )


def union_staged_feeds(staged: Iterable[DataFrame]) -> DataFrame:
    """Union staged feeds, keeping duplicates, with a string ``campaign_id`` and ``campaign_sk``."""
    return _union_with_key(staged, campaign_key(col("campaign_id"), col("platform")))


def union_with_platform_first_key(staged: Iterable[DataFrame]) -> DataFrame:
    """Union staged feeds using the alternative, platform-first campaign key.

    This key is null for rows without an id and never matches the star schema's key.
    """
    return _union_with_key(staged, nullable_key(col("platform"), col("campaign_id")))


def spend_rows(feeds: Feeds, keep: Sequence[str] = ()) -> DataFrame:
    """Stage and union raw feeds, batch or streaming, without a shuffle."""
    return union_staged_feeds(
        stage_feed(raw, spec, keep=keep) for spec, raw in feeds.items()
    )


def materialize_spend(spend: DataFrame) -> DataFrame:
    """Materialize spend rows to scratch storage so they are parsed only once.

    ``campaign_sk`` is derived on read rather than stored. Files are capped at the number of rows
    one task can shuffle without spilling.
    """
    options = {**_SPEND_ENCODING, "maxRecordsPerFile": ROWS_PER_SCAN_TASK}
    return with_campaign_key(materialize(spend.drop("campaign_sk"), "spend", options))


def split_spend_by_feed(
    spend: DataFrame, specs: Iterable[FeedSpec], keep: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Split materialized spend rows back into staged feeds to avoid parsing them again."""
    staged = spend.select(*STAGED_COLUMNS, *keep)
    return {
        spec.staged_view: staged.where(col("platform") == spec.platform)
        for spec in specs
    }


def spend_measures() -> list[Column]:
    """Return aggregate expressions for the total cost and record count of spend rows.

    Re-synced rows and credits are included; ``number_of_records`` serves as the audit trail.
    """
    return [
        total("ad_cost").alias("total_ad_cost"),
        count("raw_id").alias("number_of_records"),
    ]


def rolled_up_measures() -> list[Column]:
    """Return aggregate expressions that roll up pre-aggregated costs and record counts."""
    return [
        total("total_ad_cost").alias("total_ad_cost"),
        F.sum("number_of_records").alias("number_of_records"),
    ]


def daily_spend(spend: DataFrame, *more_aggregates: Column) -> DataFrame:
    """Aggregate spend by campaign and date, including dates outside the calendar.

    Partial aggregation runs before the shuffle, so even a skewed campaign emits only one row per
    day from each task.
    """
    grouped = spend.groupBy("campaign_sk", "ad_date", "platform")
    return grouped.agg(*spend_measures(), *more_aggregates)


def clustered_daily_spend(spend: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute :func:`daily_spend` from materialized rows, clustered by campaign.

    Clustering lets the long keys compress well, both in files and in later shuffles by campaign.
    ``campaigns`` provides each campaign's ``n_rows``. Skewed campaigns are partially aggregated
    before the shuffle instead of being sent to a single task.
    """
    campaign_hash = xxhash64(*CAMPAIGN_PARTS)
    hash_if_skewed = when(col("n_rows") >= MIN_FLOOD_ROWS, campaign_hash)
    n_rows, skewed_hashes = campaigns.agg(
        F.sum("n_rows"), collect_list(hash_if_skewed)
    ).first()
    is_skewed = campaign_hash.isin(skewed_hashes)

    keys = [*CAMPAIGN_PARTS, "ad_date"]
    # Ids are only counted, so replace non-null values with a constant to reduce shuffle size.
    costs = spend.select(*keys, "ad_cost", when(isnotnull("raw_id"), 0).alias("raw_id"))
    non_skewed = scan_in_small_tasks(costs, n_rows or 0).where(~is_skewed)
    subsets = spread(non_skewed, n_rows or 0, *CAMPAIGN_PARTS), costs.where(is_skewed)
    daily = union_all(
        subset.groupBy(*keys).agg(*spend_measures()) for subset in subsets
    )
    return with_campaign_key(daily.sortWithinPartitions(*keys)).drop("campaign_id")


def _union_with_key(staged: Iterable[DataFrame], key: Column) -> DataFrame:
    string_id = col("campaign_id").cast("string")
    rows = union_all(feed.withColumn("campaign_id", string_id) for feed in staged)
    return rows.select(key.alias("campaign_sk"), "*")
