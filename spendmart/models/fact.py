"""The fact table of daily spend per campaign."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from spendmart.functions.dates import audit_timestamps

FACT_KEYS = ("campaign_sk", "date_sk", "platform_sk")
FACT_MEASURES = ("total_ad_cost", "number_of_records")


def with_date_key(rows: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the ``date_sk`` for each row's ``ad_date``, dropping rows with no match in the calendar.

    The calendar is broadcast because it has one row per day, regardless of spend volume.
    """
    date_keys = dates.select(col("full_date").alias("ad_date"), "date_sk")
    return rows.join(broadcast(date_keys), "ad_date")


def with_platform_key(rows: DataFrame, platforms: DataFrame) -> DataFrame:
    """Add each row's ``platform_sk``. Rows with no match in the dimension get a null key.

    The dimension is broadcast because it has only one row per feed spec.
    """
    platform_keys = platforms.select(
        col("platform_name").alias("platform"), "platform_sk"
    )
    return rows.join(broadcast(platform_keys), "platform", "left")


def build_campaign_performance(
    daily: DataFrame,
    dates: DataFrame,
    platforms: DataFrame,
    as_of: datetime,
    *,
    sort: bool = False,
) -> DataFrame:
    """Build the fact table by adding dimension keys to :func:`~spendmart.models.spend.daily_spend`.

    Looking up the keys after the aggregation keeps two 32-character columns out of its shuffle.
    ``sort`` orders each partition by campaign and date. It is applied after the joins because Spark
    optimizes away a sort that precedes a join.
    """
    fact = daily.transform(with_date_key, dates).transform(with_platform_key, platforms)
    if sort:
        fact = fact.sortWithinPartitions("campaign_sk", "ad_date")
    return fact.select(*FACT_KEYS, *FACT_MEASURES).withColumns(audit_timestamps(as_of))
