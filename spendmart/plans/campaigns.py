"""A campaign dimension maintained by upsert (SCD Type 1), which keeps its audit columns accurate.

A full build resets both audit columns. Here a campaign keeps its original creation timestamp, and
its update timestamp changes only when its name does. Each row also stores the sync timestamp and
id of the raw row that supplied the name, which are used to detect replayed stale rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, when

from spendmart.functions.dates import (
    CREATED_AT,
    UPDATED_AT,
    audit_timestamps,
    build_time,
    time_literal,
)
from spendmart.models.dimensions import (
    campaign_columns,
    get_latest_observations,
    sighting,
)
from spendmart.models.spend import spend_rows
from spendmart.sources.feeds import Feeds
from spendmart.sources.monthly import MonthlyTable
from spendmart.sources.warehouse import Warehouse

# Partitioned by the month of the latest sync, so campaigns that have ended are not rewritten.
TRACKED_CAMPAIGNS = MonthlyTable(
    "dim_campaigns_tracked", keys=("campaign_sk",), month_of="synced_timestamp"
)


def upsert_campaigns(
    new_rows: Feeds, target: Warehouse, as_of: datetime | None = None
) -> None:
    """Upsert campaigns and their names from raw rows into the dimension, creating it if needed.

    Campaigns are never deleted, and replaying previously applied rows is a no-op.
    """
    as_of = build_time(as_of)
    updates_df = get_latest_observations(spend_rows(new_rows))
    with target.next_release() as snapshot:
        if TRACKED_CAMPAIGNS.name in snapshot.tables:
            TRACKED_CAMPAIGNS.merge(
                snapshot,
                updates_df,
                lambda old, new: _merge_campaign_updates(old, new, as_of),
            )
        else:
            initial_df = updates_df.withColumns(audit_timestamps(as_of))
            TRACKED_CAMPAIGNS.replace(snapshot, _select_stored_columns(initial_df))


def read_campaigns(target: Warehouse) -> DataFrame:
    """Read the tracked dimension with the same columns as the star schema's campaign dimension."""
    return target.read(TRACKED_CAMPAIGNS.name).drop("synced_timestamp", "raw_id")


def _merge_campaign_updates(
    stored_df: DataFrame, updates_df: DataFrame, as_of: datetime
) -> DataFrame:
    join_keys = ["campaign_sk", "platform"]
    existing_df = stored_df.select(
        *join_keys, sighting().alias("known"), CREATED_AT, UPDATED_AT
    )
    joined_df = existing_df.join(updates_df, join_keys, "full")
    now = time_literal(as_of)
    name_unchanged = col("known.campaign_name").eqNullSafe(
        col("sighting.campaign_name")
    )
    merged_df = joined_df.withColumn(
        "sighting", greatest("known", "sighting")
    ).withColumns(
        {
            CREATED_AT: coalesce(CREATED_AT, now),
            UPDATED_AT: coalesce(when(name_unchanged, col(UPDATED_AT)), now),
        }
    )
    return _select_stored_columns(merged_df)


def _select_stored_columns(campaigns: DataFrame) -> DataFrame:
    return campaigns.select(
        *campaign_columns(),
        CREATED_AT,
        UPDATED_AT,
        "sighting.synced_timestamp",
        "sighting.raw_id",
    )
