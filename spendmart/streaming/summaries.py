"""Streaming aggregations for daily spend, campaigns, data quality defects and sync runs."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, to_date, when
from pyspark.sql.streaming import StreamingQuery

from spendmart.functions.money import total
from spendmart.models.dimensions import sighting
from spendmart.models.spend import daily_spend, rolled_up_measures, spend_rows
from spendmart.models.staging import PAYLOAD_COLUMNS
from spendmart.operators.filters import having_values
from spendmart.operators.sessions import merge_sessions, time_slot
from spendmart.quality.checks import has_negative_cost
from spendmart.sources.feeds import Feeds
from spendmart.sources.monthly import MonthlyTable
from spendmart.sources.warehouse import Snapshot, Warehouse
from spendmart.streaming.runner import start_foreach_batch

LIVE_DAILY_SPEND = MonthlyTable(
    "live_daily_spend",
    keys=("campaign_sk", "ad_date"),
    month_of="ad_date",
    order=("campaign_sk",),
)
LIVE_CAMPAIGNS = MonthlyTable(
    "live_campaigns", keys=("campaign_sk",), month_of="last_synced"
)
# These two tables have only a few rows per platform and day, so each batch overwrites them in full.
DAILY_DEFECTS = "daily_defects"
SYNC_RUNS = "sync_runs"


def track_daily_spend(
    feeds: Feeds, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Incrementally aggregate daily spend per campaign, including arbitrarily late rows."""

    def roll_up(daily_df: DataFrame) -> DataFrame:
        return daily_df.groupBy("campaign_sk", "ad_date", "platform").agg(
            *rolled_up_measures(), F.max("last_synced").alias("last_synced")
        )

    def merge_batch(release: Snapshot, batch: DataFrame) -> None:
        daily_df = daily_spend(batch, F.max("synced_timestamp").alias("last_synced"))
        LIVE_DAILY_SPEND.accumulate(release, daily_df, roll_up)

    spend_df = having_values(spend_rows(feeds), "ad_date").drop(
        "campaign_id", "campaign_name"
    )
    return start_foreach_batch(
        spend_df, target, LIVE_DAILY_SPEND.name, merge_batch, every
    )


def track_campaigns(
    feeds: Feeds, target: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each campaign's latest name, first and last sync times, and row count.

    ``last_raw_id`` is stored as a tiebreaker, so a late-arriving row never overwrites a newer one.
    """

    def roll_up(df: DataFrame) -> DataFrame:
        campaign_version = sighting(synced="last_synced", raw_id="last_raw_id")
        campaigns_df = df.groupBy("campaign_sk", "platform").agg(
            F.max(campaign_version).alias("sighting"),
            F.min("first_synced").alias("first_synced"),
            F.sum("n_rows").alias("n_rows"),
        )
        return campaigns_df.select("*", "sighting.*").select(*df.columns)

    def merge_batch(release: Snapshot, batch: DataFrame) -> None:
        LIVE_CAMPAIGNS.accumulate(release, roll_up(batch), roll_up)

    updates_df = spend_rows(feeds).select(
        "campaign_sk",
        "campaign_id",
        "platform",
        "campaign_name",
        col("synced_timestamp").alias("first_synced"),
        col("synced_timestamp").alias("last_synced"),
        lit(1).alias("n_rows"),
        col("raw_id").alias("last_raw_id"),
    )
    return start_foreach_batch(
        updates_df, target, LIVE_CAMPAIGNS.name, merge_batch, every
    )


def monitor_defects(
    feeds: Feeds, target: Warehouse, every: str | None = None, alert_percent: int = 5
) -> StreamingQuery:
    """Count defective rows per feed and sync date, flagging rates above ``alert_percent``."""
    sync_date = to_date("synced_timestamp")
    is_incomplete = reduce(or_, map(isnull, ("raw_id", *PAYLOAD_COLUMNS)))
    is_future = col("ad_date") > sync_date
    counters = {
        "n_rows": lit(True),
        "incomplete_rows": is_incomplete,
        "negative_rows": has_negative_cost(),
        "future_rows": is_future,
        "bad_rows": is_incomplete | has_negative_cost() | is_future,
    }

    def roll_up(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("platform", "sync_date")
        counts = grouped.agg(*(F.sum(counter).alias(counter) for counter in counters))
        return counts.withColumn(
            "alert", col("bad_rows") * 100 > col("n_rows") * alert_percent
        )

    def merge_batch(release: Snapshot, batch: DataFrame) -> None:
        _merge_rollup(release, DAILY_DEFECTS, roll_up(batch), roll_up)

    flags_df = spend_rows(feeds).select(
        "platform",
        sync_date.alias("sync_date"),
        *(
            when(condition, 1).otherwise(0).alias(name)
            for name, condition in counters.items()
        ),
    )
    return start_foreach_batch(flags_df, target, DAILY_DEFECTS, merge_batch, every)


def track_sync_runs(
    feeds: Feeds,
    target: Warehouse,
    every: str | None = None,
    max_pause: timedelta = timedelta(minutes=30),
) -> StreamingQuery:
    """Sessionize each feed's rows into sync runs, split on gaps longer than ``max_pause``.

    A late-arriving row still counts toward its run and may merge two existing runs.
    """

    def build_aggregations(
        cost_col: str, date_col: str, row_count: Column
    ) -> list[Column]:
        return [
            F.sum(row_count).alias("n_rows"),
            total(cost_col).alias("total_ad_cost"),
            F.min(date_col).alias("oldest_ad_date"),
        ]

    def roll_up(partial_runs: DataFrame) -> DataFrame:
        aggs = build_aggregations("total_ad_cost", "oldest_ad_date", col("n_rows"))
        return merge_sessions(
            partial_runs, ["platform"], "run_start", "run_end", max_pause, aggs
        )

    def merge_batch(release: Snapshot, batch: DataFrame) -> None:
        partial_runs = batch.groupBy(
            "platform", time_slot(col("synced_timestamp"), max_pause)
        ).agg(
            F.min("synced_timestamp").alias("run_start"),
            F.max("synced_timestamp").alias("run_end"),
            *build_aggregations("ad_cost", "ad_date", lit(1)),
        )
        _merge_rollup(release, SYNC_RUNS, partial_runs.drop("slot"), roll_up)

    timestamped_df = spend_rows(feeds).where(isnotnull("synced_timestamp"))
    events_df = timestamped_df.select(
        "platform", "synced_timestamp", "ad_cost", "ad_date"
    )
    return start_foreach_batch(events_df, target, SYNC_RUNS, merge_batch, every)


def _merge_rollup(
    release: Snapshot,
    table: str,
    df: DataFrame,
    roll_up: Callable[[DataFrame], DataFrame],
) -> None:
    """Overwrite a small table with the rollup of its existing rows and ``df``."""
    if table in release.tables:
        df = release.read(table).unionByName(df)
    release.write(table, roll_up(df))
