"""Timeliness audits: arrival lag, restatements after month-end close, and sync outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
    when,
)

from spendmart.functions.dates import month_start, seconds_between
from spendmart.functions.money import sum_or_zero
from spendmart.operators.filters import filter_without_pushdown
from spendmart.sources.feeds import Feeds, union_feeds


def compute_arrival_lags(spend: DataFrame, late_after_days: int = 7) -> DataFrame:
    """Compute sync lag statistics, in days, per platform and spend month.

    Use these to size the lookback window for a refresh. Percentiles are exact and are computed from
    a histogram with one bucket per day of lag, so no single task processes all of a group's rows.
    """
    lag = datediff(to_date("synced_timestamp"), "ad_date")
    histogram = (
        filter_without_pushdown(spend, lag >= 0)
        .groupBy("platform", month_start("ad_date").alias("month"), lag.alias("lag"))
        .agg(count("*").alias("n"), F.sum("ad_cost").alias("cost"))
    )
    window = Window.partitionBy("platform", "month")
    cumulative = histogram.withColumns(
        {
            "n_so_far": F.sum("n").over(window.orderBy("lag")),
            "n_all": F.sum("n").over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("n_so_far") * 100 >= col("n_all") * percent, col("lag")))

    is_late = col("lag") > late_after_days
    return cumulative.groupBy("platform", "month").agg(
        F.sum("n").alias("n_rows"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
        percentile(99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.sum(when(is_late, col("n")).otherwise(0)).alias("late_rows"),
        sum_or_zero(when(is_late, col("cost"))).alias("late_cost"),
    )


def find_restatements(spend: DataFrame, close_day: int = 3) -> DataFrame:
    """Return the campaign-months with rows that arrived after month-end close.

    A month closes at the start of day ``close_day`` of the next month. Rows with a null sync
    timestamp or ad date are never considered late.
    """
    rows = spend.withColumn("month", month_start("ad_date"))
    close_date = date_add(add_months("month", 1), close_day - 1)
    is_late = coalesce(to_date("synced_timestamp") >= close_date, lit(False))
    monthly_totals = rows.groupBy("campaign_sk", "month").agg(
        sum_or_zero(when(~is_late, col("ad_cost"))).alias("closed_cost"),
        sum_or_zero("ad_cost").alias("final_cost"),
        sum_or_zero(when(is_late, col("ad_cost"))).alias("restated_by"),
        count_if(is_late).alias("late_rows"),
        F.max("synced_timestamp").alias("last_synced"),
    )
    return monthly_totals.where(col("late_rows") > 0)


def find_sync_outages(
    feeds: Feeds,
    longer_than: timedelta = timedelta(hours=36),
    catch_up_period: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Find each feed's sync gaps and count the rows synced within ``catch_up_period`` after each.

    A gap of a day or more must cross midnight, so each day's first and last sync are enough to
    detect it, and the window runs over daily aggregates. Only the sync timestamp column is read.
    """
    if longer_than < timedelta(days=1):
        raise ValueError("an outage must last at least a day")
    synced_at = col("synced_timestamp")
    day = to_date("synced_timestamp").alias("day")
    syncs = (
        union_feeds(feeds)
        .where(synced_at.isNotNull())
        .select("platform", synced_at, day)
    )
    gap_seconds = seconds_between(col("gap_start"), col("gap_end"))
    platform_window = Window.partitionBy("platform").orderBy("day")
    gaps = (
        syncs.groupBy("platform", "day")
        .agg(F.min(synced_at).alias("gap_end"), F.max(synced_at).alias("last_sync"))
        .withColumn("gap_start", F.lag("last_sync").over(platform_window))
        .where(gap_seconds > longer_than.total_seconds())
        .select("platform", "gap_start", "gap_end")
    )

    catch_up_end = col("gap_end") + lit(catch_up_period)
    catch_up_days = sequence(to_date("gap_end"), to_date(catch_up_end))
    # Safe to broadcast: a feed has at most one gap per day of history, regardless of row count.
    gap_lookup = broadcast(gaps.withColumn("day", explode(catch_up_days)))
    return (
        syncs.join(gap_lookup, ["platform", "day"])
        .where((synced_at >= col("gap_end")) & (synced_at < catch_up_end))
        .groupBy("platform", "gap_start", "gap_end")
        .agg(
            (gap_seconds.cast("double") / 3600).alias("gap_hours"),
            count("*").alias("catch_up_rows"),
        )
    )
