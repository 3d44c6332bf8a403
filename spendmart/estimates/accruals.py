"""Accrual estimates for spend that has been incurred but not yet synced."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    product,
    sequence,
    to_date,
    when,
)

from spendmart.functions.dates import date_literal
from spendmart.functions.money import zero_if_null, ratio, total
from spendmart.operators.filters import filter_without_pushdown
from spendmart.sources.scratch import materialize


def estimate_pending_spend(
    spend: DataFrame, today: date, recent_days: int = 28
) -> DataFrame:
    """Estimate the final cost per platform and recent day, including late-arriving rows.

    Every platform with a known row gets all ``recent_days``, including days with no data yet.
    A day's ``completeness`` is the share of rows that usually arrive between that day and the
    platform's last sync, so it is 0 during an outage. The pending share is valued at a typical
    day's cost and added to the known cost (Bornhuetter and Ferguson 1972), so that sync lag does
    not look like a drop in spend on dashboards. If a day already has more rows than expected for
    its age, its pending share is reduced accordingly. Rows synced on or after ``today`` are
    ignored.
    """
    yesterday = date_sub(date_literal(today), 1)
    age = datediff(yesterday, "ad_date")
    sync_age = datediff(yesterday, to_date("synced_timestamp"))
    known_spend = filter_without_pushdown(
        spend, (age >= 0) & (sync_age.isNull() | (sync_age >= 0))
    )
    # Run-off triangle: one row per platform, spend date and sync date, regardless of input size.
    triangle = materialize(
        known_spend.groupBy(
            "platform", age.alias("age"), sync_age.alias("sync_age")
        ).agg(count("*").alias("n_rows"), total("ad_cost").alias("cost")),
        "triangle",
    )
    by_platform = Window.partitionBy("platform")
    last_syncs = triangle.groupBy("platform").agg(F.min("sync_age").alias("sync_age"))
    spine = last_syncs.withColumn(
        "age", explode(sequence(lit(0), lit(recent_days - 1)))
    )
    daily_totals = (
        triangle.unionByName(spine, allowMissingColumns=True)
        .withColumn(
            "lag", col("age") - coalesce(F.min("sync_age").over(by_platform), lit(0))
        )
        .groupBy("platform", "age", "lag")
        .agg(
            F.sum("n_rows").alias("known_rows"),
            zero_if_null(F.sum("cost")).alias("known_cost"),
        )
    )

    # A day's completeness is the product of earlier_share over all lags longer than its own.
    longer_lags = by_platform.orderBy(desc("lag")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    arrived_share = coalesce(product("earlier_share").over(longer_lags), lit(1.0))
    completeness = col("completeness")
    cost = col("known_cost")
    n_rows = col("known_rows")
    is_reference_day = n_rows.isNotNull() & (col("recency") <= recent_days)

    def expected(value: Column) -> Column:
        return median(when(is_reference_day, ratio(value, completeness))).over(
            by_platform
        )

    pending = least(
        1 - completeness, greatest(1 - ratio(n_rows, expected(n_rows)), lit(0.0))
    )
    pending = when(n_rows.isNull(), 1 - completeness).otherwise(pending)
    return (
        daily_totals.unionByName(_arrival_shares(triangle), allowMissingColumns=True)
        .withColumn("completeness", when(col("lag") < 0, 0.0).otherwise(arrived_share))
        .where(isnotnull("age"))
        .withColumn("recency", count("known_rows").over(by_platform.orderBy("age")))
        .withColumn(
            "estimated_cost", cost + pending * coalesce(expected(cost), lit(0.0))
        )
        .where(col("age") < recent_days)
        .select(
            "platform",
            date_sub(yesterday, col("age")).alias("ad_date"),
            coalesce(n_rows, lit(0)).alias("known_rows"),
            "known_cost",
            "completeness",
            "estimated_cost",
        )
    )


def _arrival_shares(triangle: DataFrame) -> DataFrame:
    """Compute, per platform and ``lag``, the share of rows synced by that lag that synced earlier.

    Each lag counts only the days old enough to have reached it. This is the chain-ladder method,
    which uses rows of every age and so also works on a feed with little history.
    """
    by_platform = Window.partitionBy("platform")
    synced = triangle.where(isnotnull("sync_age"))
    observed_days = col("age") - F.min("sync_age").over(by_platform)
    rows = synced.withColumn("seen_for", observed_days).where(col("seen_for") >= 0)
    lag = greatest(col("age") - col("sync_age"), lit(0)).alias("lag")
    arrivals = rows.select(
        "platform", lag, col("n_rows").alias("came"), lit(0).alias("left")
    )
    censored = rows.select("platform", col("seen_for") + 1, lit(0), "n_rows")
    observed_rows = F.sum(col("came") - col("left")).over(by_platform.orderBy("lag"))
    return (
        arrivals.union(censored)
        .groupBy("platform", "lag")
        .agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
        .select(
            "platform",
            "lag",
            (1 - ratio(col("came"), observed_rows)).alias("earlier_share"),
        )
    )
