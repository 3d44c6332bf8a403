"""Query wrappers that run the data quality checks on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendmart.functions.money import MAX_DAILY_COST
from spendmart.models.spend import split_spend_by_feed
from spendmart.models.staging import PAYLOAD_COLUMNS, stage_feeds
from spendmart.models.star import FACT
from spendmart.operators.unions import tagged_union, union_all
from spendmart.plans.build import build_star
from spendmart.quality import checks
from spendmart.quality.quarantine import QUARANTINE_TABLE, quarantine_feeds
from spendmart.quality.replay import replay_quarantine
from spendmart.quality.suite import check_target
from spendmart.snapshot import SNAPSHOT_TIME, load_spend, load_spend_and_star, load_star
from spendmart.sources.feeds import (
    PODCAST_ADS,
    STANDARD_FEEDS,
    platform_names,
    read_feeds,
)
from spendmart.sources.folders import read_inbox
from spendmart.sources.warehouse import Warehouse

# Documented inclusive bounds for the star schema's numeric columns.
_FACT_BOUNDS = {"total_ad_cost": (0, MAX_DAILY_COST)}
_CALENDAR_BOUNDS = {"month": (1, 12), "week": (1, 53), "day_of_week": (1, 7)}


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null value in a required staged column."""
    required = ("raw_id", "synced_timestamp", *PAYLOAD_COLUMNS)
    violations = checks.check_not_null(load_spend(spark, data_dir), required)
    return violations.select("platform", "column_name", "raw_id", "synced_timestamp")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate row ids within each raw feed."""
    feeds = read_feeds(spark, data_dir)
    duplicates = {
        spec.raw_table: checks.check_unique(raw, "id") for spec, raw in feeds.items()
    }
    return tagged_union(duplicates, "relation")


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform names in delivered lines that match no standard feed."""
    return checks.check_accepted_values(
        read_inbox(spark, data_dir), "platform", platform_names()
    )


def check_expected_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing and extra platforms for each delivery date."""
    lines = read_inbox(spark, data_dir)
    return checks.check_expected_platforms(
        lines, "platform", platform_names(), ["delivery_date"]
    )


def check_not_null_proportion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the staged payload columns and the fact cost; return those under 99% non-null."""
    spend, star = load_spend_and_star(spark, data_dir)
    violations = {
        view: checks.check_not_null_proportion(df, PAYLOAD_COLUMNS)
        for view, df in split_spend_by_feed(spend, STANDARD_FEEDS).items()
    }
    violations[FACT] = checks.check_not_null_proportion(star.fact, ["total_ad_cost"])
    return tagged_union(violations, "relation")


def check_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's latest sync time, warning if it is over seven days before the snapshot."""
    freshness = {
        spec.raw_table: checks.check_recency(
            raw, "synced_timestamp", as_of=SNAPSHOT_TIME
        )
        for spec, raw in read_feeds(
            spark, data_dir, (*STANDARD_FEEDS, PODCAST_ADS)
        ).items()
    }
    return tagged_union(freshness, "relation")


def check_no_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign-days that have more than one spend row."""
    spend = load_spend(spark, data_dir)
    return checks.check_no_duplicates(spend, ["platform", "campaign_id", "ad_date"])


def check_negative_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count of negative costs for each staged feed that has any."""
    return checks.check_negative_costs(stage_feeds(read_feeds(spark, data_dir)))


def check_future_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the spend rows dated after the snapshot date, per staged feed."""
    return checks.check_future_dates(
        stage_feeds(read_feeds(spark, data_dir)), SNAPSHOT_TIME.date()
    )


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily costs and calendar attributes outside their documented bounds."""
    star = load_star(spark, data_dir)
    dates = star.dates.withColumn("campaign_sk", lit(None).cast("string"))
    return union_all(
        checks.check_range(df, bounds).select(
            "column_name", "campaign_sk", "full_date", "value"
        )
        for df, bounds in (
            (star.campaign_days(), _FACT_BOUNDS),
            (dates, _CALENDAR_BOUNDS),
        )
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema and return the results of the 77 standard checks."""
    feeds = read_feeds(spark, data_dir)
    target = Warehouse.temporary(spark)
    build_star(feeds, target, SNAPSHOT_TIME)
    return check_target(feeds, target, SNAPSHOT_TIME).to_frame(spark)


def quarantine_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid and quarantined rows, and return the quarantine table."""
    feeds = read_feeds(spark, data_dir)
    target = Warehouse.temporary(spark)
    return quarantine_feeds(feeds, target, SNAPSHOT_TIME.date()).read(QUARANTINE_TABLE)


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine bad rows, then deduplicate and revalidate with capitalised fallback cost keys."""
    feeds = read_feeds(spark, data_dir)
    target = Warehouse.temporary(spark)
    quarantine_feeds(feeds, target, SNAPSHOT_TIME.date())
    fallback_keys = {
        spec: {spec.cost_key: spec.cost_key.capitalize()} for spec in feeds
    }
    return replay_quarantine(target, fallback_keys, SNAPSHOT_TIME.date())
