"""Predefined queries that build each model from a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmart.models import dimensions
from spendmart.models.history import build_name_history
from spendmart.models.spend import union_with_platform_first_key
from spendmart.models.staging import register_staged_views, stage_feeds
from spendmart.models.star import CAMPAIGNS, DATES, FACT
from spendmart.snapshot import (
    SNAPSHOT_TIME,
    load_spend,
    load_star,
    publish_and_read_back,
)
from spendmart.sources.feeds import (
    FACEBOOK_ADS,
    GOOGLE_ADS,
    TIKTOK_ADS,
    FeedSpec,
    read_feeds,
)
from spendmart.sources.folders import read_holidays


def stg_google_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the Google Ads feed in the shared seven-column schema, with an integer campaign id."""
    return _staged_view(spark, data_dir, GOOGLE_ADS)


def stg_facebook_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the Facebook Ads feed in the shared seven-column schema."""
    return _staged_view(spark, data_dir, FACEBOOK_ADS)


def stg_tiktok_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the TikTok Ads feed in the shared seven-column schema."""
    return _staged_view(spark, data_dir, TIKTOK_ADS)


def int_all_ads_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows with the star schema's campaign key."""
    return load_spend(spark, data_dir)


def int_all_campaign_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged rows with the platform-first campaign key."""
    return union_with_platform_first_key(
        stage_feeds(read_feeds(spark, data_dir)).values()
    )


def dim_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the campaign dimension, with each campaign's current name."""
    observations = dimensions.get_latest_observations(load_spend(spark, data_dir))
    return publish_and_read_back(
        CAMPAIGNS, dimensions.build_campaign_dimension(observations, SNAPSHOT_TIME)
    )


def dim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the date dimension, covering 730 days from the earliest spend date."""
    return publish_and_read_back(
        DATES,
        dimensions.build_date_dimension(load_spend(spark, data_dir), SNAPSHOT_TIME),
    )


def fct_campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the fact table of spend per campaign and calendar day."""
    return publish_and_read_back(FACT, load_star(spark, data_dir).fact)


def calendar_with_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return a calendar that covers every spend date and flags national holidays."""
    days = dimensions.calendar(load_spend(spark, data_dir), days=None)
    return publish_and_read_back(
        "calendar", dimensions.mark_holidays(days, read_holidays(spark, data_dir))
    )


def campaign_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return each campaign's name versions with their validity intervals."""
    return publish_and_read_back(
        "campaign_name_history", build_name_history(load_spend(spark, data_dir))
    )


def _staged_view(spark: SparkSession, data_dir: str, spec: FeedSpec) -> DataFrame:
    register_staged_views(read_feeds(spark, data_dir, [spec]))
    return spark.table(spec.staged_view)
