"""Diagnostic queries for campaign surrogate keys and dimension lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendmart.functions.dates import audit_timestamps
from spendmart.functions.keys import nullable_key
from spendmart.models.dimensions import calendar, build_platform_dimension
from spendmart.models.fact import with_date_key, with_platform_key
from spendmart.models.spend import campaign_key, spend_rows
from spendmart.models.staging import stage_feeds
from spendmart.operators.membership import any_not_in
from spendmart.snapshot import SNAPSHOT_TIME, load_spend
from spendmart.sources.feeds import GOOGLE_ADS, PODCAST_ADS, STANDARD_FEEDS, read_feeds
from spendmart.sources.folders import read_inbox
from spendmart.sources.scratch import materialize

_ROW_KEY_COLUMNS = ("platform", "raw_id", "ad_date")


def integer_ids_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Google Ads campaign ID with the string form used in its surrogate key."""
    staged_df = stage_feeds(read_feeds(spark, data_dir, [GOOGLE_ADS]))[
        GOOGLE_ADS.staged_view
    ]
    ids_df = staged_df.select("campaign_id").distinct()
    return ids_df.withColumn("campaign_id_text", col("campaign_id").cast("string"))


def campaign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's surrogate key for each platform and campaign ID."""
    ids_df = load_spend(spark, data_dir).select("platform", "campaign_id").distinct()
    return ids_df.withColumn(
        "campaign_sk", campaign_key(col("campaign_id"), col("platform"))
    )


def campaign_key_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each campaign key to its platform-first key, for migrating data that uses the latter."""
    platform_first_key = nullable_key(col("platform"), col("campaign_id"))
    return campaign_keys(spark, data_dir).withColumn(
        "platform_first_sk", platform_first_key
    )


def stamped_campaign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaign keys with audit columns set to the snapshot time."""
    return campaign_keys(spark, data_dir).withColumns(audit_timestamps(SNAPSHOT_TIME))


def rows_with_date_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend rows that match a calendar date, with their date key."""
    spend_df = materialize(
        load_spend(spark, data_dir).select(*_ROW_KEY_COLUMNS), "rows"
    )
    return with_date_key(spend_df, calendar(spend_df)).select(
        *_ROW_KEY_COLUMNS, "date_sk"
    )


def rows_with_platform_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from all four feeds with their standard platform key (null for podcast rows)."""
    joined_df = with_platform_key(
        _load_spend_with_podcasts(spark, data_dir), _build_standard_platform_dim(spark)
    )
    return joined_df.select(*_ROW_KEY_COLUMNS, "platform_sk")


def lines_of_unknown_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inbox lines that reference a platform missing from the platform dimension."""
    lines_df = read_inbox(spark, data_dir).select(
        "line_id", "delivery_date", "platform"
    )
    platforms_df = _build_standard_platform_dim(spark).withColumnRenamed(
        "platform_name", "platform"
    )
    return any_not_in(lines_df, {"platform": platforms_df})


def rows_outside_the_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows from all four feeds with a date outside the calendar or an unknown platform."""
    spend_df = materialize(_load_spend_with_podcasts(spark, data_dir), "rows")
    dimensions = {
        "ad_date": calendar(spend_df).withColumnRenamed("full_date", "ad_date"),
        "platform": _build_standard_platform_dim(spark).withColumnRenamed(
            "platform_name", "platform"
        ),
    }
    return any_not_in(spend_df, dimensions)


def _load_spend_with_podcasts(spark: SparkSession, data_dir: str) -> DataFrame:
    feeds = read_feeds(spark, data_dir, (*STANDARD_FEEDS, PODCAST_ADS))
    return spend_rows(feeds).select(*_ROW_KEY_COLUMNS)


def _build_standard_platform_dim(spark: SparkSession) -> DataFrame:
    return build_platform_dimension(spark, STANDARD_FEEDS, SNAPSHOT_TIME)
