"""Diagnostic queries for the raw tables and the fields parsed from their payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, isnull, lit, when

from spendmart.functions.dates import parse_sync_time
from spendmart.functions.payload import json_type
from spendmart.models.dimensions import build_platform_dimension
from spendmart.models.staging import stage_feed, with_parsed_payload
from spendmart.operators.unions import tagged_union
from spendmart.snapshot import SNAPSHOT_TIME
from spendmart.sources.feeds import GOOGLE_ADS, Feeds, read_feeds, union_feeds
from spendmart.sources.folders import read_inbox


def raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, tagged with their source table name."""
    feeds = read_feeds(spark, data_dir)
    return tagged_union({spec.raw_table: df for spec, df in feeds.items()}, "relation")


def raw_rows_by_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw rows, tagged with their platform."""
    return union_feeds(read_feeds(spark, data_dir))


def sync_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's sync timestamp without reading its payload."""
    raw_df = raw_rows_by_platform(spark, data_dir)
    return raw_df.select("platform", col("id").alias("raw_id"), "synced_timestamp")


def platform_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform dimension with each platform's raw row count."""
    feeds = read_feeds(spark, data_dir)
    counts_df = (
        union_feeds(feeds).groupBy(col("platform").alias("platform_name")).count()
    )
    platforms_df = build_platform_dimension(spark, feeds, SNAPSHOT_TIME)
    return platforms_df.join(counts_df, "platform_name", "left").select(
        "platform_sk",
        "platform_name",
        "platform_description",
        coalesce("count", lit(0)).alias("n_rows"),
    )


def payload_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each feed's payloads by JSON type, or as ``malformed`` or ``absent`` if unparsed."""
    parsed_df = with_parsed_payload(raw_rows_by_platform(spark, data_dir))
    fallback_kind = when(isnull("raw_payload"), "absent").otherwise("malformed")
    kind = coalesce(json_type(col("payload")), fallback_kind).alias("kind")
    return parsed_df.groupBy("platform", kind).agg(count("*").alias("n_rows"))


def campaign_names_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's campaign name, decoded from its payload."""
    return _extract_payload_field(read_feeds(spark, data_dir), "campaign_name")


def integer_ids_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each Google Ads row's campaign ID, parsed as a 64-bit integer."""
    return _extract_payload_field(
        read_feeds(spark, data_dir, [GOOGLE_ADS]), "campaign_id"
    )


def costs_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's cost, rounded to cents."""
    return _extract_payload_field(read_feeds(spark, data_dir), "ad_cost")


def dates_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw row's spend date, dropping any time component."""
    return _extract_payload_field(read_feeds(spark, data_dir), "ad_date")


def sync_times_as_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each inbox line's sync time as both a raw string and a parsed timestamp."""
    synced_timestamp = parse_sync_time(col("synced_text")).alias("synced_timestamp")
    return read_inbox(spark, data_dir).select(
        "line_id", "synced_text", synced_timestamp
    )


def _extract_payload_field(feeds: Feeds, field: str) -> DataFrame:
    staged_dfs = {
        spec: stage_feed(df, spec).select("raw_id", field) for spec, df in feeds.items()
    }
    return union_feeds(staged_dfs)
