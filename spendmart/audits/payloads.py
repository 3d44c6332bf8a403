"""Audit raw payloads against the schema that staging expects: cast failures and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, try_variant_get

from spendmart.functions.payload import json_type
from spendmart.models.staging import (
    unreadable_values,
    with_parsed_payload,
    with_payload_fields,
)
from spendmart.sources.feeds import Feeds, FeedSpec, union_feeds


def find_cast_failures(feeds: Feeds) -> DataFrame:
    """Find every raw value that would fail strict staging, and report its observed JSON type."""

    def find_feed_failures(raw: DataFrame, spec: FeedSpec) -> DataFrame:
        return (
            with_payload_fields(raw, spec)
            .withColumn("failure", explode(unreadable_values(spec)))
            .where(col("failure").isNotNull())
            .select("id", "synced_timestamp", "failure.*")
        )

    return union_feeds(
        {spec: find_feed_failures(raw, spec) for spec, raw in feeds.items()}
    )


def detect_schema_drift(feeds: Feeds) -> DataFrame:
    """Return row counts and first and last sync timestamps per feed, top-level key and JSON type.

    ``is_mapped`` flags the keys that staging reads, to help identify renamed keys and type changes.
    """

    def profile_keys(raw: DataFrame, spec: FeedSpec) -> DataFrame:
        entries = try_variant_get("payload", "$", "map<string,variant>")
        return (
            with_parsed_payload(raw)
            .select("synced_timestamp", explode(entries).alias("payload_key", "value"))
            .groupBy("payload_key", json_type(col("value")).alias("json_type"))
            .agg(
                count("*").alias("n_rows"),
                F.min("synced_timestamp").alias("first_synced"),
                F.max("synced_timestamp").alias("last_synced"),
            )
            .withColumn("is_mapped", col("payload_key").isin(*spec.payload_keys))
        )

    return union_feeds({spec: profile_keys(raw, spec) for spec, raw in feeds.items()})
