"""Specifications and readers for the advertising feeds.

Platforms are configuration-driven. Every job takes a mapping from :class:`FeedSpec` to a raw
DataFrame, so adding a platform only requires a new spec.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import VariantType

from spendmart.operators.unions import tagged_union
from spendmart.sources.folders import PARSED_RAW_SCHEMA, RAW_SCHEMA, read_table
from spendmart.sources.warehouse import Warehouse


@dataclass(frozen=True)
class FeedSpec:
    """Feed configuration: the platform name and the payload keys of the four spend fields."""

    platform: str
    description: str
    id_key: str
    name_key: str
    cost_key: str
    date_key: str
    id_type: Literal["text", "integer"] = "text"

    def __post_init__(self) -> None:
        if self.id_type not in ("text", "integer"):
            raise ValueError(
                f"id_type must be 'text' or 'integer', not {self.id_type!r}"
            )
        if not self._slug:
            raise ValueError(
                f"cannot derive a table name from platform {self.platform!r}"
            )

    @property
    def raw_table(self) -> str:
        """The name of the raw table, such as ``raw_google_ads``."""
        return f"raw_{self._slug}"

    @property
    def staged_view(self) -> str:
        """The name of the typed staging view, such as ``stg_google_ads``."""
        return f"stg_{self._slug}"

    @property
    def payload_keys(self) -> tuple[str, str, str, str]:
        """The payload keys extracted during staging."""
        return self.id_key, self.name_key, self.cost_key, self.date_key

    @property
    def _slug(self) -> str:
        return "_".join(re.findall(r"[a-z0-9]+", self.platform.lower()))


Feeds = Mapping[FeedSpec, DataFrame]

# Specs for the standard platforms. Names and descriptions are displayed on dashboards.
GOOGLE_ADS = FeedSpec(
    platform="Google Ads",
    description="Google Ads - Rede de Busca e Display",
    id_key="campaign_id",
    name_key="campaign_name",
    cost_key="cost",
    date_key="date",
    id_type="integer",
)
FACEBOOK_ADS = FeedSpec(
    platform="Facebook Ads",
    description="Meta Platforms - Facebook e Instagram Ads",
    id_key="campaign_id",
    name_key="campaign_name",
    cost_key="amount_spent",
    date_key="spending_date",
)
TIKTOK_ADS = FeedSpec(
    platform="TikTok Ads",
    description="ByteDance - TikTok Ads Platform",
    id_key="camp_id",
    name_key="camp_name",
    cost_key="spend",
    date_key="stat_time",
)
STANDARD_FEEDS = (GOOGLE_ADS, FACEBOOK_ADS, TIKTOK_ADS)

# A newer, opt-in source. Jobs read it only when the caller adds it to the standard feeds.
PODCAST_ADS = FeedSpec(
    platform="Podcast Ads",
    description="Podcast Ads - host-read and inserted audio spots",
    id_key="line_ref",
    name_key="line_title",
    cost_key="charge",
    date_key="air_date",
)


def platform_names(specs: Iterable[FeedSpec] = STANDARD_FEEDS) -> list[str]:
    """Return the platform name of each feed, in order."""
    return [spec.platform for spec in specs]


def read_feeds(
    spark: SparkSession,
    folder: str,
    specs: Iterable[FeedSpec] = STANDARD_FEEDS,
    *,
    parsed: bool = False,
) -> Feeds:
    """Read raw feeds from a folder of Parquet tables. Set ``parsed`` if payloads are Variants."""
    schema = PARSED_RAW_SCHEMA if parsed else RAW_SCHEMA
    return {spec: read_table(spark, folder, spec.raw_table, schema) for spec in specs}


def read_catalog_feeds(
    spark: SparkSession, database: str, specs: Iterable[FeedSpec] = STANDARD_FEEDS
) -> Feeds:
    """Read raw feeds from the tables or views of a catalog database."""
    return {spec: spark.read.table(f"{database}.{spec.raw_table}") for spec in specs}


def read_stored_feeds(
    warehouse: Warehouse, specs: Iterable[FeedSpec] = STANDARD_FEEDS
) -> Feeds:
    """Read raw feeds that a job has ingested, cleaned or compacted into a warehouse."""
    snapshot = warehouse.current()
    return {spec: snapshot.read(spec.raw_table) for spec in specs}


def has_parsed_payload(raw_df: DataFrame) -> bool:
    """Return whether a raw table stores its payloads as Variants rather than JSON strings."""
    return isinstance(raw_df.schema["raw_payload"].dataType, VariantType)


def filter_feeds(feeds: Feeds, condition: Column) -> Feeds:
    """Filter every feed by a condition, such as a sync timestamp range."""
    return {spec: raw_df.where(condition) for spec, raw_df in feeds.items()}


def union_feeds(feeds: Feeds) -> DataFrame:
    """Union all feeds into one DataFrame, tagging each row with its ``platform``."""
    return tagged_union({spec.platform: df for spec, df in feeds.items()}, "platform")


def split_feeds(combined_df: DataFrame, specs: Iterable[FeedSpec]) -> Feeds:
    """Split the output of :func:`union_feeds` by platform, keeping only the three raw columns."""
    return {
        spec: combined_df.where(col("platform") == spec.platform).select(
            *RAW_SCHEMA.names
        )
        for spec in specs
    }
