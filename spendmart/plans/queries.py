"""Query wrappers that run each batch job in a temporary warehouse and read back its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from spendmart.functions.dates import UPDATED_AT
from spendmart.functions.keys import surrogate_key
from spendmart.models.deliveries import (
    filter_valid_lines,
    lines_to_feeds,
    validate_lines,
)
from spendmart.models.fact import FACT_KEYS, FACT_MEASURES
from spendmart.models.staging import stage_feed
from spendmart.models.star import FACT, StarSchema, derive_star
from spendmart.operators.spreading import spread
from spendmart.operators.unions import tagged_union
from spendmart.plans import campaigns, daily_spend, deliveries, export, raw_tables
from spendmart.plans.build import build_star
from spendmart.plans.layout import publish_for_lookups
from spendmart.snapshot import DELIVERY_TIME, SNAPSHOT_TIME, load_spend, load_star
from spendmart.sources.feeds import (
    PODCAST_ADS,
    STANDARD_FEEDS,
    TIKTOK_ADS,
    read_feeds,
    read_stored_feeds,
    union_feeds,
)
from spendmart.sources.folders import read_inbox
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Warehouse


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the star schema; return the fact table joined to all three dimensions."""
    star = build_star(
        read_feeds(spark, data_dir), Warehouse.temporary(spark), SNAPSHOT_TIME
    )
    return star.with_campaign_names(star.campaign_days("week", "is_weekend")).select(
        "campaign_sk",
        "full_date",
        "campaign_id",
        "campaign_name",
        col("platform").alias("platform_name"),
        "week",
        "is_weekend",
        *FACT_MEASURES,
        UPDATED_AT,
    )


def onboard_new_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema with the podcast feed as a fourth platform; return the fact table."""
    feeds = read_feeds(spark, data_dir, (*STANDARD_FEEDS, PODCAST_ADS))
    star = build_star(feeds, Warehouse.temporary(spark), SNAPSHOT_TIME)
    return star.with_campaign_names(star.campaign_days()).select(
        "campaign_sk",
        "full_date",
        "platform_sk",
        col("platform").alias("platform_name"),
        "campaign_name",
        *FACT_MEASURES,
    )


def write_keyed_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema in a lookup-optimized layout and run three key lookups.

    Returns the fact rows for the campaign with the most spend rows, for 2025-12-15 and for TikTok.
    """
    spend = materialize(load_spend(spark, data_dir), "spend")
    star = derive_star(spend, STANDARD_FEEDS, SNAPSHOT_TIME, is_stored=True)
    fact = publish_for_lookups(star, Warehouse.temporary(spark)).fact
    top_key = (
        spend.groupBy("campaign_sk")
        .count()
        .orderBy(desc("count"), "campaign_sk")
        .limit(1)
    )
    filters = {
        "campaign": col("campaign_sk") == top_key.select("campaign_sk").scalar(),
        "date": col("date_sk") == surrogate_key(lit("2025-12-15")),
        "platform": col("platform_sk") == surrogate_key(lit(TIKTOK_ADS.platform)),
    }
    matches = tagged_union(
        {name: fact.where(cond) for name, cond in filters.items()}, "lookup"
    )
    return matches.select("lookup", *FACT_KEYS, *FACT_MEASURES)


def export_bi_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the star schema as CSV partitioned by month, and read it back."""
    target = Warehouse.temporary(spark)
    export.export_extract(load_star(spark, data_dir, with_names=True), target)
    return export.read_extract(target)


def land_raw_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the delivered lines; return each line's destination table and stored campaign name."""
    release = raw_tables.land_lines(
        read_inbox(spark, data_dir), Warehouse.temporary(spark)
    )
    landed = {
        spec.raw_table: stage_feed(release.read(spec.raw_table), spec).select(
            col("raw_id").alias("id"), "synced_timestamp", "campaign_name"
        )
        for spec in STANDARD_FEEDS
    }
    rejects = raw_tables.REJECTS.name
    rejected_df = release.read(rejects).select(
        lit(rejects).alias("destination"), "id", "reason"
    )
    return tagged_union(landed, "destination").unionByName(
        rejected_df, allowMissingColumns=True
    )


def dedupe_raw_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each feed to the latest version per row id, then write and return the result."""
    target = Warehouse.temporary(spark)
    raw_tables.compact_feeds(read_feeds(spark, data_dir), target)
    return union_feeds(read_stored_feeds(target))


def raw_feed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feeds, upsert the delivered lines into them, and return the stored rows."""
    target = Warehouse.temporary(spark)
    raw_tables.store_feeds(read_feeds(spark, data_dir), target)
    raw_tables.upsert_lines(read_inbox(spark, data_dir), target)
    return union_feeds(read_stored_feeds(target))


def fact_apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feeds and daily spend, apply the delivered lines, and return the spend changes."""
    feeds = read_feeds(spark, data_dir)
    target = Warehouse.temporary(spark)
    raw_tables.store_feeds(feeds, target)
    daily_spend.load_daily_spend(feeds, target)
    return daily_spend.apply_corrections(read_inbox(spark, data_dir), target)


def dim_campaigns_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign dimension, upsert the delivered lines into it, and return it."""
    target = Warehouse.temporary(spark)
    campaigns.upsert_campaigns(read_feeds(spark, data_dir), target, SNAPSHOT_TIME)
    incoming = lines_to_feeds(
        filter_valid_lines(validate_lines(read_inbox(spark, data_dir))), STANDARD_FEEDS
    )
    campaigns.upsert_campaigns(incoming, target, DELIVERY_TIME)
    return campaigns.read_campaigns(target)


def star_apply_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the star schema, apply each daily delivery, and return the fact table.

    The last delivery is applied twice to exercise idempotency.
    """
    inbox = read_inbox(spark, data_dir)
    target = Warehouse.temporary(spark)
    deliveries.initialize_star(read_feeds(spark, data_dir), target, SNAPSHOT_TIME)
    delivery_dates = sorted(
        day for (day,) in inbox.select("delivery_date").distinct().collect()
    )
    for day in delivery_dates + delivery_dates[-1:]:
        deliveries.apply_delivery(inbox, target, day, DELIVERY_TIME)

    star = StarSchema.read(target.current())
    changes = target.read(deliveries.FACT_CHANGES)
    n_rows = target.current().max_rows(FACT)
    # A campaign's changes fit in one row (at most one map entry per calendar day), so the fact
    # table needs only one shuffle on campaign_sk to join both the changes and the campaign names.
    changes_by_campaign = (
        spread(changes.join(broadcast(star.dates), "date_sk"), n_rows, "campaign_sk")
        .groupBy("campaign_sk")
        .agg(
            map_from_entries(collect_list(struct("full_date", "day"))).alias("changed")
        )
    )
    daily_totals = spread(star.campaign_days(), n_rows, "campaign_sk")
    fact = daily_totals.join(changes_by_campaign.hint("merge"), "campaign_sk", "left")
    return star.with_campaign_names(fact).select(
        "campaign_sk",
        "full_date",
        col("platform").alias("platform_name"),
        "campaign_name",
        *FACT_MEASURES,
        try_element_at("changed", "full_date").alias("last_changed"),
    )
