"""Split raw feeds into valid rows and a quarantine table that records failure reasons."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, isnotnull, isnull, when

from spendmart.models.staging import with_payload_fields
from spendmart.operators.lookups import sparse_lookup_join
from spendmart.quality.checks import check_unique, has_future_date, has_negative_cost
from spendmart.session import run_concurrently
from spendmart.sources.feeds import Feeds, FeedSpec, split_feeds, union_feeds
from spendmart.sources.folders import RAW_SCHEMA
from spendmart.sources.scratch import materialize
from spendmart.sources.warehouse import Snapshot, Warehouse

QUARANTINE_TABLE = "quarantine"


def flag_bad_rows(feeds: Feeds, today: date | None = None) -> DataFrame:
    """Return every raw row with its platform and comma-separated ``reasons`` (empty if valid).

    Duplicates are detected from the id column alone, and only candidate duplicates are shuffled.
    Payloads are parsed after the shuffle.
    """

    def flag_feed(spec: FeedSpec) -> DataFrame:
        duplicate_ids = materialize(check_unique(feeds[spec], "id"), "repeated-ids")
        parsed = with_payload_fields(
            sparse_lookup_join(feeds[spec], duplicate_ids, ["id"]), spec
        )
        reasons = defect_reasons(isnotnull("n_records"), today)
        return parsed.select(*RAW_SCHEMA.names, reasons.alias("reasons"))

    spark = next(iter(feeds.values())).sparkSession
    return union_feeds(dict(zip(feeds, run_concurrently(spark, flag_feed, feeds))))


def defect_reasons(is_duplicate: Column, today: date | None = None) -> Column:
    """Return the comma-separated failure reasons for a raw row with typed payload columns."""
    rules = {
        "null_id": isnull("id"),
        "repeated_id": is_duplicate,
        "null_sync_time": isnull("synced_timestamp"),
        "no_campaign_id": isnull("campaign_id"),
        "no_campaign_name": isnull("campaign_name"),
        "no_cost": isnull("ad_cost"),
        "no_date": isnull("ad_date"),
        "negative_cost": has_negative_cost(),
        "future_date": has_future_date(today),
    }
    return concat_ws(
        ",", *(when(condition, reason) for reason, condition in rules.items())
    )


def quarantine_feeds(
    feeds: Feeds, target: Warehouse, today: date | None = None
) -> Snapshot:
    """Publish each feed's valid rows to its raw table and all other rows to the quarantine table.

    Every raw row is written to exactly one table. Output from earlier runs is overwritten.
    """
    with target.next_release() as release:
        flagged = materialize(flag_bad_rows(feeds, today), "flagged")
        is_valid = col("reasons") == ""
        valid_feeds = split_feeds(flagged.where(is_valid), feeds)
        tables = {spec.raw_table: df for spec, df in valid_feeds.items()}
        release.write_all({**tables, QUARANTINE_TABLE: flagged.where(~is_valid)})
    return release
