"""Query entry points that run the audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendmart.audits import arrivals, contents, irregularities, ledger, payloads
from spendmart.snapshot import load_spend, load_spend_and_star, load_star
from spendmart.sources.feeds import read_feeds
from spendmart.sources.warehouse import Warehouse


def preview_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest rows of each staged feed, to spot-check a load."""
    return contents.get_latest_rows(read_feeds(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each staged column: null and distinct counts, min, max and most frequent value."""
    return contents.profile_columns(load_spend(spark, data_dir))


def campaign_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaign ids used by multiple platforms."""
    return contents.find_id_collisions(load_spend(spark, data_dir))


def strict_cast_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every raw value that would fail a build with strict typing."""
    return payloads.find_cast_failures(read_feeds(spark, data_dir))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payload keys and JSON types observed in each feed, and when each appeared."""
    return payloads.detect_schema_drift(read_feeds(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sync lag statistics per platform and spend month."""
    return arrivals.compute_arrival_lags(load_spend(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend at month-end close with the current total for each restated campaign-month."""
    return arrivals.find_restatements(load_spend(spark, data_dir))


def sync_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 36 hours between a feed's syncs."""
    return arrivals.find_sync_outages(read_feeds(spark, data_dir))


def resync_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the spend overcount from charges synced more than once."""
    return ledger.compute_resync_overcount(load_spend(spark, data_dir))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of ten fact rows per platform and month."""
    return ledger.sample_for_invoice_audit(load_star(spark, data_dir))


def spend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the spend rows excluded from the fact table, and reconcile row counts and costs."""
    spend, star = load_spend_and_star(spark, data_dir)
    snapshot = ledger.publish_reconciliation(spend, star, Warehouse.temporary(spark))
    return snapshot.read(ledger.RECONCILIATION_TABLE)


def conflicting_row_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate row ids with a conflicting campaign id, campaign name, cost or date."""
    return irregularities.conflicting_versions(read_feeds(spark, data_dir))


def credit_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit (negative cost) to the charge it reverses, if any."""
    return irregularities.match_credits(load_spend(spark, data_dir))


def skipped_spend_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which running campaigns have no spend row, a sign of incomplete loads."""
    return irregularities.find_skipped_days(load_star(spark, data_dir))
