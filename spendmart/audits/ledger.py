"""Spend reconciliation: fact table exclusions, double-counted charges and invoice sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    least,
    lit,
    when,
)

from spendmart.functions.dates import month_start
from spendmart.functions.keys import surrogate_key
from spendmart.functions.money import total, sum_or_zero
from spendmart.models.star import StarSchema
from spendmart.operators.filters import having_values
from spendmart.operators.ranking import top_n_per_key
from spendmart.sources.warehouse import Snapshot, Warehouse

RECONCILIATION_TABLE = "spend_reconciliation"
EXCLUDED_TABLE = "excluded_spend"
NO_DATE = "no_date"
AFTER_CALENDAR = "after_calendar"


def publish_reconciliation(
    spend: DataFrame, star: StarSchema, target: Warehouse
) -> Snapshot:
    """Publish the reconciliation and its supporting excluded rows in one snapshot."""
    return target.publish(
        {
            RECONCILIATION_TABLE: reconcile(spend, star),
            EXCLUDED_TABLE: excluded_spend(spend, star),
        }
    )


def excluded_spend(spend: DataFrame, star: StarSchema) -> DataFrame:
    """Return the spend rows excluded from the fact table, with a ``reason`` column."""
    return _with_exclusion_reason(spend, star).where(col("reason").isNotNull())


def reconcile(spend: DataFrame, star: StarSchema) -> DataFrame:
    """Reconcile row counts and costs between the feeds and the fact table, per platform.

    Fact totals are read from the fact table itself, so a valid build satisfies::

        raw_rows    = fact_records + uncounted_rows + no_date_rows + dropped_rows
        staged_cost = fact_cost + no_date_cost + dropped_cost

    Uncounted rows have a null row id: they contribute to ``fact_cost`` but not ``fact_records``.
    """
    reason, cost = col("reason"), col("ad_cost")
    classified = _with_exclusion_reason(spend, star)
    staged_totals = classified.groupBy("platform").agg(
        count("*").alias("raw_rows"),
        total(cost).alias("staged_cost"),
        count_if(reason.isNull() & isnull("raw_id")).alias("uncounted_rows"),
        count_if(reason == NO_DATE).alias("no_date_rows"),
        total(when(reason == NO_DATE, cost)).alias("no_date_cost"),
        count_if(reason == AFTER_CALENDAR).alias("dropped_rows"),
        total(when(reason == AFTER_CALENDAR, cost)).alias("dropped_cost"),
    )
    fact_totals = star.fact.groupBy("platform_sk").agg(
        F.sum("number_of_records").alias("fact_records"),
        total("total_ad_cost").alias("fact_cost"),
    )
    return (
        star.platforms.withColumnRenamed("platform_name", "platform")
        .join(staged_totals, "platform", "left")
        .join(fact_totals, "platform_sk", "left")
        .select(
            "platform",
            "raw_rows",
            "staged_cost",
            "fact_records",
            "fact_cost",
            "uncounted_rows",
            "no_date_rows",
            "no_date_cost",
            "dropped_rows",
            "dropped_cost",
        )
        .fillna(0)
    )


def _with_exclusion_reason(spend: DataFrame, star: StarSchema) -> DataFrame:
    calendar_dates = broadcast(star.dates.select("full_date"))
    reason = when(isnull("ad_date"), NO_DATE).when(isnull("full_date"), AFTER_CALENDAR)
    joined = spend.join(calendar_dates, col("ad_date") == col("full_date"), "left")
    return joined.select(*spend.columns, reason.alias("reason"))


def compute_resync_overcount(spend: DataFrame) -> DataFrame:
    """Compute the spend overcount from charges synced more than once, per platform and month.

    Rows with the same campaign, day and cost are treated as duplicates. The fact table sums them.
    """
    charges = (
        having_values(spend, "campaign_id", "ad_date", "ad_cost")
        .groupBy("platform", "campaign_id", "ad_date", "ad_cost")
        .agg(count("*").alias("copies"), F.sum("ad_cost").alias("all_copies_cost"))
    )
    affected_campaign_id = when(col("copies") > 1, col("campaign_id"))
    return charges.groupBy("platform", month_start("ad_date").alias("month")).agg(
        F.sum("copies").alias("n_rows"),
        count("*").alias("n_charges"),
        total("all_copies_cost").alias("summed_cost"),
        total("ad_cost").alias("once_cost"),
        sum_or_zero(col("all_copies_cost") - col("ad_cost")).alias("overcount"),
        count_distinct(affected_campaign_id).alias("affected_campaigns"),
    )


def sample_for_invoice_audit(star: StarSchema, per_stratum: int = 10) -> DataFrame:
    """Sample fact rows deterministically for invoice checks, stratified by platform and month.

    The rows with the lowest key hashes are selected. ``weight`` is the number of fact rows that
    each sampled row represents.
    """
    stratum = ["platform", "month"]
    rows = star.campaign_days().withColumn("month", month_start("full_date"))
    hashed = rows.withColumn(
        "ticket", surrogate_key(col("campaign_sk"), col("date_sk"))
    )
    sampled = top_n_per_key(
        hashed, stratum, [asc("ticket"), asc("campaign_sk")], per_stratum
    )
    stratum_sizes = rows.groupBy(*stratum).agg(count("*").alias("stratum_rows"))
    weight = col("stratum_rows") / least("stratum_rows", lit(per_stratum))
    return (
        sampled.join(stratum_sizes, stratum)
        .select("campaign_sk", "full_date", *stratum, "total_ad_cost", "stratum_rows")
        .withColumn("weight", weight)
    )
