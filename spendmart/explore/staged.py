"""Diagnostic queries for staged feeds and spend rows, before filtering to the calendar range."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, to_date

from spendmart.functions.money import total
from spendmart.models.spend import daily_spend
from spendmart.models.staging import register_staged_views, stage_feeds
from spendmart.operators.filters import filter_without_pushdown, having_values
from spendmart.operators.ranking import first_per_key
from spendmart.operators.unions import tagged_union, union_all
from spendmart.quality.checks import has_future_date, has_negative_cost
from spendmart.snapshot import SNAPSHOT_TIME, load_spend, publish_and_read_back
from spendmart.sources.feeds import read_feeds, union_feeds


def staged_view_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staged views and query each one's row count and total cost with SQL."""
    query = """
        SELECT :view AS relation, count(*) AS n_rows, sum(ad_cost) AS total_ad_cost
        FROM IDENTIFIER(:view)
    """
    views = register_staged_views(read_feeds(spark, data_dir))
    return union_all(spark.sql(query, {"view": view}) for view in views)


def staged_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the platform, date and cost of every staged row, including duplicates."""
    staged_dfs = stage_feeds(read_feeds(spark, data_dir)).values()
    return union_all(df.select("platform", "ad_date", "ad_cost") for df in staged_dfs)


def staged_charges_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, date and cost of every staged row, tagged with its source view."""
    staged_dfs = stage_feeds(read_feeds(spark, data_dir))
    charges = {
        view: df.select("raw_id", "ad_date", "ad_cost")
        for view, df in staged_dfs.items()
    }
    return tagged_union(charges, "tbl")


def dated_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend rows with a non-null date."""
    return having_values(load_spend(spark, data_dir), "ad_date")


def credit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend rows with a negative cost."""
    return filter_without_pushdown(load_spend(spark, data_dir), has_negative_cost())


def future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend rows dated after the snapshot date."""
    return filter_without_pushdown(
        load_spend(spark, data_dir), has_future_date(SNAPSHOT_TIME.date())
    )


def naming_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's most recently synced spend row, which determines its current name."""
    order_columns = ("synced_timestamp", "raw_id", "campaign_name")
    spend_df = load_spend(spark, data_dir).select("campaign_sk", *order_columns)
    return first_per_key(
        spend_df, ["campaign_sk"], [desc(column) for column in order_columns]
    )


def unlimited_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily spend per campaign, including dates outside the calendar range."""
    return (
        load_spend(spark, data_dir)
        .transform(having_values, "ad_date")
        .transform(daily_spend)
    )


def stored_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the result of :func:`unlimited_daily_spend` as a table and read it back."""
    return publish_and_read_back("daily_spend", unlimited_daily_spend(spark, data_dir))


def cost_by_platform_and_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum cost by platform and spend date. Null dates form their own group."""
    grouped = load_spend(spark, data_dir).groupBy("platform", "ad_date")
    return grouped.agg(total("ad_cost").alias("total_ad_cost"))


def records_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each campaign's rows with a non-null ``raw_id``, as the fact table counts records."""
    grouped = load_spend(spark, data_dir).groupBy("campaign_sk")
    return grouped.agg(count("raw_id").alias("number_of_records"))


def rows_by_sync_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows by platform and sync date."""
    sync_date = to_date("synced_timestamp").alias("sync_date")
    grouped = union_feeds(read_feeds(spark, data_dir)).groupBy("platform", sync_date)
    return grouped.agg(count("*").alias("n_rows"))


def last_date_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest spend date for each campaign."""
    grouped = load_spend(spark, data_dir).groupBy("campaign_sk")
    return grouped.agg(F.max("ad_date").alias("last_date"))


def earliest_spend_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar's start date. A single early outlier can empty the fact table."""
    return load_spend(spark, data_dir).agg(F.min("ad_date").alias("first_date"))


def raw_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows across all feeds."""
    return union_feeds(read_feeds(spark, data_dir)).agg(count("*").alias("n_rows"))


def names_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each platform's distinct campaign names, including historical ones."""
    return load_spend(spark, data_dir).select("platform", "campaign_name").distinct()


def renamed_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the campaigns with more than one distinct name."""
    grouped = load_spend(spark, data_dir).groupBy("campaign_sk")
    name_counts_df = grouped.agg(count_distinct("campaign_name").alias("n_names"))
    return name_counts_df.where(col("n_names") > 1)
