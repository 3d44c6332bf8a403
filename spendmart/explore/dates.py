"""Spend date distributions, including dates outside the calendar. Useful for finding outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff

from spendmart.functions.dates import calendar_attributes
from spendmart.models.dimensions import CALENDAR_DAYS, calendar
from spendmart.models.spend import spend_measures
from spendmart.snapshot import load_spend
from spendmart.sources.scratch import materialize


def calendar_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar's first and last day, and the latest spend date it should cover."""
    return load_spend(spark, data_dir).agg(
        F.min("ad_date").alias("first_day"),
        date_add(F.min("ad_date"), CALENDAR_DAYS - 1).alias("last_day"),
        F.max("ad_date").alias("latest_spend_date"),
    )


def calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spend rows for every calendar day, including days with no rows."""
    counts_df = _count_rows_by_date(spark, data_dir)
    coverage_df = calendar(counts_df).join(
        counts_df, col("full_date") == col("ad_date"), "left"
    )
    return coverage_df.select("full_date", "n_rows").fillna({"n_rows": 0})


def days_since_first_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spend date's day offset from the earliest. The fact table drops offsets >= 730."""
    df = _count_rows_by_date(spark, data_dir)
    return df.withColumn(
        "day_number", datediff("ad_date", df.agg(F.min("ad_date")).scalar())
    )


def spend_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by calendar year."""
    return _spend_by("year", spark, data_dir)


def spend_by_month_of_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by month of year (1 to 12)."""
    return _spend_by("month", spark, data_dir)


def spend_by_iso_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by ISO week number (1 to 53)."""
    return _spend_by("week", spark, data_dir)


def spend_by_weekday_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by weekday number (Monday = 1, Sunday = 7)."""
    return _spend_by("day_of_week", spark, data_dir)


def spend_by_weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend by English weekday name."""
    return _spend_by("day_name", spark, data_dir)


def spend_by_weekend_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate spend for weekends (Saturday and Sunday) versus weekdays."""
    return _spend_by("is_weekend", spark, data_dir)


def _spend_by(attribute: str, spark: SparkSession, data_dir: str) -> DataFrame:
    group_col = calendar_attributes(col("ad_date"))[attribute].alias(attribute)
    return load_spend(spark, data_dir).groupBy(group_col).agg(*spend_measures())


def _count_rows_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    counts_df = (
        load_spend(spark, data_dir).groupBy("ad_date").agg(count("*").alias("n_rows"))
    )
    return materialize(counts_df, "dates")
