"""Diagnostics for failed data quality checks: duplicate ids, negative costs and date gaps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from spendmart.functions.money import ratio, total
from spendmart.models.spend import spend_rows
from spendmart.models.staging import PAYLOAD_COLUMNS
from spendmart.models.star import StarSchema
from spendmart.operators.filters import filter_without_pushdown
from spendmart.operators.lookups import sparse_lookup_join
from spendmart.quality.checks import check_unique
from spendmart.sources.feeds import Feeds
from spendmart.sources.scratch import materialize


def conflicting_versions(feeds: Feeds) -> DataFrame:
    """Find duplicate row ids with conflicting values, and list the fields that differ.

    Exact duplicates can be removed by compaction; conflicts are corrections or id collisions that
    need manual review. Duplicates are detected on the id column, so only their payloads are parsed.
    """

    def get_duplicate_rows(raw: DataFrame) -> DataFrame:
        duplicate_ids = materialize(check_unique(raw, "id"), "repeated-ids")
        return sparse_lookup_join(raw, duplicate_ids, ["id"], "semi")

    def name_if_conflicting(field: str) -> Column:
        is_partly_null = count(field).between(1, count("*") - 1)
        return when((F.min(field) != F.max(field)) | is_partly_null, field)

    return (
        spend_rows({spec: get_duplicate_rows(raw) for spec, raw in feeds.items()})
        .groupBy("platform", "raw_id")
        .agg(
            count("*").alias("n_rows"),
            concat_ws(",", *map(name_if_conflicting, PAYLOAD_COLUMNS)).alias(
                "disputed_fields"
            ),
            F.min("ad_cost").alias("lowest_cost"),
            F.max("ad_cost").alias("highest_cost"),
            total("ad_cost").alias("summed_cost"),
        )
        .where(col("disputed_fields") != "")
    )


def match_credits(spend: DataFrame) -> DataFrame:
    """Match each credit by campaign and amount to the latest unmatched charge on or before its day.

    ``n_credits`` counts the credits on one day that match charges from one ``charge_date``. These
    are most likely reversals. Credits with a null ``charge_date``, such as a second refund or one
    missing a campaign id or date, need investigation. Rows are pre-aggregated by campaign, amount
    and day to bound the size of each collected array.
    """
    cost = col("ad_cost")
    is_charge = (cost > 0) & isnotnull("campaign_id") & isnotnull("ad_date")
    window = Window.partitionBy("campaign_sk", "amount")
    balance = F.sum(col("charges") - col("credits")).over(window.orderBy("ad_date"))
    days = sort_array(collect_list(struct("ad_date", "charges", "credits", "balance")))
    return (
        filter_without_pushdown(spend, is_charge | (cost < 0))
        .groupBy("campaign_sk", F.abs(cost).alias("amount"), "ad_date")
        .agg(count_if(cost > 0).alias("charges"), count_if(cost < 0).alias("credits"))
        .withColumns({"balance": balance, "all_credits": F.sum("credits").over(window)})
        .where(col("all_credits") > 0)
        .groupBy("campaign_sk", "amount")
        .agg(days.alias("days"))
        .select("campaign_sk", "amount", inline(_match_credits_to_charges(col("days"))))
        .select(
            "campaign_sk",
            "credit_date",
            "amount",
            "n_credits",
            "charge_date",
            datediff("credit_date", "charge_date").alias("days_to_credit"),
        )
    )


def _match_credits_to_charges(days: Column) -> Column:
    """Match credits to charges in LIFO order by folding over ``days`` with a stack of open charges.

    Each stack entry holds one day's unmatched charges as an interval of the running balance. A
    sentinel with a null date and effectively no lower bound absorbs unmatched credits.
    """

    def make_entry(day: Column, low: Column, high: Column) -> Column:
        return struct(day.alias("day"), low.alias("low"), high.alias("high"))

    def merge_day(acc: Column, day: Column) -> Column:
        balance = day["balance"]
        peak = balance + day["credits"]
        stack = array_append(
            acc["stack"], make_entry(day["ad_date"], peak - day["charges"], peak)
        )

        def match_entry(entry: Column) -> Column:
            return struct(
                day["ad_date"].alias("credit_date"),
                entry["day"].alias("charge_date"),
                (entry["high"] - greatest(entry["low"], balance)).alias("n_credits"),
            )

        remaining = transform(
            stack, lambda x: x.withField("high", least(x["high"], balance))
        )
        pairs = F.filter(
            transform(stack, match_entry), lambda pair: pair["n_credits"] > 0
        )
        return struct(
            F.filter(remaining, lambda x: x["high"] > x["low"]).alias("stack"),
            concat(acc["pairs"], pairs).alias("pairs"),
        )

    sentinel = make_entry(lit(None), lit(-(2**62)), lit(0))
    initial_state = struct(array(sentinel), array()).cast(
        "struct<stack: array<struct<day: date, low: bigint, high: bigint>>, "
        "pairs: array<struct<credit_date: date, charge_date: date, n_credits: bigint>>>"
    )
    return aggregate(days, initial_state, merge_day, lambda acc: acc["pairs"])


def find_skipped_days(star: StarSchema) -> DataFrame:
    """Count campaigns in a gap between fact rows, per platform, day and gap length (``gap_days``).

    ``running_campaigns`` counts campaigns with fact rows both before and after the day. Occasional
    gaps are campaign pauses. A high ``skipped_share`` for one gap length indicates incomplete loads
    on those days, which row-level checks on the loaded data cannot detect.
    """
    window = Window.partitionBy("campaign_sk").orderBy("full_date")
    # Each fact row except a campaign's last starts an interval: its own date plus any gap after it.
    intervals = (
        star.campaign_days()
        .where("has_id")
        .withColumn(
            "gap_days", datediff(lead("full_date").over(window), "full_date") - 1
        )
        .withColumn("is_first", row_number().over(window) == 1)
        .where(isnotnull("gap_days"))
        .groupBy("platform", "full_date", "gap_days", "is_first")
        .count()
    )
    is_skipped = col("offset") > 0
    running_campaigns = F.sum("running").over(
        Window.partitionBy("platform", "full_date")
    )
    return (
        intervals.withColumn("offset", explode(sequence(lit(0), "gap_days")))
        .where(is_skipped | ~col("is_first"))
        .groupBy(
            "platform", date_add("full_date", "offset").alias("full_date"), "gap_days"
        )
        .agg(
            F.sum("count").alias("running"),
            F.sum(when(is_skipped, col("count"))).alias("skipped_campaigns"),
        )
        .withColumn("running", running_campaigns)
        .where(isnotnull("skipped_campaigns"))
        .withColumn("skipped_share", ratio(col("skipped_campaigns"), col("running")))
        .withColumnRenamed("running", "running_campaigns")
    )
