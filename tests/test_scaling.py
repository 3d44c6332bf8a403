"""Test the physical plan properties that determine performance at scale."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql.functions import (
    col,
    floor,
    format_string,
    lit,
    spark_partition_id,
    when,
)

from spendmart.audits.contents import get_latest_rows
from spendmart.audits.irregularities import conflicting_versions
from spendmart.audits.ledger import sample_for_invoice_audit
from spendmart.estimates.predictions import impute_costs
from spendmart.models.spend import daily_spend, spend_rows
from spendmart.models.staging import stage_feed, with_parsed_payload
from spendmart.operators.filters import having_values
from spendmart.operators.lookups import lookup_join
from spendmart.plans.build import build_star
from spendmart.plans.queries import fact_apply_corrections
from spendmart.plans.raw_tables import land_lines, get_latest_versions
from spendmart.plans.sql import FACT_APPLY_CORRECTIONS
from spendmart.quality.quarantine import flag_bad_rows
from spendmart.quality.suite import standard_checks
from spendmart.reports import rankings, timelines, totals
from spendmart.sources.feeds import GOOGLE_ADS, STANDARD_FEEDS, read_feeds
from spendmart.sources.folders import read_inbox
from spendmart.sources.warehouse import Warehouse
from tests.builders import AS_OF
from tests.compare import assert_matches_sql, get_formatted_plan


def get_shuffle_keys(df) -> list[list[str]]:
    """Return the partitioning columns of each hash shuffle in the plan."""
    shuffles = re.findall(r"Arguments: hashpartitioning\((.*)", get_formatted_plan(df))
    return [re.findall(r"(\w+)#\d+", arguments) for arguments in shuffles]


def count_non_fallback_json_parses(plan: str) -> int:
    """Count the JSON parses in a plan, excluding fallbacks that run only to reparse a number."""
    fallback_parses = re.findall(
        r"IN \(DOU,OBJ,ARR\) THEN (?:(?!ELSE).)*?parseJson", plan
    )
    return plan.count("parseJson") - len(fallback_parses)


def count_shuffled_rows(df) -> int:
    """Execute the plan and return the total shuffle records written. AQE must be disabled."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@pytest.fixture(scope="module")
def star(spark, small_dir):
    return build_star(read_feeds(spark, small_dir), Warehouse.temporary(spark), AS_OF)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins so that only explicit broadcast hints apply."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_filters_do_not_reparse_payloads(spark, small_dir):
    raw = read_feeds(spark, small_dir)[GOOGLE_ADS]
    staged = stage_feed(raw, GOOGLE_ADS)
    parsed_plan = get_formatted_plan(with_parsed_payload(raw))
    filtered_plan = get_formatted_plan(
        staged.where("ad_cost > 0 AND ad_date > '2025-01-01' AND raw_id > 5")
    )
    assert (
        count_non_fallback_json_parses(filtered_plan)
        == count_non_fallback_json_parses(get_formatted_plan(staged))
        == count_non_fallback_json_parses(parsed_plan)
    )
    assert "GreaterThan(id,5)" in filtered_plan
    not_null_plan = get_formatted_plan(having_values(staged, "ad_cost", "ad_date"))
    assert not_null_plan.count("variant_get") == get_formatted_plan(staged).count(
        "variant_get"
    )


def test_landed_payload_scan_prunes_unused_fields(spark, small_dir, warehouse):
    landed = land_lines(read_inbox(spark, small_dir), warehouse).read(
        GOOGLE_ADS.raw_table
    )
    plan = get_formatted_plan(stage_feed(landed, GOOGLE_ADS).select("ad_date"))
    assert "parseJson" not in plan
    assert "ReadSchema: struct<raw_payload:struct<0:string>>" in plan


def test_daily_spend_is_partially_aggregated_before_single_shuffle(spark, small_dir):
    daily = daily_spend(spend_rows(read_feeds(spark, small_dir)))
    assert get_shuffle_keys(daily) == [["campaign_sk", "ad_date", "platform"]]
    assert "partial_sum" in get_formatted_plan(daily)
    assert "campaign_name" not in get_formatted_plan(daily)


def test_only_bounded_dimensions_are_broadcast(star, as_if_large):
    assert get_shuffle_keys(star.campaign_days()) == []
    assert "SortMergeJoin" in get_formatted_plan(totals.spend_by_campaign(star))


@pytest.mark.parametrize(
    "report",
    [timelines.rolling_spend, timelines.flights, timelines.spikes, impute_costs],
)
def test_campaign_windows_share_one_shuffle(star, as_if_large, report):
    assert get_shuffle_keys(report(star)) == [["campaign_sk"]]


def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, star):
    latest = get_latest_rows(read_feeds(spark, small_dir))
    for df in (
        latest,
        sample_for_invoice_audit(star),
        rankings.top_campaigns_by_month(star),
    ):
        assert re.search(r"row_number\(\), \d+, Partial", get_formatted_plan(df))


@pytest.mark.parametrize("hot_id", [77, None])
def test_quarantine_spreads_hot_id_across_partitions(spark, no_lookup_is_small, hot_id):
    id_col = col("id")
    raw = spark.range(30_000, numPartitions=12).select(
        when(id_col < 20_000, floor(id_col / 2)).otherwise(hot_id).alias("id"),
        lit(None).cast("timestamp_ntz").alias("synced_timestamp"),
        lit("{}").alias("raw_payload"),
    )
    flagged = (
        flag_bad_rows({GOOGLE_ADS: raw})
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(flagged) == 30_000
    assert sum("repeated_id" in row.reasons for row in flagged) == (
        30_000 if hot_id else 20_000
    )
    assert max(Counter(row.task for row in flagged).values()) < 4000


@pytest.mark.parametrize(
    "job",
    [
        flag_bad_rows,
        conflicting_versions,
        lambda feeds: get_latest_versions(feeds[GOOGLE_ADS]),
    ],
    ids=["quarantine", "conflicts", "compaction"],
)
def test_only_payloads_of_candidate_duplicates_are_shuffled(
    spark, no_lookup_is_small, configure, job
):
    configure({"spark.sql.adaptive.enabled": "false"})
    raw = spark.range(20_000, numPartitions=4).select(
        (col("id") % 19_900).alias("id"),
        lit(None).cast("timestamp_ntz").alias("synced_timestamp"),
        format_string('{"cost": %d}', "id").alias("raw_payload"),
    )
    result = job({GOOGLE_ADS: raw})
    # 200 rows have a duplicate id.
    assert 200 <= count_shuffled_rows(result) < 1000
    baseline_parse_count = get_formatted_plan(stage_feed(raw, GOOGLE_ADS)).count(
        "parseJson"
    )
    assert get_formatted_plan(result).count("parseJson") <= baseline_parse_count


def test_lookup_join_splits_every_hot_key_across_partitions(spark, no_lookup_is_small):
    df = spark.range(1500 * 40, numPartitions=10).select(
        (col("id") % 1500).alias("key")
    )
    lookup = spark.range(1500).selectExpr("int(id) AS key", "id AS value")
    joined = (
        lookup_join(df, lookup, ["key"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(joined) == 1500 * 40 and all(row.key == row.value for row in joined)
    assert max(Counter((row.key, row.task) for row in joined).values()) < 40


def test_id_and_key_checks_use_shared_scans(spark, small_dir):
    def get_check_sources(*check_names: str) -> set:
        suite = standard_checks(STANDARD_FEEDS, AS_OF)
        return {
            source
            for check in suite
            if check.name in check_names
            for source in check.tallies
        }

    raw_tables = {
        spec.raw_table: df for spec, df in read_feeds(spark, small_dir).items()
    }
    scans = [
        re.findall("ReadSchema: (.*)", get_formatted_plan(source(raw_tables)))
        for source in get_check_sources("unique")
    ]
    assert scans == [["struct<id:bigint>"]] * 3
    assert len(get_check_sources("relationships", "foreign_keys")) == 1


def test_corrections_match_reference_sql_with_large_lookups(
    spark, no_lookup_is_small, awkward_dir
):
    changes = fact_apply_corrections(spark, awkward_dir)
    assert_matches_sql(changes, FACT_APPLY_CORRECTIONS, awkward_dir)
