"""Test that each data quality check detects its target defect and passes on clean data."""

from __future__ import annotations

import re
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, lit, when

from spendmart.models.spend import spend_rows
from spendmart.models.staging import stage_feeds
from spendmart.models.star import CAMPAIGNS, DATES, FACT, PLATFORMS, derive_star
from spendmart.plans.build import build_star
from spendmart.plans.publish import publish_if_sound
from spendmart.quality import checks
from spendmart.quality.quarantine import QUARANTINE_TABLE, quarantine_feeds
from spendmart.quality.report import QualityReport, run_checks
from spendmart.quality.suite import (
    check_star,
    check_target,
    not_null,
    standard_checks,
    unique,
)
from spendmart.sources.feeds import (
    PODCAST_ADS,
    STANDARD_FEEDS,
    TIKTOK_ADS,
    read_feeds,
    read_stored_feeds,
    union_feeds,
)
from spendmart.sources.folders import RAW_SCHEMA
from spendmart.sources.literals import literal_table
from tests.builders import AS_OF, get_file_mtimes, make_feeds, raw_row, write_tables
from tests.compare import collect_row_counts, get_formatted_plan


@pytest.fixture
def clean_feeds(spark):
    google_rows = [
        raw_row(1, campaign=1),
        raw_row(2, campaign=2),
        raw_row(3, day="2025-03-04"),
    ]
    return make_feeds(spark, google_rows, tiktok=[raw_row(1, spec=TIKTOK_ADS)])


def get_failed_checks(report: QualityReport) -> dict:
    return {
        result[:3]: result[4:]
        for result in report.results
        if result.status != checks.PASS
    }


def test_clean_build_passes_all_checks_and_is_not_modified(clean_feeds, warehouse):
    build_star(clean_feeds, warehouse, AS_OF)
    mtimes_before = get_file_mtimes(warehouse.root)
    report = check_target(clean_feeds, warehouse, AS_OF + timedelta(days=7))
    assert report.totals == {"pass": 77, "warn": 0, "error": 0}
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_stale_build_only_warns(clean_feeds, warehouse):
    build_star(clean_feeds, warehouse, AS_OF)
    report = check_target(clean_feeds, warehouse, AS_OF + timedelta(days=7, seconds=1))
    assert get_failed_checks(report) == {
        (FACT, "recency", "dbt_updated_at"): (1, "warn")
    }
    assert report.passed


def test_suite_detects_corrupted_star_schema(clean_feeds):
    star = derive_star(spend_rows(clean_feeds), STANDARD_FEEDS, AS_OF)
    corrupted_star = replace(
        star,
        campaigns=star.campaigns.where("campaign_id <> '1'").replace(
            "TikTok Ads", "TikTok"
        ),
        platforms=star.platforms.where("platform_name <> 'TikTok Ads'"),
        dates=star.dates.union(star.dates.where("full_date = '2025-03-09'")),
        fact=star.fact.union(star.fact.withColumn("total_ad_cost", lit(None))),
    )
    report = check_star(clean_feeds, stage_feeds(clean_feeds), corrupted_star, AS_OF)
    assert get_failed_checks(report) == {
        (CAMPAIGNS, "accepted_values", "platform"): (1, "error"),
        (PLATFORMS, "expected_platforms", "*"): (1, "error"),
        (DATES, "unique", "date_sk"): (1, "error"),
        (DATES, "unique", "full_date"): (1, "error"),
        (FACT, "not_null", "total_ad_cost"): (4, "error"),
        (FACT, "not_null_proportion", "total_ad_cost"): (1, "error"),
        (FACT, "no_duplicates", "*"): (4, "error"),
        (FACT, "relationships", "campaign_sk"): (2, "error"),
        (FACT, "relationships", "platform_sk"): (2, "error"),
        (FACT, "foreign_keys", "*"): (4, "warn"),
    }


def test_check_execution_error_does_not_affect_other_checks(spark):
    suite = [*not_null("t", ["id", "gone"]), unique("t", "id"), unique("absent", "id")]
    report = run_checks(spark, {"t": spark.range(3)}, suite)
    results = report.to_frame(spark).select("failures", "status").collect()
    assert results == [(0, "pass"), (None, "error"), (0, "pass"), (None, "error")]


def test_quality_gate_counts_nulls_without_extra_scans(
    spark, warehouse, tmp_path, monkeypatch
):
    # The malformed payload is synthetic test data.
    rows = [
        raw_row(1),
        raw_row(1),
        raw_row(None, None),
        (2, None, None),
        (3, AS_OF, "{broken"),
    ]
    feeds = read_feeds(spark, write_tables(tmp_path / "feeds", raw_google_ads=rows))
    dataframe_cls = type(spark.range(0))
    scans, original_first = [], dataframe_cls.first

    def record_scans_and_run(metrics_df):
        scans.extend(re.findall("ReadSchema: (.*)", get_formatted_plan(metrics_df)))
        return original_first(metrics_df)

    monkeypatch.setattr(dataframe_cls, "first", record_scans_and_run)
    report = publish_if_sound(feeds, warehouse, AS_OF).report
    raw_failures = {
        r[1:3]: r.failures for r in report.results if r.relation == "raw_google_ads"
    }
    assert raw_failures == {
        ("not_null", "id"): 1,
        ("not_null", "synced_timestamp"): 2,
        ("not_null", "raw_payload"): 1,
        ("unique", "id"): 1,
    }
    assert not any("raw_payload" in scan for scan in scans)
    assert sum("date_sk:string,platform_sk" in scan for scan in scans) == 1


def test_fact_failures_are_counted_per_row_and_missing_column_errors_are_isolated(
    spark,
):
    fact = literal_table(
        spark,
        [
            ("c", "d", "p", 1, 1),
            *[("c", "x", "x", None, 1), (None, None, "p", 2, None)] * 2,
        ],
        "campaign_sk string, date_sk string, platform_sk string, "
        "total_ad_cost int, number_of_records int",
    )
    tables = {
        FACT: fact,
        CAMPAIGNS: literal_table(spark, [("other",), (None,)], "campaign_sk string"),
        DATES: literal_table(spark, [("d",), ("d",)], "date_sk string"),
        PLATFORMS: literal_table(spark, [("p",)], "platform_sk string"),
    }
    suite = [
        c
        for c in standard_checks(STANDARD_FEEDS, AS_OF)
        if c.relation == FACT and c.tallies
    ]

    def count_failures(selected_checks, **table_overrides) -> list:
        report = run_checks(spark, {**tables, **table_overrides}, selected_checks)
        return [result.failures for result in report.results]

    stale_fact = fact.withColumn(
        "dbt_updated_at", lit("2025-01-01").cast("timestamp_ntz")
    )
    assert count_failures(suite, **{FACT: stale_fact}) == [
        2,
        2,
        0,
        2,
        2,
        3,
        2,
        2,
        1,
        1,
        2,
    ]
    assert count_failures(suite, **{FACT: stale_fact.limit(0)}) == [0] * 11
    not_null_check, *_, recency_check, foreign_key_check = suite
    assert count_failures([recency_check, foreign_key_check]) == [None, 2]
    assert count_failures(
        [not_null_check, foreign_key_check], **{DATES: spark.range(1)}
    ) == [2, None]


def test_additional_feed_adds_its_own_checks():
    assert len(standard_checks([*STANDARD_FEEDS, PODCAST_ADS], AS_OF)) == 77 + 13


@pytest.mark.parametrize(
    ("n_rows", "n_null", "fails"), [(100, 1, 0), (100, 2, 1), (0, 0, 0)]
)
def test_not_null_proportion_passes_at_exactly_99_percent(spark, n_rows, n_null, fails):
    df = spark.range(n_rows).select(when(col("id") >= n_null, 1).alias("cost"))
    assert checks.check_not_null_proportion(df, ["cost"]).count() == fails


def test_row_with_two_orphaned_keys_is_listed_twice_but_counted_once(spark):
    fact = literal_table(spark, [(1, 1), (9, 9), (None, 1)], "a int, b int")
    dimensions = {key: literal_table(spark, [(1,), (1,)], f"{key} int") for key in "ab"}
    assert sorted(checks.find_orphaned_keys(fact, dimensions).collect()) == [
        ("a", 9, 9),
        ("b", 9, 9),
    ]
    assert checks.check_foreign_keys(fact, dimensions).collect() == [(1, "warn")]
    assert checks.check_foreign_keys(fact.where("a = 1"), dimensions).collect() == [
        (0, "pass")
    ]


def test_null_parent_key_does_not_mask_orphaned_keys(spark):
    parent = literal_table(spark, [(0,), (None,)], "key bigint")
    assert checks.check_relationships(
        spark.range(2), "id", parent, "key"
    ).collect() == [(1,)]


def test_empty_relation_reports_all_platforms_missing(spark):
    empty_df = literal_table(spark, [], "name string")
    assert checks.check_expected_platforms(empty_df, "name", ["A"]).collect() == [
        ("missing", "A")
    ]


def test_future_date_check_defaults_to_current_date(spark):
    past = date.today() - timedelta(2)
    future = date.today() + timedelta(2)
    staged = stage_feeds(
        make_feeds(spark, [raw_row(1, day=past), raw_row(2, day=future)])
    )
    assert checks.check_future_dates(staged).collect() == [
        ("stg_google_ads", future, 1)
    ]


def test_range_bounds_are_inclusive(spark):
    df = literal_table(spark, [(1, 53), (0, 54), (None, None)], "month int, week int")
    out_of_range = checks.check_range(df, {"month": (1, 12), "week": (1, 53)})
    assert out_of_range.collect() == [(0, 54, "month", 0), (0, 54, "week", 54)]


def test_every_raw_row_is_clean_or_quarantined_after_rerun(
    spark, awkward_dir, warehouse
):
    feeds = read_feeds(spark, awkward_dir)
    for _ in range(2):
        quarantine_feeds(feeds, warehouse, AS_OF.date())
    valid_feeds = read_stored_feeds(warehouse)
    assert all(raw.schema == RAW_SCHEMA for raw in valid_feeds.values())
    quarantined_counts = collect_row_counts(
        warehouse.read(QUARANTINE_TABLE).drop("reasons")
    )
    assert collect_row_counts(
        union_feeds(valid_feeds)
    ) + quarantined_counts == collect_row_counts(union_feeds(feeds))
