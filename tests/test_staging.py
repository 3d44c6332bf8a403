"""Test reading and staging feeds. The malformed payloads are synthetic test data."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr

from spendmart.audits.payloads import find_cast_failures, detect_schema_drift
from spendmart.functions.payload import parse_payload
from spendmart.models.spend import spend_rows, union_with_platform_first_key
from spendmart.models.staging import register_staged_views, stage_feed, stage_feeds
from spendmart.sources.feeds import (
    GOOGLE_ADS,
    TIKTOK_ADS,
    FeedSpec,
    read_catalog_feeds,
    read_feeds,
)
from spendmart.sources.folders import table_path
from tests.builders import make_feeds, md5, payload, raw_row
from tests.compare import collect_row_counts


def test_unparseable_value_nulls_only_its_own_column(spark):
    raw = make_feeds(spark, [raw_row(1, campaign="007", cost="12,50")])[GOOGLE_ADS]
    assert list(collect_row_counts(stage_feed(raw, GOOGLE_ADS))) == [
        (1, datetime(2025, 3, 4, 8), 7, "Seeds", None, date(2025, 3, 3), "Google Ads")
    ]


def test_stored_variant_payloads_match_text_payloads(spark, awkward_dir, tmp_path):
    text_feeds = read_feeds(spark, awkward_dir)
    for spec, raw in text_feeds.items():
        parsed = raw.withColumn("raw_payload", expr(parse_payload("raw_payload")))
        parsed.write.parquet(table_path(str(tmp_path), spec.raw_table))
    parsed_feeds = read_feeds(spark, str(tmp_path), parsed=True)
    assert collect_row_counts(spend_rows(parsed_feeds)) == collect_row_counts(
        spend_rows(text_feeds)
    )
    assert collect_row_counts(detect_schema_drift(parsed_feeds)) == collect_row_counts(
        detect_schema_drift(text_feeds)
    )
    valid_json_failures = find_cast_failures(text_feeds).where(
        "found_type <> 'malformed'"
    )
    assert collect_row_counts(find_cast_failures(parsed_feeds)) == collect_row_counts(
        valid_json_failures
    )
    with pytest.raises(PySparkException, match="unreadable values"):
        stage_feed(parsed_feeds[GOOGLE_ADS], GOOGLE_ADS, strict=True).count()


@pytest.mark.parametrize(
    "text",
    [
        '{"cost": 1',
        "",
        payload(campaign="x"),
        payload(cost=10**8),
        payload(day="2025-02-30"),
    ],
)
def test_strict_staging_raises_even_on_count(spark, text):
    raw = make_feeds(spark, [raw_row(1), (42, None, text)])[GOOGLE_ADS]
    with pytest.raises(
        PySparkException, match="unreadable values in raw_google_ads, id 42"
    ):
        stage_feed(raw, GOOGLE_ADS, strict=True).count()


def test_strict_staging_accepts_missing_values(spark):
    payloads = [None, "null", "{}", "[1]", payload(cost=None)]
    raw = make_feeds(spark, [(1, None, text) for text in payloads])[GOOGLE_ADS]
    assert collect_row_counts(
        stage_feed(raw, GOOGLE_ADS, strict=True)
    ) == collect_row_counts(stage_feed(raw, GOOGLE_ADS))


def test_staged_feeds_are_registered_as_temp_views(spark):
    register_staged_views(make_feeds(spark, [raw_row(1), raw_row(2, cost=2.5)]))
    assert spark.catalog.getTable("stg_google_ads").isTemporary
    assert spark.sql("SELECT sum(ad_cost) FROM stg_google_ads").first()[0] == Decimal(
        "12.50"
    )


def test_campaign_surrogate_keys(spark):
    feeds = make_feeds(
        spark,
        google=[raw_row(1, campaign=7), raw_row(2, campaign=None)],
        tiktok=[raw_row(3, spec=TIKTOK_ADS, campaign="7")],
    )
    assert dict(spend_rows(feeds).select("raw_id", "campaign_sk").collect()) == {
        1: md5("7-Google Ads"),
        2: "1019b754b73bc927c4a784d234270d2c",
        3: md5("7-TikTok Ads"),
    }
    platform_first = union_with_platform_first_key(stage_feeds(feeds).values())
    assert dict(platform_first.select("raw_id", "campaign_sk").collect()) == {
        1: md5("Google Ads-7"),
        2: None,
        3: md5("TikTok Ads-7"),
    }


def test_reads_feeds_from_catalog(spark, warehouse):
    feeds = make_feeds(spark, [raw_row(1), raw_row(None, None)])
    warehouse.publish({spec.raw_table: raw for spec, raw in feeds.items()})
    warehouse.register_views("landing")
    assert collect_row_counts(
        spend_rows(read_catalog_feeds(spark, "landing"))
    ) == collect_row_counts(spend_rows(feeds))


def test_feed_spec_derives_table_names_and_rejects_invalid_values():
    spec = FeedSpec("Radio & TV Spots", "Broadcast", "ref", "title", "fee", "aired")
    assert (spec.raw_table, spec.staged_view) == (
        "raw_radio_tv_spots",
        "stg_radio_tv_spots",
    )
    with pytest.raises(ValueError, match="id_type"):
        replace(spec, id_type="number")
    with pytest.raises(ValueError, match="table name"):
        replace(spec, platform="?")
