"""Tests for the star schema's dimensions, fact table and campaign name history."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from itertools import combinations, groupby, product

import pytest

from spendmart.functions.dates import WeekStyle, build_time
from spendmart.models.dimensions import calendar, aggregate_observations
from spendmart.models.history import build_name_history
from spendmart.models.spend import spend_rows
from spendmart.models.star import derive_star
from spendmart.sources.feeds import GOOGLE_ADS, STANDARD_FEEDS, TIKTOK_ADS
from spendmart.sources.literals import literal_table
from tests.builders import AS_OF, make_feeds, make_star, md5, raw_row
from tests.compare import collect_row_counts


def make_spend_dates(spark, *days):
    return literal_table(spark, [(day,) for day in days], "ad_date date")


def test_fact_sums_all_rows_per_campaign_and_day(spark):
    rows = [
        *[raw_row(1, campaign=1, cost=99999999.99)] * 2,
        raw_row(2, campaign=2, cost=10.10),
        raw_row(None, campaign=2, cost=-20.20),
        raw_row(3, campaign=3, cost=None),
    ]
    star = derive_star(spend_rows(make_feeds(spark, rows)), STANDARD_FEEDS, AS_OF)
    date_sk = md5("2025-03-03")
    platform_sk = md5("Google Ads")
    assert set(collect_row_counts(star.fact)) == {
        (
            md5("1-Google Ads"),
            date_sk,
            platform_sk,
            Decimal("199999999.98"),
            2,
            AS_OF,
            AS_OF,
        ),
        (md5("2-Google Ads"), date_sk, platform_sk, Decimal("-10.10"), 1, AS_OF, AS_OF),
        (md5("3-Google Ads"), date_sk, platform_sk, None, 1, AS_OF, AS_OF),
    }


def test_calendar_range_limits_fact_but_not_campaign_dimension(spark):
    start_date = date(2023, 10, 1)
    days = [start_date, start_date + timedelta(729), start_date + timedelta(730), None]
    star = make_star(
        spark, [(campaign_id, day, 1) for campaign_id, day in enumerate(days)]
    )
    assert sorted(row.full_date for row in star.campaign_days().collect()) == days[:2]
    assert (star.dates.count(), star.campaigns.count()) == (730, 4)


def test_fact_keeps_unknown_platform_with_null_surrogate_key(spark):
    feeds = make_feeds(spark, [raw_row(1)], tiktok=[raw_row(1, spec=TIKTOK_ADS)])
    fact_df = derive_star(spend_rows(feeds), [GOOGLE_ADS], AS_OF).fact
    assert {row.platform_sk for row in fact_df.collect()} == {md5("Google Ads"), None}


@pytest.mark.parametrize("with_names", [True, False])
def test_current_campaign_name_comes_from_latest_sync(spark, with_names):
    earlier_ts = "2025-03-04 08:00:00"
    later_ts = "2025-03-05 08:00:00"
    rows = [
        raw_row(9, earlier_ts, campaign=1, name="old", day="2025-03-09"),
        raw_row(1, later_ts, campaign=1, name="latest sync", day=None),
        raw_row(99, None, campaign=1, name="no time"),
        raw_row(None, later_ts, campaign=2, name="no id"),
        raw_row(2, later_ts, campaign=2, name="greatest id"),
        raw_row(3, later_ts, campaign=3, name="￮"),
        raw_row(3, later_ts, campaign=3, name="😀"),
        raw_row(4, earlier_ts, campaign=4, name="since removed"),
        raw_row(5, later_ts, campaign=4, name=None),
    ]
    spend_df = spend_rows(make_feeds(spark, rows))
    campaigns_df = derive_star(
        spend_df, STANDARD_FEEDS, AS_OF, with_names=with_names
    ).campaigns
    names = dict(campaigns_df.select("campaign_id", "campaign_name").collect())
    assert names == {"1": "latest sync", "2": "greatest id", "3": "😀", "4": None}


@pytest.mark.parametrize("id_type", ["bigint", "decimal(30,0)"])
def test_syncs_are_ordered_by_timestamp_then_id(spark, configure, id_type):
    # 2025-03-09 02:30 falls in this time zone's DST gap, which must not affect the ordering.
    configure({"spark.sql.session.timeZone": "America/New_York"})
    times = [
        None,
        "-200000-01-01",
        "0001-01-01",
        "2025-03-09 02:30:00",
        "2025-03-09 03:00:00",
    ]
    times += [
        "9999-12-31 23:59:59.999998",
        "9999-12-31 23:59:59.999999",
        "+200000-01-01",
    ]
    syncs = product(times, [None, -(2**63), 0, 2**63 - 2, 2**63 - 1])
    rows = [
        (campaign_id, name, *sync)
        for campaign_id, pair in enumerate(combinations(syncs, 2))
        for name, sync in zip(("old", "new"), pair)
    ]
    schema = f"campaign_id int, campaign_name string, synced string, raw_id {id_type}"
    spend_df = literal_table(spark, rows, schema).selectExpr(
        "*", "CAST(synced AS timestamp_ntz) AS synced_timestamp"
    )
    latest_df = aggregate_observations(spend_df, ["campaign_id"]).select(
        "sighting.campaign_name", "n_rows"
    )
    assert collect_row_counts(latest_df) == {("new", 2): len(rows) // 2}


def test_calendar_attributes_around_new_year(spark):
    calendar_df = calendar(make_spend_dates(spark, "2024-12-27"), days=4).drop(
        "date_sk", "full_date"
    )
    assert list(collect_row_counts(calendar_df)) == [
        (2024, 12, 52, 5, "Friday", False),
        (2024, 12, 52, 6, "Saturday", True),
        (2024, 12, 52, 7, "Sunday", True),
        (2024, 12, 1, 1, "Monday", False),
    ]


def test_sunday_zero_week_style_preserves_weekend_flag(spark):
    style = WeekStyle(sunday_zero=True, short_names=True)
    calendar_df = calendar(make_spend_dates(spark, "2024-12-28"), 3, style)
    attributes_df = calendar_df.select("day_of_week", "day_name", "is_weekend")
    assert list(collect_row_counts(attributes_df)) == [
        (6, "Sat", True),
        (0, "Sun", True),
        (1, "Mon", False),
    ]


def test_calendar_lengths(spark):
    assert (
        calendar(
            make_spend_dates(spark, "2020-01-01", None, "2024-01-01"), days=None
        ).count()
        == 1462
    )
    assert calendar(make_spend_dates(spark, None)).count() == 0
    with pytest.raises(ValueError, match="at least one day"):
        calendar(make_spend_dates(spark), days=0)


def test_build_time_is_utc_and_defaults_to_now():
    assert (
        build_time(datetime(2026, 1, 1, 2, tzinfo=timezone(timedelta(hours=2))))
        == AS_OF
    )
    now = datetime.now(timezone.utc).replace(tzinfo=None)
    assert abs(build_time() - now) < timedelta(minutes=1)


@pytest.mark.parametrize("rename_chance", [0, 0.01, 0.5])
def test_name_history_merges_versions_across_slices(spark, many_slices, rename_chance):
    rng = random.Random(3)
    rows, expected = [], []
    for campaign_id, n_syncs in ((1, 500), (2, 1), (3, 60)):
        name, timeline = "a", []
        for minute in range(n_syncs):
            name = rng.choice("abA") if rng.random() < rename_chance else name
            timeline.append((AS_OF + timedelta(minutes=minute), name))
        rows += [
            raw_row(1, str(ts), campaign=campaign_id, name=name)
            for ts, name in timeline
        ]

        version_starts = [
            next(group) for _, group in groupby(timeline, key=lambda sync: sync[1])
        ]
        version_ends = [ts for ts, _ in version_starts[1:]] + [None]
        for version, ((start, name), end) in enumerate(
            zip(version_starts, version_ends), 1
        ):
            expected.append(
                (
                    md5(f"{campaign_id}-Google Ads"),
                    version,
                    name,
                    start,
                    end,
                    end is None,
                )
            )

    history_df = build_name_history(
        spend_rows(make_feeds(spark, rng.sample(rows, len(rows))))
    )
    assert sorted(collect_row_counts(history_df).elements()) == sorted(expected)
