"""Test reports and audits on a few synthetic charges, so results can be verified by hand."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendmart.audits import arrivals, irregularities, ledger
from spendmart.models.history import build_name_history
from spendmart.models.spend import spend_rows
from spendmart.models.star import derive_star
from spendmart.reports import periods, rankings, timelines, totals
from spendmart.sources.feeds import STANDARD_FEEDS
from tests.builders import AS_OF, make_feeds, make_star, raw_row
from tests.compare import collect_row_counts


def march(day: int) -> date:
    return date(2025, 3, day)


def collect_sorted(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, df.select(*columns).collect()))


def test_reports_accept_filtered_star_schema(spark):
    star = make_star(spark, [(1, march(1), 1), (1, march(3), 2), (2, "2025-04-01", 4)])
    weekday_star = star.where(dates=~col("is_weekend"))
    quarterly_spend = totals.spend_by_period(weekday_star, ["quarter"])
    assert collect_sorted(quarterly_spend, "period_start", "total_ad_cost") == [
        (date(2025, 1, 1), 2),
        (date(2025, 4, 1), 4),
    ]
    platform_spend = totals.spend_by_platform(
        star.where(campaigns=col("campaign_id") == "1")
    )
    assert platform_spend.collect() == [("Google Ads", 3, 2, 1, 1.0)]
    with pytest.raises(ValueError, match="fortnight"):
        totals.spend_by_period(star, ["fortnight"])


def test_spend_bridge_breaks_down_change_by_type(spark):
    costs = {1: (None, 5), 2: (7, None), 3: (10, 13), 4: (10, 9)}
    months = (march(9), date(2025, 4, 9))
    star = make_star(
        spark, [(c, day, cost) for c in costs for day, cost in zip(months, costs[c])]
    )
    april = periods.spend_change_bridge(star).where(
        "month = '2025-04-01' AND opening_cost > 0"
    )
    assert april.drop("platform", "month").collect() == [(27, 5, -7, 3, -1, 27)]


def test_tier_ends_at_cumulative_share_threshold(spark):
    star = make_star(
        spark, [(c, march(3), cost) for c, cost in enumerate([80, 15, 4, 1, -9])]
    )
    ranked = rankings.spend_concentration(star)
    assert collect_sorted(ranked, "running_cost", "tier") == [
        (80, "A"),
        (95, "B"),
        (99, "C"),
        (100, "C"),
    ]


def test_flights_split_only_on_gaps_longer_than_two_days(spark):
    costs = {7: 1, 10: 1, 12: 0, 14: 1}
    flights = timelines.flights(
        make_star(spark, [(1, march(d), costs[d]) for d in costs])
    )
    assert sorted(flights.drop("campaign_sk").collect()) == [
        (1, march(7), march(10), 2, 2, None),
        (2, march(14), march(14), 1, 1, 3),
    ]


def test_rolling_totals_use_calendar_days(spark):
    star = make_star(spark, [(1, march(1), 5), (1, march(2), None), (1, march(4), -1)])
    series = timelines.rolling_spend(star, spans=[3]).orderBy("full_date")
    assert series.select("has_fact", "cost_3d", "lifetime_cost").collect() == [
        (True, 5, 5),
        (True, 5, 5),
        (False, 5, 5),
        (True, -1, 4),
    ]


@pytest.mark.parametrize(("cost", "is_spike"), [(0.45, False), (0.46, True)])
def test_spike_must_exceed_three_times_the_median(spark, cost, is_spike):
    costs = [*[0.1] * 4, *[0.2] * 4, cost]
    star = make_star(
        spark, [(1, march(day), amount) for day, amount in enumerate(costs, 1)]
    )
    actual = collect_sorted(timelines.spikes(star), "history_days", "median_cost")
    assert actual == ([(8, 0.15)] if is_spike else [])


def test_spend_is_attributed_to_end_of_day_campaign_name(spark):
    rows = [
        raw_row(1, "2025-03-05 08:00:00", name="first", day=march(4), cost=1),
        raw_row(2, "2025-03-05 09:00:00", name="second", day=march(5), cost=2),
        raw_row(3, "2025-03-05 23:59:59", name="third", day=march(6), cost=4),
    ]
    spend = spend_rows(make_feeds(spark, rows))
    star = derive_star(spend, STANDARD_FEEDS, AS_OF)
    spend_by_name = timelines.spend_by_name_in_force(star, build_name_history(spend))
    assert collect_sorted(spend_by_name, "campaign_name", "total_ad_cost") == [
        ("first", 1),
        ("third", 6),
    ]


def test_reconciliation_stores_rows_excluded_by_early_outlier_date(spark, warehouse):
    rows = [
        raw_row(None, day="1999-01-01", cost=1),
        raw_row(2, cost=2),
        raw_row(3, day=None),
    ]
    spend = spend_rows(make_feeds(spark, rows))
    ledger.publish_reconciliation(
        spend, derive_star(spend, STANDARD_FEEDS, AS_OF), warehouse
    )

    excluded = collect_sorted(warehouse.read(ledger.EXCLUDED_TABLE), "raw_id", "reason")
    assert excluded == [(2, "after_calendar"), (3, "no_date")]
    google_row = (
        warehouse.read(ledger.RECONCILIATION_TABLE)
        .where("platform = 'Google Ads'")
        .first()
    )
    assert (
        google_row.raw_rows,
        google_row.fact_records,
        google_row.uncounted_rows,
    ) == (3, 0, 1)
    assert (google_row.fact_cost, google_row.dropped_cost, google_row.no_date_cost) == (
        1,
        2,
        10,
    )


def test_outage_threshold_is_exclusive_and_catch_up_window_is_one_day(spark):
    start = datetime(2025, 3, 1)
    threshold = timedelta(hours=36)
    epsilon = timedelta(microseconds=1)
    resumed_at = start + 2 * threshold + epsilon
    timestamps = [
        start,
        start + threshold,
        resumed_at,
        resumed_at + timedelta(1) - epsilon,
        resumed_at + timedelta(1),
    ]
    feeds = make_feeds(spark, [raw_row(1, str(ts)) for ts in timestamps])
    gaps = collect_sorted(
        arrivals.find_sync_outages(feeds), "gap_start", "gap_end", "catch_up_rows"
    )
    assert gaps == [(start + threshold, resumed_at, 2)]
    with pytest.raises(ValueError, match="at least a day"):
        arrivals.find_sync_outages(feeds, longer_than=timedelta(hours=6))


def test_credit_matches_only_earlier_charge_in_same_campaign(spark):
    charges = [(1, 1, 50), (1, 3, 50), (1, 8, -50), (1, 9, 50), (2, 8, -50), (2, 9, 50)]
    rows = [
        raw_row(1, campaign=c, day=march(day), cost=cost) for c, day, cost in charges
    ]
    credits = irregularities.match_credits(
        spend_rows(make_feeds(spark, rows))
    ).collect()
    assert {row.days_to_credit for row in credits} == {5, None}


def test_each_charge_matches_at_most_one_credit_and_all_credits_are_listed(spark):
    double_refund = [(1, march(1), 50), (1, march(2), -50), (1, march(3), -50)]
    two_pairs = [
        (1, march(1), 7),
        (1, march(2), 7),
        (1, march(5), -7),
        (1, march(6), -7),
    ]
    bulk_refund = [*[(1, march(1), 9)] * 2, (1, march(4), 9), *[(1, march(4), -9)] * 5]
    null_keys = [(None, march(1), 3), (None, march(2), -3), (1, None, 4), (1, None, -4)]
    charges = double_refund + two_pairs + bulk_refund + null_keys
    rows = [raw_row(1, campaign=c, day=day, cost=cost) for c, day, cost in charges]
    credits = irregularities.match_credits(spend_rows(make_feeds(spark, rows)))
    actual = credits.select(
        "amount", F.day("credit_date"), F.day("charge_date"), "n_credits"
    )
    assert collect_row_counts(actual) == Counter(
        [(50, 2, 1, 1), (50, 3, None, 1), (7, 5, 2, 1), (7, 6, 1, 1)]
        + [
            (9, 4, 4, 1),
            (9, 4, 1, 2),
            (9, 4, None, 2),
            (3, 2, None, 1),
            (4, None, None, 1),
        ]
    )


def test_each_missing_day_is_reported_with_gap_length(spark):
    days_by_campaign = {
        1: [1, 2, 3, 4, 7, 8],
        2: [4, 7],
        3: [1, 8],
        4: [5, 6, 7],
        None: [1, 9],
    }
    star = make_star(
        spark, [(c, march(d), 1) for c, days in days_by_campaign.items() for d in days]
    )
    gaps = irregularities.find_skipped_days(star).withColumn("day", F.day("full_date"))
    assert collect_sorted(
        gaps, "gap_days", "day", "skipped_campaigns", "running_campaigns"
    ) == [
        *[(2, 5, 2, 3), (2, 6, 2, 4)],
        *[
            (6, 2, 1, 2),
            (6, 3, 1, 2),
            (6, 4, 1, 2),
            (6, 5, 1, 3),
            (6, 6, 1, 4),
            (6, 7, 1, 2),
        ],
    ]
