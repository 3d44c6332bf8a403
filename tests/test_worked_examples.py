"""Tests of queries on eight synthetic spend records against hand-derived rows and column types."""

from __future__ import annotations

import json
import math
from datetime import date, datetime, timedelta

import pytest

from spendmart.audits import queries as audits
from spendmart.estimates import queries as estimates
from spendmart.reports import queries as reports
from spendmart.sources.feeds import TIKTOK_ADS
from tests.builders import md5, raw_row, write_tables

GOOGLE = "Google Ads"
FACEBOOK = "Facebook Ads"
TIKTOK = "TikTok Ads"
MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
ONLY_GOOGLE = f"platform = '{GOOGLE}'"

# Each case is (query, result filter, expected column types, expected rows after filtering).
EXAMPLES = [
    (
        audits.conflicting_row_versions,
        "true",
        "string bigint bigint string charge charge total",
        [(GOOGLE, 5, 2, "ad_cost", 2, 8, 10)],
    ),
    (
        audits.campaign_id_collisions,
        "true",
        "string int string bigint total",
        [("7", 2, "Google Ads,TikTok Ads", 5, 230)],
    ),
    (
        audits.resync_overcount,
        ONLY_GOOGLE,
        "string date bigint bigint total total total bigint",
        [(GOOGLE, MARCH, 5, 4, 60, 50, 10, 1), (GOOGLE, APRIL, 1, 1, 100, 100, 0, 0)],
    ),
    (
        audits.late_arrivals,
        "month = '2025-03-01'",
        "string date bigint int int int int bigint total",
        [
            (GOOGLE, MARCH, 5, 2, 26, 26, 26, 1, 30),
            (TIKTOK, MARCH, 1, 1, 1, 1, 1, 0, 0),
        ],
    ),
    (
        audits.month_close_restatement,
        "true",
        "string date total total total bigint timestamp_ntz",
        [(md5("7-Google Ads"), MARCH, 20, 50, 30, 1, datetime(2025, 4, 3))],
    ),
    (
        audits.column_profile,
        ONLY_GOOGLE,
        "string string bigint bigint bigint string string string bigint",
        [
            (GOOGLE, "raw_id", 6, 0, 5, "1", "5", "5", 2),
            (GOOGLE, "campaign_id", 6, 0, 2, "7", "8", "7", 4),
            (GOOGLE, "campaign_name", 6, 0, 3, "Bulbs", "Tools", "Seeds", 3),
            (GOOGLE, "ad_cost", 6, 0, 5, "2.00", "100.00", "10.00", 2),
            (GOOGLE, "ad_date", 6, 0, 4, "2025-03-03", "2025-04-07", "2025-03-03", 2),
        ],
    ),
    (
        audits.skipped_spend_days,
        "full_date BETWEEN '2025-03-07' AND '2025-03-09'",
        "string date int bigint bigint double",
        [
            (GOOGLE, date(2025, 3, 7), 4, 1, 1, 1),
            (GOOGLE, date(2025, 3, 9), 29, 1, 1, 1),
        ],
    ),
    (
        reports.spend_drilldown,
        "true",
        "string string string total bigint",
        [
            ("total", None, None, 240, 8),
            *[("platform", GOOGLE, None, 160, 6), ("platform", TIKTOK, None, 80, 2)],
            *[("campaign", GOOGLE, "7", 150, 4), ("campaign", GOOGLE, "8", 10, 2)],
            *[("campaign", TIKTOK, "7", 80, 1), ("campaign", TIKTOK, None, None, 1)],
        ],
    ),
    (
        reports.spend_seasonality,
        ONLY_GOOGLE,
        "string string string total bigint bigint double",
        [
            (GOOGLE, "day_name", "Monday", 130, 5, 3, pytest.approx(130 / 3)),
            (GOOGLE, "day_name", "Saturday", 30, 1, 1, 30),
            (GOOGLE, "is_weekend", "false", 130, 5, 3, pytest.approx(130 / 3)),
            (GOOGLE, "is_weekend", "true", 30, 1, 1, 30),
            (GOOGLE, "month", "3", 60, 5, 3, 20),
            (GOOGLE, "month", "4", 100, 1, 1, 100),
        ],
    ),
    (
        reports.platform_mix_by_week,
        "week_start < '2025-03-20'",
        "date total total total total string",
        [
            (date(2025, 3, 3), 50, 0, 80, 130, TIKTOK),
            (date(2025, 3, 10), 10, 0, 0, 10, GOOGLE),
            (date(2025, 3, 17), 0, 0, 0, 0, None),
        ],
    ),
    (
        reports.spend_growth,
        f"{ONLY_GOOGLE} AND month IN ('2025-03-01', '2025-04-01', '2026-03-01')",
        "string date total total total double double total",
        [
            (GOOGLE, MARCH, 60, None, None, None, None, 60),
            (GOOGLE, APRIL, 100, 60, None, pytest.approx(2 / 3), None, 160),
            (GOOGLE, date(2026, 3, 1), 0, 0, 60, None, -1, 0),
        ],
    ),
    (
        reports.holiday_spend_effect,
        "true",
        "string date total int double double",
        [
            (GOOGLE, date(2025, 3, 10), 10, 5, 24, pytest.approx(10 / 24)),
            (FACEBOOK, date(2025, 3, 10), 0, 5, 0, None),
            (TIKTOK, date(2025, 3, 10), 0, 5, 16, 0),
        ],
    ),
    (
        reports.campaign_cohorts,
        "true",
        "string date int bigint total double",
        [
            (GOOGLE, MARCH, 0, 2, 60, 1),
            (GOOGLE, MARCH, 1, 1, 100, 0.5),
            (TIKTOK, MARCH, 0, 1, 80, 1),
        ],
    ),
    (
        reports.campaign_roi,
        "true",
        "string string date total total double string",
        [
            (GOOGLE, "7", MARCH, 50, 250, 4, "both"),
            (GOOGLE, "7", APRIL, 100, 1000, 9, "both"),
            (GOOGLE, "8", MARCH, 10, 10, 0, "both"),
            (GOOGLE, "9", MARCH, 0, 5, None, "revenue_only"),
            (TIKTOK, "7", MARCH, 80, 0, -1, "spend_only"),
        ],
    ),
    (
        # Google's test data follows revenue = 0.1 * cost ** 2.
        estimates.revenue_response_fit,
        "true",
        "string bigint double double double",
        [(GOOGLE, 3, pytest.approx(2), pytest.approx(math.log(0.1)), pytest.approx(1))],
    ),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    keys = ("platform", "campaign_id", "revenue", "order_date")
    revenue_rows = [
        ("7", 250, MARCH),
        ("7", 1000, APRIL),
        ("8", 10, MARCH),
        ("9", 5, MARCH),
    ]
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        raw_google_ads=[
            raw_row(1, "2025-03-04 08:00", cost=10, day="2025-03-03"),
            raw_row(2, "2025-03-05 08:00", cost=10, day="2025-03-03"),
            raw_row(3, "2025-04-03 00:00", cost=30, day="2025-03-08"),
            raw_row(4, "2025-04-08 08:00", cost=100, day="2025-04-07", name="Bulbs"),
            raw_row(
                5,
                "2025-03-11 08:00",
                cost=8,
                day="2025-03-10",
                campaign=8,
                name="Tools",
            ),
            raw_row(
                5,
                "2025-03-12 08:00",
                cost=2,
                day="2025-03-10",
                campaign=8,
                name="Tools",
            ),
        ],
        raw_tiktok_ads=[
            raw_row(1, spec=TIKTOK_ADS, campaign="7", cost=80),
            raw_row(
                2, None, spec=TIKTOK_ADS, campaign=None, cost=None, day="2025-03-04"
            ),
        ],
        raw_revenue=[
            (1, None, json.dumps(dict(zip(keys, (GOOGLE, *row))), default=str))
            for row in revenue_rows
        ],
        holiday_calendar=[(date(2025, 3, 10), "national", None)],
    )


def assert_result(result_df, types: str, expected: list[tuple]) -> None:
    type_aliases = {"charge": "decimal(10,2)", "total": "decimal(20,2)"}
    assert [data_type for _, data_type in result_df.dtypes] == [
        type_aliases.get(t, t) for t in types.split()
    ]
    rows = list(map(tuple, result_df.collect()))
    assert len(rows) == len(expected) and all(row in rows for row in expected), rows


@pytest.mark.parametrize(
    ("query", "condition", "types", "expected"),
    EXAMPLES,
    ids=[e[0].__name__ for e in EXAMPLES],
)
def test_query_returns_expected_rows_and_types(
    spark, data_dir, query, condition, types, expected
):
    assert_result(query(spark, data_dir).where(condition), types, expected)


def test_trend_uses_calendar_days_and_requires_14_spend_days(spark, tmp_path):
    costs = {
        1: [5 + 3 * step for step in range(14)],
        2: [9] * 14,
        3: [0, *range(1, 14)],
    }
    rows = [
        raw_row(1, campaign=campaign_id, cost=cost, day=MARCH + timedelta(2 * step))
        for campaign_id in costs
        for step, cost in enumerate(costs[campaign_id])
    ]
    trends_df = estimates.campaign_spend_trends(
        spark, write_tables(tmp_path, raw_google_ads=rows)
    )
    rising_trend = (md5("1-Google Ads"), 14, *map(pytest.approx, (1.5, 5, 1)))
    flat_trend = (md5("2-Google Ads"), 14, 0, 9, None)
    assert_result(
        trends_df, "string bigint double double double", [rising_trend, flat_trend]
    )
