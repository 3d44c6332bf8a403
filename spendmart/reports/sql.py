"""DuckDB SQL reference implementations of the reports, used to verify results in tests."""

from __future__ import annotations

from spendmart.models.sql import (
    NAME_VERSIONS,
    iso_date,
    money,
    with_model_ctes,
    valid_json_or_null,
)

_MEASURES = """
    sum(total_ad_cost) AS total_ad_cost, sum(number_of_records)::BIGINT AS number_of_records
"""

_PLATFORM_DAYS = """
platform_days AS (
    SELECT platform, full_date, date_trunc('month', full_date)::DATE AS month,
        coalesce(sum(total_ad_cost), 0) AS cost
    FROM (
        SELECT unnest(['Google Ads', 'Facebook Ads', 'TikTok Ads']) AS platform, full_date
        FROM calendar
    )
    LEFT JOIN fact USING (platform, full_date)
    GROUP BY platform, full_date
)"""

RETURNS = f"""
credits AS (
    SELECT json_extract_string(payload, 'platform') AS platform,
        json_extract_string(payload, 'campaign_id') AS campaign_id,
        {money("json_extract_string(payload, 'revenue')")} AS amount,
        {iso_date("json_extract_string(payload, 'order_date')")} AS order_date
    FROM (SELECT {valid_json_or_null("raw_payload")} AS payload FROM raw_revenue)
),
movements AS (
    SELECT platform, campaign_id, month, total_ad_cost AS spent, NULL AS earned
    FROM fact WHERE total_ad_cost IS NOT NULL
    UNION ALL
    SELECT platform, campaign_id, date_trunc('month', order_date)::DATE, NULL, amount
    FROM credits SEMI JOIN platforms USING (platform)
    WHERE amount IS NOT NULL AND order_date IS NOT NULL
),
returns AS (
    SELECT platform, campaign_id, month,
        coalesce(sum(spent), 0) AS cost, coalesce(sum(earned), 0) AS revenue,
        if(cost > 0, (revenue - cost)::DOUBLE / cost, NULL) AS roi,
        CASE
            WHEN count(earned) = 0 THEN 'spend_only'
            WHEN count(spent) = 0 THEN 'revenue_only'
            ELSE 'both'
        END AS coverage
    FROM movements WHERE campaign_id IS NOT NULL
    GROUP BY platform, campaign_id, month
)"""

SPEND_BY_CAMPAIGN = with_model_ctes(f"""
    SELECT campaign_sk, campaigns.platform, campaigns.campaign_id, campaign_name, {_MEASURES},
        count(*) AS n_days, min(full_date) AS first_date, max(full_date) AS last_date
    FROM fact JOIN campaigns USING (campaign_sk)
    GROUP BY ALL
""")

SPEND_BY_PLATFORM = with_model_ctes(f"""
    SELECT *, total_ad_cost::DOUBLE / nullif(sum(total_ad_cost) OVER (), 0) AS spend_share
    FROM (
        SELECT platform AS platform_name, {_MEASURES}, count(DISTINCT campaign_sk) AS n_campaigns
        FROM fact GROUP BY platform
    )
""")

SPEND_BY_PERIOD = with_model_ctes(f"""
    SELECT grain, date_trunc(grain, full_date)::DATE AS period_start, {_MEASURES},
        count(DISTINCT campaign_sk) AS n_campaigns
    FROM (SELECT *, unnest(['day', 'week', 'month', 'year']) AS grain FROM fact)
    GROUP BY ALL
""")

SPEND_SEASONALITY = with_model_ctes(f"""
    SELECT platform, attribute, value, {_MEASURES}, count(DISTINCT full_date) AS n_days,
        sum(total_ad_cost)::DOUBLE / n_days AS avg_daily_cost
    FROM (
        SELECT *, unnest(['day_name', 'is_weekend', 'month']) AS attribute,
            unnest([
                dayname(full_date), (isodow(full_date) > 5)::VARCHAR, month(full_date)::VARCHAR
            ]) AS value
        FROM fact
    )
    GROUP BY platform, attribute, value
""")

SPEND_DRILLDOWN = with_model_ctes(f"""
    SELECT 'campaign' AS level, platform, campaign_id, {_MEASURES} FROM fact GROUP BY ALL
    UNION ALL SELECT 'platform', platform, NULL, {_MEASURES} FROM fact GROUP BY platform
    UNION ALL SELECT 'total', NULL, NULL, {_MEASURES} FROM fact HAVING count(*) > 0
""")

DASHBOARD_SLICE = with_model_ctes(f"""
    SELECT fact.platform, month, {_MEASURES}, count(DISTINCT campaign_sk) AS n_campaigns
    FROM fact JOIN campaigns USING (campaign_sk)
    WHERE fact.platform IN ('Google Ads', 'TikTok Ads')
        AND year(full_date) = 2025 AND isodow(full_date) <= 5
        AND regexp_matches(
            translate(campaign_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            'leads|signups|trials'
        )
    GROUP BY ALL
""")

TOP_CAMPAIGNS_BY_MONTH = with_model_ctes("""
    WITH costs AS (
        SELECT platform, month, campaign_sk, sum(total_ad_cost) AS cost,
            sum(cost) OVER (PARTITION BY platform, month) AS all_cost
        FROM fact WHERE total_ad_cost IS NOT NULL AND campaign_id IS NOT NULL
        GROUP BY platform, month, campaign_sk
    )
    SELECT platform, month,
        row_number() OVER (PARTITION BY platform, month ORDER BY cost DESC, campaign_sk)
            AS position,
        campaign_sk, campaign_name, cost AS total_ad_cost,
        if(all_cost > 0, cost::DOUBLE / all_cost, NULL) AS spend_share
    FROM costs JOIN campaigns USING (campaign_sk, platform)
    QUALIFY position <= 10
""")

SPEND_CONCENTRATION = with_model_ctes("""
    WITH ranked AS (
        SELECT campaign_sk, cost, row_number() OVER largest_first AS position,
            sum(cost) OVER largest_first AS running_cost, sum(cost) OVER () AS all_cost
        FROM (
            SELECT campaign_sk, sum(total_ad_cost) AS cost
            FROM fact WHERE campaign_id IS NOT NULL GROUP BY campaign_sk HAVING cost > 0
        )
        WINDOW largest_first AS (ORDER BY cost DESC, campaign_sk)
    )
    SELECT campaign_sk, position, cost AS total_ad_cost, running_cost,
        running_cost::DOUBLE / all_cost AS running_share,
        CASE
            WHEN running_cost - cost < 0.80 * all_cost THEN 'A'
            WHEN running_cost - cost < 0.95 * all_cost THEN 'B'
            ELSE 'C'
        END AS tier
    FROM ranked
""")

CAMPAIGN_COHORTS = with_model_ctes("""
    WITH active AS (
        SELECT platform, campaign_sk, month, sum(total_ad_cost) AS cost
        FROM fact WHERE campaign_id IS NOT NULL GROUP BY ALL HAVING cost > 0
    ),
    launches AS (
        SELECT *, count(*) OVER (PARTITION BY platform, launch_month) AS launched
        FROM (SELECT platform, campaign_sk, min(month) AS launch_month FROM active GROUP BY ALL)
    )
    SELECT platform, launch_month, date_diff('month', launch_month, month) AS age_months,
        count(*) AS active_campaigns, sum(cost) AS total_ad_cost,
        count(*) / min(launched) AS retention
    FROM active JOIN launches USING (platform, campaign_sk)
    GROUP BY ALL
""")

PLATFORM_MIX_BY_WEEK = with_model_ctes(
    """
    SELECT date_trunc('week', full_date)::DATE AS week_start,
        sum(cost) FILTER (platform = 'Google Ads') AS google_cost,
        sum(cost) FILTER (platform = 'Facebook Ads') AS facebook_cost,
        sum(cost) FILTER (platform = 'TikTok Ads') AS tiktok_cost,
        sum(cost) AS total_ad_cost,
        CASE greatest(google_cost, facebook_cost, tiktok_cost, 0)
            WHEN 0 THEN NULL
            WHEN facebook_cost THEN 'Facebook Ads'
            WHEN google_cost THEN 'Google Ads'
            ELSE 'TikTok Ads'
        END AS leading_platform
    FROM platform_days GROUP BY week_start
    """,
    _PLATFORM_DAYS,
)

SPEND_GROWTH = with_model_ctes(
    """
    WITH months AS (SELECT platform, month, sum(cost) AS cost FROM platform_days GROUP BY ALL)
    SELECT now.platform, now.month, now.cost,
        last_month.cost AS prior_month_cost, last_year.cost AS prior_year_cost,
        if(last_month.cost > 0, (now.cost - last_month.cost)::DOUBLE / last_month.cost, NULL)
            AS mom_growth,
        if(last_year.cost > 0, (now.cost - last_year.cost)::DOUBLE / last_year.cost, NULL)
            AS yoy_growth,
        sum(now.cost) OVER (PARTITION BY now.platform, year(now.month) ORDER BY now.month)
            AS ytd_cost
    FROM months AS now
    LEFT JOIN months AS last_month
        ON last_month.platform = now.platform AND last_month.month = now.month - INTERVAL 1 MONTH
    LEFT JOIN months AS last_year
        ON last_year.platform = now.platform AND last_year.month = now.month - INTERVAL 1 YEAR
    """,
    _PLATFORM_DAYS,
)

SPEND_CHANGE_BRIDGE = with_model_ctes(
    """
    WITH costs AS (
        SELECT platform, campaign_sk, month, sum(total_ad_cost) AS now
        FROM fact WHERE total_ad_cost IS NOT NULL GROUP BY ALL
    ),
    moves AS (
        SELECT * FROM costs
        FULL JOIN (
            SELECT platform, campaign_sk, (month + INTERVAL 1 MONTH)::DATE AS month, now AS earlier
            FROM costs
        ) USING (platform, campaign_sk, month)
    ),
    grid AS (
        SELECT DISTINCT platform, month FROM platform_days
        WHERE month > (SELECT min(month) FROM platform_days)
    )
    SELECT platform, month, coalesce(sum(earlier), 0) AS opening_cost,
        coalesce(sum(now) FILTER (earlier IS NULL), 0) AS started,
        coalesce(sum(-earlier) FILTER (now IS NULL), 0) AS stopped,
        coalesce(sum(now - earlier) FILTER (now > earlier), 0) AS increased,
        coalesce(sum(now - earlier) FILTER (now < earlier), 0) AS decreased,
        coalesce(sum(now), 0) AS closing_cost
    FROM grid LEFT JOIN moves USING (platform, month)
    GROUP BY ALL
    """,
    _PLATFORM_DAYS,
)

HOLIDAY_SPEND_EFFECT = with_model_ctes(
    """
    WITH days AS (
        SELECT *,
            EXISTS (FROM holiday_calendar WHERE holiday_date = full_date AND area = 'national')
                AS is_holiday
        FROM platform_days
    )
    SELECT holiday.platform, holiday.full_date AS holiday_date, holiday.cost AS holiday_cost,
        count(other.cost) AS baseline_days, avg(other.cost)::DOUBLE AS baseline_cost,
        if(baseline_cost > 0, holiday.cost / baseline_cost, NULL) AS lift
    FROM days AS holiday
    LEFT JOIN days AS other
        ON other.platform = holiday.platform AND NOT other.is_holiday
        AND abs(other.full_date - holiday.full_date) IN (7, 14, 21, 28)
    WHERE holiday.is_holiday
    GROUP BY holiday.platform, holiday.full_date, holiday.cost
    """,
    _PLATFORM_DAYS,
)

CAMPAIGN_ROLLING_SPEND = with_model_ctes("""
    WITH days AS (
        SELECT campaign_sk,
            unnest(generate_series(min(full_date), max(full_date), INTERVAL 1 DAY))::DATE
                AS full_date
        FROM fact WHERE campaign_id IS NOT NULL GROUP BY campaign_sk
    )
    SELECT campaign_sk, full_date, date_sk IS NOT NULL AS has_fact,
        coalesce(total_ad_cost, 0) AS cost,
        sum(cost) OVER (in_time ROWS 6 PRECEDING) AS cost_7d,
        sum(cost) OVER (in_time ROWS 27 PRECEDING) AS cost_28d,
        sum(cost) OVER in_time AS lifetime_cost
    FROM days LEFT JOIN fact USING (campaign_sk, full_date)
    WINDOW in_time AS (PARTITION BY campaign_sk ORDER BY full_date)
""")

CAMPAIGN_FLIGHTS = with_model_ctes("""
    WITH active AS (
        SELECT *,
            full_date - lag(full_date) OVER (PARTITION BY campaign_sk ORDER BY full_date) AS gap
        FROM fact WHERE campaign_id IS NOT NULL AND total_ad_cost > 0
    ),
    numbered AS (
        SELECT *,
            sum(if(gap <= 3, 0, 1)) OVER (PARTITION BY campaign_sk ORDER BY full_date) AS flight
        FROM active
    )
    SELECT campaign_sk, flight::INT AS flight, min(full_date) AS start_date,
        max(full_date) AS end_date, count(*) AS active_days, sum(total_ad_cost) AS flight_cost,
        start_date - lag(end_date) OVER (PARTITION BY campaign_sk ORDER BY flight) - 1 AS pause_days
    FROM numbered GROUP BY campaign_sk, flight
""")

SPEND_SPIKES = with_model_ctes("""
    WITH known AS (
        SELECT * FROM fact WHERE campaign_id IS NOT NULL AND total_ad_cost IS NOT NULL
    ),
    compared AS (
        SELECT day.campaign_sk, day.full_date, day.total_ad_cost, count(*) AS history_days,
            median((earlier.total_ad_cost * 100)::BIGINT) AS median_cents
        FROM known AS day
        JOIN known AS earlier ON earlier.campaign_sk = day.campaign_sk
            AND day.full_date - earlier.full_date BETWEEN 1 AND 28
        GROUP BY ALL
    )
    SELECT * EXCLUDE (median_cents), median_cents / 100 AS median_cost,
        total_ad_cost / median_cost AS ratio
    FROM compared
    WHERE history_days >= 7 AND median_cents > 0 AND total_ad_cost * 100 > 3 * median_cents
""")

SPEND_BY_NAME_IN_FORCE = with_model_ctes(
    """
    WITH assigned AS (
        SELECT campaign_sk, full_date, total_ad_cost,
            max(if(valid_from::DATE <= full_date, version, 1)) AS version
        FROM fact JOIN versions USING (campaign_sk)
        GROUP BY ALL
    )
    SELECT campaign_sk, version, campaign_name, count(*) AS n_days, min(full_date) AS first_date,
        max(full_date) AS last_date, sum(total_ad_cost) AS total_ad_cost
    FROM assigned JOIN versions USING (campaign_sk, version)
    GROUP BY ALL
    """,
    NAME_VERSIONS,
)

CAMPAIGN_ROI = with_model_ctes("SELECT * FROM returns", RETURNS)

BUDGET_PACING = with_model_ctes("""
    WITH budgets AS (
        SELECT DISTINCT ON (platform, campaign_id, month)
            md5(campaign_id || '-' || platform) AS campaign_sk, platform, campaign_id,
            date_trunc('month', budget_month)::DATE AS month, amount AS budget
        FROM campaign_budgets SEMI JOIN platforms USING (platform)
        WHERE campaign_id IS NOT NULL AND budget_month < '2026-01-01' AND amount >= 0
            AND coalesce(set_at < '2025-12-16', true)
        ORDER BY set_at DESC NULLS LAST, budget_id DESC
    ),
    days AS (
        SELECT *,
            sum(total_ad_cost) OVER (PARTITION BY campaign_sk, month ORDER BY full_date) AS so_far
        FROM fact WHERE total_ad_cost IS NOT NULL AND full_date <= '2025-12-15'
    ),
    months AS (
        SELECT campaign_sk, month, platform,
            coalesce(days.campaign_id, budgets.campaign_id) AS campaign_id, budget,
            coalesce(sum(total_ad_cost), 0) AS spent,
            min(full_date) FILTER (so_far > budget) AS exceeded_on
        FROM days FULL JOIN budgets USING (campaign_sk, month, platform)
        GROUP BY ALL
    )
    SELECT * EXCLUDE (exceeded_on),
        if(month = '2025-12-01', round(spent * 3100 / 15)::BIGINT * 0.01, spent) AS projected_cost,
        exceeded_on,
        CASE
            WHEN budget IS NULL THEN 'unbudgeted'
            WHEN spent > budget THEN 'over'
            WHEN projected_cost > budget THEN 'at_risk'
            ELSE 'within'
        END AS status
    FROM months
""")
