"""DuckDB reference queries for the closed-form estimates, used to validate results in tests."""

from __future__ import annotations

from spendmart.models.sql import with_model_ctes
from spendmart.reports.sql import RETURNS

CAMPAIGN_SPEND_TRENDS = with_model_ctes("""
    WITH points AS (
        SELECT campaign_sk, total_ad_cost::DOUBLE AS y,
            full_date - min(full_date) OVER (PARTITION BY campaign_sk) AS x
        FROM fact WHERE campaign_id IS NOT NULL AND total_ad_cost BETWEEN 0.01 AND 9999999.99
    )
    SELECT campaign_sk, count(*) AS n_days, regr_slope(y, x) AS slope,
        regr_intercept(y, x) AS intercept, if(min(y) < max(y), corr(y, x) ** 2, NULL) AS r_squared
    FROM points GROUP BY campaign_sk HAVING n_days >= 14
""")

REVENUE_RESPONSE_FIT = with_model_ctes(
    """
    SELECT platform, count(*) AS n_points, regr_slope(ln(revenue), ln(cost)) AS elasticity,
        regr_intercept(ln(revenue), ln(cost)) AS intercept,
        if(min(revenue) < max(revenue), corr(ln(revenue), ln(cost)) ** 2, NULL) AS r_squared
    FROM returns WHERE cost > 0 AND revenue > 0
    GROUP BY platform HAVING count(DISTINCT cost) > 1
    """,
    RETURNS,
)

PENDING_SPEND_ESTIMATE = with_model_ctes("""
    WITH known AS (
        SELECT platform, ad_date, ad_cost, synced_timestamp::DATE AS sync_date,
            coalesce(max(sync_date) OVER (PARTITION BY platform), DATE '2025-12-31') AS last_sync
        FROM spend
        WHERE ad_date < '2026-01-01' AND coalesce(synced_timestamp < '2026-01-01', true)
    ),
    timed AS (
        SELECT platform, greatest(sync_date - ad_date, 0) AS lag, last_sync - ad_date AS seen_for
        FROM known WHERE sync_date IS NOT NULL AND ad_date <= last_sync
    ),
    shares AS (
        SELECT platform, step, avg((lag < step)::INT) AS earlier_share
        FROM (SELECT DISTINCT platform, lag AS step FROM timed) JOIN timed USING (platform)
        WHERE step BETWEEN lag AND seen_for GROUP BY ALL
    ),
    days AS (
        SELECT platform, ad_date, last_sync, count(is_row) AS known_rows,
            coalesce(sum(ad_cost), 0) AS known_cost
        FROM (
            SELECT *, true AS is_row FROM known
            UNION ALL BY NAME
            SELECT DISTINCT platform, last_sync, DATE '2025-12-31' - age::INT AS ad_date
            FROM known, range(28) AS ages(age)
        )
        GROUP BY ALL
    ),
    rated AS (
        SELECT *,
            if(ad_date > last_sync, 0, (
                SELECT coalesce(product(earlier_share), 1) FROM shares
                WHERE shares.platform = days.platform AND step > last_sync - ad_date
            )) AS completeness
        FROM days
    ),
    typical AS (
        SELECT platform, median(known_cost / nullif(completeness, 0)) AS cost,
            median(known_rows / nullif(completeness, 0)) AS n_rows
        FROM (
            FROM rated WHERE known_rows > 0
            QUALIFY row_number() OVER (PARTITION BY platform ORDER BY ad_date DESC) <= 28
        )
        GROUP BY platform
    )
    SELECT platform, ad_date, known_rows, known_cost, completeness,
        known_cost + coalesce(cost, 0)
            * least(1 - completeness, greatest(1 - known_rows / n_rows, 0)) AS estimated_cost
    FROM rated JOIN typical USING (platform) WHERE ad_date > DATE '2025-12-31' - 28
""")
