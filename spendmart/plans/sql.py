"""DuckDB reference queries that tests use as the expected output of the batch jobs."""

from __future__ import annotations

from spendmart.models.sql import (
    VALIDATED_LINES,
    WITH_PODCASTS,
    with_model_ctes,
    build_star_ctes,
)

_UPSERTED_ROWS = """
applied AS (
    SELECT platform, id, line.synced_timestamp, payload_text AS raw_payload,
        if(count(stored.id) = 0, 'inserted', 'updated') AS action
    FROM latest_lines AS line LEFT JOIN raw_rows AS stored USING (platform, id)
    GROUP BY ALL
    HAVING count(*) FILTER (stored.synced_timestamp >= line.synced_timestamp) = 0
),
upserted AS (
    SELECT *, 'kept' AS action FROM raw_rows ANTI JOIN applied USING (platform, id)
    UNION ALL SELECT * FROM applied
)"""

_ACCEPTED_AS_RAW = """
    SELECT platform, id, synced_timestamp, payload_text AS raw_payload
    FROM lines WHERE reason IS NULL
"""


def build_diff_sql(
    old: str, new: str, date_col: str, labels: tuple[str, str, str]
) -> str:
    """Build SQL listing the campaign-days added, removed or changed from ``old`` to ``new``."""
    added_label, removed_label, changed_label = labels
    return f"""
        SELECT campaign_sk, {date_col},
            CASE
                WHEN old.platform IS NULL THEN '{added_label}'
                WHEN new.platform IS NULL THEN '{removed_label}'
                ELSE '{changed_label}'
            END AS change,
            old.total_ad_cost AS old_total, new.total_ad_cost AS new_total,
            old.number_of_records AS old_records, new.number_of_records AS new_records
        FROM {old} AS old FULL JOIN {new} AS new USING (campaign_sk, {date_col})
        WHERE old_total IS DISTINCT FROM new_total OR old_records IS DISTINCT FROM new_records
    """


BUILD_STAR_SCHEMA = with_model_ctes("""
    SELECT campaign_sk, full_date, campaigns.campaign_id, campaign_name,
        fact.platform AS platform_name, week(full_date) AS week,
        isodow(full_date) > 5 AS is_weekend, total_ad_cost, number_of_records,
        TIMESTAMP '2026-01-01' AS dbt_updated_at
    FROM fact JOIN campaigns USING (campaign_sk)
""")

ONBOARD_NEW_FEED = with_model_ctes(
    """
    SELECT campaign_sk, full_date, platform_sk, platform AS platform_name, campaign_name,
        total_ad_cost, number_of_records
    FROM wider_fact JOIN wider_campaigns USING (campaign_sk, platform)
    """,
    WITH_PODCASTS,
)

WRITE_KEYED_LAYOUT = with_model_ctes("""
    WITH found AS (
        SELECT 'campaign' AS lookup, * FROM fact
        WHERE campaign_sk = (
            SELECT campaign_sk FROM spend GROUP BY campaign_sk
            ORDER BY count(*) DESC, campaign_sk LIMIT 1
        )
        UNION ALL SELECT 'date', * FROM fact WHERE full_date = DATE '2025-12-15'
        UNION ALL SELECT 'platform', * FROM fact WHERE platform = 'TikTok Ads'
    )
    SELECT lookup, campaign_sk, date_sk, platform_sk, total_ad_cost, number_of_records FROM found
""")

EXPORT_BI_EXTRACT = with_model_ctes("""
    SELECT campaign_sk, full_date, strftime(full_date, '%Y-%m') AS spend_month,
        fact.platform AS platform_name, campaigns.campaign_id, campaign_name,
        total_ad_cost, number_of_records
    FROM fact JOIN campaigns USING (campaign_sk)
""")

LAND_RAW_JSON = with_model_ctes(
    """
    SELECT raw_table AS destination, id, synced_timestamp, campaign_name, NULL AS reason
    FROM landed_typed
    UNION ALL SELECT 'rejects', id, NULL, NULL, reason FROM lines WHERE reason IS NOT NULL
    """,
    VALIDATED_LINES,
    build_star_ctes("landed_", _ACCEPTED_AS_RAW),
)

DEDUPE_RAW_FEEDS = with_model_ctes("""
    SELECT *, if(id IS NULL, 1, count(*) OVER (PARTITION BY platform, id)) AS n_versions
    FROM raw_rows
    QUALIFY id IS NULL OR 1 = row_number() OVER (
        PARTITION BY platform, id
        ORDER BY synced_timestamp DESC NULLS LAST, raw_payload DESC NULLS LAST
    )
""")

RAW_FEED_UPSERT = with_model_ctes(
    "SELECT * FROM upserted", VALIDATED_LINES, _UPSERTED_ROWS
)

FACT_APPLY_CORRECTIONS = with_model_ctes(
    build_diff_sql(
        "daily", "corrected_daily", "ad_date", ("insert", "delete", "update")
    ),
    VALIDATED_LINES,
    _UPSERTED_ROWS,
    build_star_ctes("corrected_", "SELECT * EXCLUDE (action) FROM upserted"),
)

DIM_CAMPAIGNS_UPSERT = with_model_ctes(
    """
    SELECT new.*,
        if(old.campaign_sk IS NULL, TIMESTAMP '2026-01-06', TIMESTAMP '2026-01-01')
            AS dbt_created_at,
        if(
            old.campaign_sk IS NULL OR old.campaign_name IS DISTINCT FROM new.campaign_name,
            TIMESTAMP '2026-01-06',
            TIMESTAMP '2026-01-01'
        ) AS dbt_updated_at
    FROM later_campaigns AS new LEFT JOIN campaigns AS old ON old.campaign_sk = new.campaign_sk
    """,
    VALIDATED_LINES,
    build_star_ctes("later_", f"FROM raw_rows UNION ALL {_ACCEPTED_AS_RAW}"),
)

# A delivered line is stored only if it is newer than all previous rows with its id. Each raw row
# thus has a validity interval, from which the fact table can be derived as of any delivery.
_ROW_LIFETIMES = """
offers AS (
    SELECT *, DATE '0001-01-01' AS since FROM raw_rows
    UNION ALL
    SELECT platform, id, synced_timestamp, payload_text, delivery_date
    FROM lines WHERE reason IS NULL AND id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY platform, id, delivery_date ORDER BY synced_timestamp DESC, line_id DESC
    )
),
taken AS (
    FROM offers AS own ANTI JOIN offers AS earlier
        ON earlier.platform = own.platform AND earlier.id = own.id AND earlier.since < own.since
            AND earlier.synced_timestamp >= own.synced_timestamp
),
lifetimes AS (
    SELECT *,
        (
            SELECT coalesce(min(later.since), DATE '9999-12-31') FROM taken AS later
            WHERE later.platform = own.platform AND later.id = own.id AND later.since > own.since
        ) AS until
    FROM taken AS own
)"""

STAR_APPLY_DELIVERIES = with_model_ctes(
    """
    WITH steps AS (
        SELECT day, row_number() OVER (ORDER BY day) AS step
        FROM (SELECT delivery_date AS day FROM sync_inbox UNION SELECT DATE '0001-01-01')
    ),
    states AS (
        SELECT step, day, platform, campaign_id, ad_date,
            sum(ad_cost) AS total_ad_cost, count(id) AS number_of_records
        FROM steps JOIN lived_typed ON since <= day AND day < until
        WHERE ad_date IS NOT NULL
        GROUP BY step, day, platform, campaign_id, ad_date
        QUALIFY ad_date < min(ad_date) OVER (PARTITION BY step) + 730
    ),
    changes AS (
        SELECT platform, campaign_id, ad_date, day FROM states
        QUALIFY step > 1 AND (step - 1, total_ad_cost, number_of_records)
            IS DISTINCT FROM lag((step, total_ad_cost, number_of_records))
                OVER (PARTITION BY platform, campaign_id, ad_date ORDER BY step)
    )
    SELECT campaign_sk, full_date, fact.platform AS platform_name, campaign_name,
        total_ad_cost, number_of_records, max(day) AS last_changed
    FROM final_fact AS fact JOIN final_campaigns USING (campaign_sk)
    LEFT JOIN changes ON changes.platform = fact.platform AND ad_date = full_date
        AND changes.campaign_id IS NOT DISTINCT FROM fact.campaign_id
    GROUP BY ALL
    """,
    VALIDATED_LINES,
    _ROW_LIFETIMES,
    build_star_ctes("lived_", "FROM lifetimes"),
    build_star_ctes("final_", "FROM lifetimes WHERE until = '9999-12-31'"),
)
