"""Reference implementations of the models in DuckDB SQL, used as an independent test oracle.

Only tests run this SQL. Input tables must be registered as views with the same names. The ``sql``
modules in other packages build on the CTEs defined here.
"""

from __future__ import annotations

_INPUTS = r"""
platform_keys(platform, raw_table, staged_view, id_key, name_key, cost_key, date_key) AS (
    VALUES
        ('Google Ads', 'raw_google_ads', 'stg_google_ads',
            'campaign_id', 'campaign_name', 'cost', 'date'),
        ('Facebook Ads', 'raw_facebook_ads', 'stg_facebook_ads',
            'campaign_id', 'campaign_name', 'amount_spent', 'spending_date'),
        ('TikTok Ads', 'raw_tiktok_ads', 'stg_tiktok_ads',
            'camp_id', 'camp_name', 'spend', 'stat_time'),
        ('Podcast Ads', 'raw_podcast_ads', 'stg_podcast_ads',
            'line_ref', 'line_title', 'charge', 'air_date')
),
platforms AS (SELECT * FROM platform_keys WHERE platform <> 'Podcast Ads'),
raw_rows AS (
    SELECT 'Google Ads' AS platform, id, synced_timestamp, raw_payload FROM raw_google_ads
    UNION ALL SELECT 'Facebook Ads', id, synced_timestamp, raw_payload FROM raw_facebook_ads
    UNION ALL SELECT 'TikTok Ads', id, synced_timestamp, raw_payload FROM raw_tiktok_ads
)
"""

AUDIT_COLUMNS = (
    "TIMESTAMP '2026-01-01' AS dbt_created_at, TIMESTAMP '2026-01-01' AS dbt_updated_at"
)
SPEND_MEASURES = "sum(ad_cost) AS total_ad_cost, count(raw_id) AS number_of_records"


def valid_json_or_null(expr: str) -> str:
    """Build SQL that returns ``expr`` if it is valid JSON with unique top-level keys, else null."""
    return f"""CASE WHEN json_valid({expr}) THEN
        CASE WHEN len(json_keys({expr})) = len(list_distinct(json_keys({expr}))) THEN {expr} END
    END"""


def money(expr: str) -> str:
    """Build SQL that rounds a numeric string to DECIMAL(10, 2), or null if invalid or too large."""
    return rf"""CASE WHEN regexp_full_match({expr}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(round(try_cast({expr} AS DECIMAL(38, 18)), 2) AS DECIMAL(10, 2)) END"""


def iso_date(expr: str) -> str:
    """Build SQL that parses the date part of an ISO date or timestamp string."""
    return rf"""CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d([T ]\d\d:\d\d.*)?')
        THEN try_cast(left({expr}, 10) AS DATE) END"""


def build_star_ctes(prefix: str, source: str) -> str:
    """Build the ``spend``, ``campaigns``, ``calendar``, ``daily`` and ``fact`` CTEs.

    Each CTE name starts with ``prefix``. ``source`` is a query with the schema of ``raw_rows``.
    """
    return rf"""
{prefix}parsed AS (
    SELECT *, {valid_json_or_null("raw_payload")} AS payload
    FROM ({source}) JOIN platform_keys USING (platform)
),
{prefix}texts AS (
    SELECT *,
        json_extract_string(payload, id_key) AS id_text,
        json_extract_string(payload, name_key) AS campaign_name,
        json_extract_string(payload, cost_key) AS cost_text,
        json_extract_string(payload, date_key) AS date_text
    FROM {prefix}parsed
),
{prefix}typed AS (
    SELECT *,
        CASE
            WHEN platform <> 'Google Ads' THEN id_text
            WHEN regexp_full_match(id_text, '\d+')
                OR json_type(payload, id_key) <> 'VARCHAR'
                    AND regexp_full_match(id_text, '-?\d+(\.0)?')
                THEN try_cast(id_text AS BIGINT)::VARCHAR
        END AS campaign_id,
        {money("cost_text")} AS ad_cost,
        {iso_date("date_text")} AS ad_date
    FROM {prefix}texts
),
{prefix}spend AS (
    SELECT
        md5(coalesce(campaign_id, '_dbt_utils_surrogate_key_null_') || '-' || platform)
            AS campaign_sk,
        id AS raw_id, synced_timestamp, campaign_id, campaign_name, ad_cost, ad_date, platform
    FROM {prefix}typed
),
{prefix}campaigns AS (
    SELECT DISTINCT ON (campaign_sk) campaign_sk, campaign_id, campaign_name, platform
    FROM {prefix}spend
    ORDER BY synced_timestamp DESC NULLS LAST, raw_id DESC NULLS LAST, campaign_name DESC NULLS LAST
),
{prefix}calendar AS (
    SELECT unnest(generate_series(min(ad_date), min(ad_date) + 729, INTERVAL 1 DAY))::DATE
        AS full_date
    FROM {prefix}spend
),
{prefix}daily AS (
    SELECT campaign_sk, ad_date, platform, max(campaign_id) AS campaign_id, {SPEND_MEASURES}
    FROM {prefix}spend
    WHERE ad_date IS NOT NULL
    GROUP BY campaign_sk, ad_date, platform
),
{prefix}fact AS (
    SELECT campaign_sk, md5(ad_date::VARCHAR) AS date_sk, md5(platform) AS platform_sk,
        total_ad_cost, number_of_records, campaign_id, platform, ad_date AS full_date,
        date_trunc('month', ad_date)::DATE AS month
    FROM {prefix}daily
    WHERE ad_date IN (SELECT full_date FROM {prefix}calendar)
)"""


def with_model_ctes(query: str, *extra_ctes: str) -> str:
    """Wrap a query with the ``raw_rows``, ``platforms`` and star schema CTEs, plus any extras."""
    ctes = [_INPUTS, build_star_ctes("", "FROM raw_rows"), *extra_ctes]
    return f"WITH {','.join(ctes)}\nSELECT * FROM ({query})"


WITH_PODCASTS = build_star_ctes(
    "wider_", "FROM raw_rows UNION ALL SELECT 'Podcast Ads', * FROM raw_podcast_ads"
)

VALIDATED_LINES = rf"""
timed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(synced_text, '\d{{4}}-\d\d-\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(synced_text, '%Y-%m-%d %H:%M:%S') END AS synced_timestamp
    FROM sync_inbox
),
lines AS (
    SELECT *,
        CASE
            WHEN platform IS NULL OR platform NOT IN (SELECT platform FROM platforms)
                THEN 'platform'
            WHEN synced_timestamp IS NULL THEN 'sync_time'
            WHEN {valid_json_or_null("payload_text")} IS NULL THEN 'payload'
        END AS reason
    FROM timed_lines
),
latest_lines AS (
    SELECT platform, id, line_id, synced_timestamp, payload_text,
        count(*) OVER (PARTITION BY platform, id) AS n_lines
    FROM lines
    WHERE reason IS NULL AND id IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY platform, id ORDER BY synced_timestamp DESC, line_id DESC) = 1
)"""

NAME_VERSIONS = """
names AS (
    SELECT DISTINCT ON (campaign_sk, synced_timestamp)
        campaign_sk, synced_timestamp AS valid_from, campaign_name
    FROM spend
    WHERE campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND synced_timestamp IS NOT NULL
    ORDER BY raw_id DESC NULLS LAST, campaign_name DESC
),
renames AS (
    SELECT * FROM names
    QUALIFY campaign_name
        IS DISTINCT FROM lag(campaign_name) OVER (PARTITION BY campaign_sk ORDER BY valid_from)
),
versions AS (
    SELECT campaign_sk, row_number() OVER in_time AS version, campaign_name, valid_from,
        lead(valid_from) OVER in_time AS valid_to
    FROM renames
    WINDOW in_time AS (PARTITION BY campaign_sk ORDER BY valid_from)
)"""

_DATE_COLUMNS = """
    md5(full_date::VARCHAR) AS date_sk, full_date, year(full_date) AS year,
    month(full_date) AS month, week(full_date) AS week, isodow(full_date) AS day_of_week,
    strftime(full_date, '%A') AS day_name, isodow(full_date) IN (6, 7) AS is_weekend
"""

STG_GOOGLE_ADS = with_model_ctes("""
    SELECT * EXCLUDE (campaign_sk) REPLACE (campaign_id::BIGINT AS campaign_id)
    FROM spend WHERE platform = 'Google Ads'
""")

STG_FACEBOOK_ADS = with_model_ctes(
    "SELECT * EXCLUDE (campaign_sk) FROM spend WHERE platform = 'Facebook Ads'"
)

STG_TIKTOK_ADS = with_model_ctes(
    "SELECT * EXCLUDE (campaign_sk) FROM spend WHERE platform = 'TikTok Ads'"
)

INT_ALL_ADS_CAMPAIGNS = with_model_ctes("SELECT * FROM spend")

INT_ALL_CAMPAIGN_COSTS = with_model_ctes(
    "SELECT * REPLACE (md5(platform || '-' || campaign_id) AS campaign_sk) FROM spend"
)

DIM_CAMPAIGNS = with_model_ctes(f"SELECT *, {AUDIT_COLUMNS} FROM campaigns")

DIM_DATES = with_model_ctes(
    f"SELECT {_DATE_COLUMNS}, false AS is_holiday, {AUDIT_COLUMNS} FROM calendar"
)

FCT_CAMPAIGN_PERFORMANCE = with_model_ctes(f"""
    SELECT campaign_sk, date_sk, platform_sk, total_ad_cost, number_of_records, {AUDIT_COLUMNS}
    FROM fact
""")

CALENDAR_WITH_HOLIDAYS = with_model_ctes(f"""
    WITH days AS (
        SELECT unnest(generate_series(min(ad_date), max(ad_date), INTERVAL 1 DAY))::DATE
            AS full_date
        FROM spend
    )
    SELECT {_DATE_COLUMNS},
        count(holiday_date) > 0 AS is_holiday, min(holiday_name) AS holiday_name
    FROM days LEFT JOIN holiday_calendar ON holiday_date = full_date AND area = 'national'
    GROUP BY full_date
""")

CAMPAIGN_NAME_HISTORY = with_model_ctes(
    "SELECT *, valid_to IS NULL AS is_current FROM versions", NAME_VERSIONS
)
