"""DuckDB reference versions of the diagnostic queries, used to validate results in tests."""

from __future__ import annotations

from spendmart.audits.sql import json_type_sql
from spendmart.models.sql import (
    AUDIT_COLUMNS,
    VALIDATED_LINES,
    SPEND_MEASURES,
    WITH_PODCASTS,
    with_model_ctes,
)
from spendmart.sources.feeds import STANDARD_FEEDS

_DESCRIPTIONS = ", ".join(
    f"('{spec.platform}', '{spec.description}')" for spec in STANDARD_FEEDS
)


def _spend_by(attribute: str) -> str:
    return with_model_ctes(
        f"SELECT {attribute}, {SPEND_MEASURES} FROM spend GROUP BY ALL"
    )


RAW_ROWS = with_model_ctes("""
    SELECT raw_table AS relation, id, synced_timestamp, raw_payload
    FROM raw_rows JOIN platforms USING (platform)
""")
RAW_ROWS_BY_PLATFORM = with_model_ctes("SELECT * FROM raw_rows")
SYNC_LOG = with_model_ctes(
    "SELECT platform, id AS raw_id, synced_timestamp FROM raw_rows"
)
PLATFORM_OVERVIEW = with_model_ctes(f"""
    SELECT md5(platform_name) AS platform_sk, platform_name, platform_description,
        count(platform) AS n_rows
    FROM (VALUES {_DESCRIPTIONS}) AS described(platform_name, platform_description)
    LEFT JOIN raw_rows ON platform = platform_name
    GROUP BY ALL
""")
PAYLOAD_KINDS = with_model_ctes(f"""
    SELECT platform,
        coalesce({json_type_sql("json_type(payload)")}, if(raw_payload IS NULL, 'absent', 'malformed'))
            AS kind,
        count(*) AS n_rows
    FROM parsed GROUP BY ALL
""")
CAMPAIGN_NAMES_AS_READ = with_model_ctes(
    "SELECT platform, raw_id, campaign_name FROM spend"
)
INTEGER_IDS_AS_READ = with_model_ctes("""
    SELECT platform, raw_id, campaign_id::BIGINT AS campaign_id
    FROM spend WHERE platform = 'Google Ads'
""")
COSTS_AS_READ = with_model_ctes("SELECT platform, raw_id, ad_cost FROM spend")
DATES_AS_READ = with_model_ctes("SELECT platform, raw_id, ad_date FROM spend")
SYNC_TIMES_AS_READ = with_model_ctes(
    "SELECT line_id, synced_text, synced_timestamp FROM lines", VALIDATED_LINES
)

STAGED_VIEW_TOTALS = with_model_ctes("""
    SELECT staged_view AS relation, count(campaign_sk) AS n_rows, sum(ad_cost) AS total_ad_cost
    FROM platforms LEFT JOIN spend USING (platform) GROUP BY ALL
""")
STAGED_CHARGES = with_model_ctes("SELECT platform, ad_date, ad_cost FROM spend")
STAGED_CHARGES_BY_VIEW = with_model_ctes(
    "SELECT staged_view AS tbl, id AS raw_id, ad_date, ad_cost FROM typed"
)
DATED_ROWS = with_model_ctes("SELECT * FROM spend WHERE ad_date IS NOT NULL")
CREDIT_ROWS = with_model_ctes("SELECT * FROM spend WHERE ad_cost < 0")
FUTURE_ROWS = with_model_ctes("SELECT * FROM spend WHERE ad_date > DATE '2026-01-01'")
NAMING_ROWS = with_model_ctes("""
    SELECT DISTINCT ON (campaign_sk) campaign_sk, synced_timestamp, raw_id, campaign_name
    FROM spend
    ORDER BY synced_timestamp DESC NULLS LAST, raw_id DESC NULLS LAST, campaign_name DESC NULLS LAST
""")
UNLIMITED_DAILY_SPEND = with_model_ctes("SELECT * EXCLUDE (campaign_id) FROM daily")
STORED_DAILY_SPEND = UNLIMITED_DAILY_SPEND
COST_BY_PLATFORM_AND_DAY = with_model_ctes(
    "SELECT platform, ad_date, sum(ad_cost) AS total_ad_cost FROM spend GROUP BY ALL"
)
RECORDS_BY_CAMPAIGN = with_model_ctes(
    "SELECT campaign_sk, count(raw_id) AS number_of_records FROM spend GROUP BY ALL"
)
ROWS_BY_SYNC_DAY = with_model_ctes("""
    SELECT platform, synced_timestamp::DATE AS sync_date, count(*) AS n_rows
    FROM raw_rows GROUP BY ALL
""")
LAST_DATE_BY_CAMPAIGN = with_model_ctes(
    "SELECT campaign_sk, max(ad_date) AS last_date FROM spend GROUP BY ALL"
)
EARLIEST_SPEND_DATE = with_model_ctes("SELECT min(ad_date) AS first_date FROM spend")
RAW_ROW_COUNT = with_model_ctes("SELECT count(*) AS n_rows FROM raw_rows")
NAMES_IN_USE = with_model_ctes("SELECT DISTINCT platform, campaign_name FROM spend")
RENAMED_CAMPAIGNS = with_model_ctes("""
    SELECT campaign_sk, count(DISTINCT campaign_name) AS n_names
    FROM spend GROUP BY ALL HAVING n_names > 1
""")

INTEGER_IDS_AS_TEXT = with_model_ctes("""
    SELECT DISTINCT campaign_id::BIGINT AS campaign_id, campaign_id AS campaign_id_text
    FROM spend WHERE platform = 'Google Ads'
""")
CAMPAIGN_KEYS = with_model_ctes(
    "SELECT DISTINCT platform, campaign_id, campaign_sk FROM spend"
)
CAMPAIGN_KEY_CROSSWALK = with_model_ctes("""
    SELECT DISTINCT platform, campaign_id, campaign_sk,
        md5(platform || '-' || campaign_id) AS platform_first_sk
    FROM spend
""")
STAMPED_CAMPAIGN_KEYS = with_model_ctes(
    f"SELECT DISTINCT platform, campaign_id, campaign_sk, {AUDIT_COLUMNS} FROM spend"
)
ROWS_WITH_DATE_KEY = with_model_ctes("""
    SELECT platform, raw_id, ad_date, md5(full_date::VARCHAR) AS date_sk
    FROM spend JOIN calendar ON ad_date = full_date
""")
ROWS_WITH_PLATFORM_KEY = with_model_ctes(
    """
    SELECT platform, raw_id, ad_date, md5(nullif(platform, 'Podcast Ads')) AS platform_sk
    FROM wider_spend
    """,
    WITH_PODCASTS,
)
LINES_OF_UNKNOWN_PLATFORMS = with_model_ctes("""
    SELECT line_id, delivery_date, platform
    FROM sync_inbox WHERE platform NOT IN (SELECT platform FROM platforms)
""")
ROWS_OUTSIDE_THE_DIMENSIONS = with_model_ctes(
    """
    SELECT platform, raw_id, ad_date FROM wider_spend
    WHERE ad_date NOT IN (FROM wider_calendar) OR platform NOT IN (SELECT platform FROM platforms)
    """,
    WITH_PODCASTS,
)

CALENDAR_SPAN = with_model_ctes("""
    SELECT min(full_date) AS first_day, max(full_date) AS last_day,
        (SELECT max(ad_date) FROM spend) AS latest_spend_date
    FROM calendar
""")
CALENDAR_COVERAGE = with_model_ctes("""
    SELECT full_date, count(ad_date) AS n_rows
    FROM calendar LEFT JOIN spend ON ad_date = full_date GROUP BY ALL
""")
DAYS_SINCE_FIRST_SPEND = with_model_ctes("""
    SELECT ad_date, count(*) AS n_rows, ad_date - min(ad_date) OVER () AS day_number
    FROM spend GROUP BY ad_date
""")
SPEND_BY_YEAR = _spend_by("year(ad_date) AS year")
SPEND_BY_MONTH_OF_YEAR = _spend_by("month(ad_date) AS month")
SPEND_BY_ISO_WEEK = _spend_by("week(ad_date) AS week")
SPEND_BY_WEEKDAY_NUMBER = _spend_by("isodow(ad_date) AS day_of_week")
SPEND_BY_WEEKDAY_NAME = _spend_by("strftime(ad_date, '%A') AS day_name")
SPEND_BY_WEEKEND_FLAG = _spend_by("isodow(ad_date) > 5 AS is_weekend")
