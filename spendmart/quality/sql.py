"""DuckDB SQL reference implementations of the data quality checks, used by the tests."""

from __future__ import annotations

from spendmart.models.sql import money, with_model_ctes

FLAGGED_ROWS = """
flagged AS (
    SELECT platform, id, synced_timestamp, raw_payload,
        concat_ws(',',
            if(id IS NULL, 'null_id', NULL),
            if(count(id) OVER (PARTITION BY platform, id) > 1, 'repeated_id', NULL),
            if(synced_timestamp IS NULL, 'null_sync_time', NULL),
            if(campaign_id IS NULL, 'no_campaign_id', NULL),
            if(campaign_name IS NULL, 'no_campaign_name', NULL),
            if(ad_cost IS NULL, 'no_cost', NULL),
            if(ad_date IS NULL, 'no_date', NULL),
            if(ad_cost < 0, 'negative_cost', NULL),
            if(ad_date > DATE '2026-01-01', 'future_date', NULL)
        ) AS reasons
    FROM typed
)"""


def check_failures(prefix: str) -> str:
    """Build SQL that counts each standard check's failures in the relations named with ``prefix``.

    Checks on values generated by the SQL itself, such as the date dimension, report 0 failures.
    """
    counts: list[tuple[str, str, str, str]] = []

    def add_not_null_checks(relation: str, from_clause: str, columns: str) -> None:
        for column in columns.split():
            failures = f"(SELECT count(*) - count({column}) FROM {from_clause})"
            counts.append((relation, "not_null", column, failures))

    def add_unique_check(relation: str, from_clause: str, column: str) -> None:
        duplicates_sql = (
            f"SELECT 1 FROM {from_clause} GROUP BY {column} HAVING count({column}) > 1"
        )
        counts.append(
            (relation, "unique", column, f"(SELECT count(*) FROM ({duplicates_sql}))")
        )

    def add_passing_checks(relation: str, check: str, columns: str) -> None:
        counts.extend((relation, check, column, "0") for column in columns.split())

    for feed, platform in (
        ("google", "Google"),
        ("facebook", "Facebook"),
        ("tiktok", "TikTok"),
    ):
        raw, staged = f"raw_{feed}_ads", f"stg_{feed}_ads"
        raw_source = f"{prefix}parsed WHERE platform = '{platform} Ads'"
        staged_source = f"{prefix}spend WHERE platform = '{platform} Ads'"
        add_not_null_checks(raw, raw_source, "id synced_timestamp raw_payload")
        add_unique_check(raw, raw_source, "id")
        add_not_null_checks(
            staged, staged_source, "raw_id synced_timestamp campaign_id campaign_name"
        )
        add_not_null_checks(staged, staged_source, "ad_cost ad_date platform")
        add_unique_check(staged, staged_source, "raw_id")
        add_passing_checks(staged, "accepted_values", "platform")

    predicates = {
        "negative_costs": "ad_cost < 0",
        "future_dates": "ad_date > DATE '2026-01-01'",
    }
    for check, predicate in predicates.items():
        failed_feeds_sql = (
            f"(SELECT count(DISTINCT platform) FROM {prefix}spend WHERE {predicate})"
        )
        counts.append(("staging", check, "*", failed_feeds_sql))

    add_not_null_checks(
        "dim_campaigns",
        f"{prefix}campaigns",
        "campaign_sk campaign_id campaign_name platform",
    )
    add_unique_check("dim_campaigns", f"{prefix}campaigns", "campaign_sk")
    add_passing_checks("dim_campaigns", "accepted_values", "platform")
    add_passing_checks(
        "dim_platforms", "not_null", "platform_sk platform_name platform_description"
    )
    add_passing_checks("dim_platforms", "unique", "platform_sk platform_name")
    add_passing_checks("dim_platforms", "accepted_values", "platform_name")
    add_passing_checks("dim_platforms", "expected_platforms", "*")
    add_passing_checks(
        "dim_dates",
        "not_null",
        "date_sk full_date year month week day_of_week day_name",
    )
    add_passing_checks("dim_dates", "not_null", "is_weekend is_holiday")
    add_passing_checks("dim_dates", "unique", "date_sk full_date")

    fact = "fct_campaign_performance"
    add_not_null_checks(
        fact,
        f"{prefix}fact",
        "campaign_sk date_sk platform_sk total_ad_cost number_of_records",
    )
    add_passing_checks(fact, "relationships", "campaign_sk date_sk platform_sk")
    add_passing_checks(fact, "recency", "dbt_updated_at")
    add_passing_checks(fact, "no_duplicates", "*")
    add_passing_checks(fact, "foreign_keys", "*")
    below_threshold_sql = (
        f"(SELECT (100 * count(total_ad_cost) < 99 * count(*))::INT FROM {prefix}fact)"
    )
    counts.append((fact, "not_null_proportion", "total_ad_cost", below_threshold_sql))

    return "\nUNION ALL ".join(
        f"SELECT '{relation}' AS relation, '{check}' AS check_name, '{column}' AS column_name, "
        f"{failures}::BIGINT AS failures"
        for relation, check, column, failures in counts
    )


QUALITY_REPORT = with_model_ctes(f"""
    SELECT relation, check_name, column_name,
        if(check_name IN ('recency', 'foreign_keys'), 'warn', 'error') AS severity,
        failures, if(failures = 0, 'pass', severity) AS status
    FROM ({check_failures("")})
""")

QUARANTINE_BAD_ROWS = with_model_ctes(
    "SELECT * FROM flagged WHERE reasons <> ''", FLAGGED_ROWS
)

CHECK_NOT_NULL = with_model_ctes(
    " UNION ALL ".join(
        f"""SELECT platform, '{column}' AS column_name, raw_id, synced_timestamp
        FROM spend WHERE {column} IS NULL"""
        for column in "raw_id synced_timestamp campaign_id campaign_name ad_cost ad_date".split()
    )
)

CHECK_UNIQUE = with_model_ctes("""
    SELECT raw_table AS relation, id, count(*) AS n_records
    FROM raw_rows JOIN platforms USING (platform)
    GROUP BY ALL HAVING count(id) > 1
""")

CHECK_ACCEPTED_VALUES = with_model_ctes("""
    SELECT platform AS value, count(*) AS n_records
    FROM sync_inbox ANTI JOIN platforms USING (platform)
    WHERE platform IS NOT NULL
    GROUP BY platform
""")

CHECK_EXPECTED_PLATFORMS = with_model_ctes("""
    WITH due AS (
        SELECT delivery_date, unnest(['Google Ads', 'Facebook Ads', 'TikTok Ads']) AS platform,
            true AS is_due
        FROM (SELECT DISTINCT delivery_date FROM sync_inbox)
    ),
    sent AS (
        SELECT DISTINCT delivery_date, platform, true AS is_sent
        FROM sync_inbox WHERE platform IS NOT NULL
    )
    SELECT delivery_date, if(is_due, 'missing', 'extra') AS validation_type,
        platform AS platform_name
    FROM due FULL JOIN sent USING (delivery_date, platform)
    WHERE is_due IS NULL OR is_sent IS NULL
""")

CHECK_NOT_NULL_PROPORTION = with_model_ctes("""
    WITH filled AS (
        SELECT staged_view AS relation,
            unnest(['campaign_id', 'campaign_name', 'ad_cost', 'ad_date']) AS column_name,
            count(*) AS n_rows,
            unnest([count(campaign_id), count(campaign_name), count(ad_cost), count(ad_date)])
                AS n_filled
        FROM typed GROUP BY staged_view
        UNION ALL
        SELECT 'fct_campaign_performance', 'total_ad_cost', count(*), count(total_ad_cost) FROM fact
    )
    SELECT *, n_filled / n_rows AS proportion FROM filled WHERE 100 * n_filled < 99 * n_rows
""")

CHECK_RECENCY = " UNION ALL ".join(
    f"""SELECT '{table}' AS relation, max(synced_timestamp) AS most_recent,
        TIMESTAMP '2025-12-25' AS threshold, if(most_recent < threshold, 'warn', 'pass') AS status
    FROM {table}"""
    for table in (
        "raw_google_ads",
        "raw_facebook_ads",
        "raw_tiktok_ads",
        "raw_podcast_ads",
    )
)

CHECK_NO_DUPLICATES = with_model_ctes("""
    SELECT platform, campaign_id, ad_date, count(*) AS num_records
    FROM spend GROUP BY ALL HAVING num_records > 1
""")

CHECK_NEGATIVE_COSTS = with_model_ctes("""
    SELECT staged_view AS tbl, count(*) AS count_negative FROM typed WHERE ad_cost < 0 GROUP BY ALL
""")

CHECK_FUTURE_DATES = with_model_ctes("""
    SELECT staged_view AS tbl, max(ad_date) AS max_future_date, count(*) AS count_future_records
    FROM typed WHERE ad_date > DATE '2026-01-01' GROUP BY ALL
""")

CHECK_RANGE = with_model_ctes("""
    SELECT 'total_ad_cost' AS column_name, campaign_sk, full_date, total_ad_cost AS value
    FROM fact WHERE total_ad_cost NOT BETWEEN 0 AND 9999999.99
""")

QUARANTINE_REPLAY = with_model_ctes(f"""
    WITH bad AS (
        SELECT *,
            id IS NOT NULL AND 1 < row_number() OVER (
                PARTITION BY platform, id
                ORDER BY synced_timestamp DESC NULLS LAST, raw_payload DESC NULLS LAST
            ) AS is_superseded,
            if(
                list_contains(json_keys(payload), cost_key),
                cost_text,
                json_extract_string(payload, upper(cost_key[1]) || cost_key[2:])
            ) AS mended_text
        FROM typed
        QUALIFY count(id) OVER (PARTITION BY platform, id) <> 1 OR synced_timestamp IS NULL
            OR campaign_id IS NULL OR campaign_name IS NULL
            OR coalesce(ad_cost < 0, true) OR coalesce(ad_date > '2026-01-01', true)
    ),
    retested AS (
        SELECT *, {money("mended_text")} AS mended_cost,
            concat_ws(',',
                if(id IS NULL, 'null_id', NULL),
                if(synced_timestamp IS NULL, 'null_sync_time', NULL),
                if(campaign_id IS NULL, 'no_campaign_id', NULL),
                if(campaign_name IS NULL, 'no_campaign_name', NULL),
                if(mended_cost IS NULL, 'no_cost', NULL),
                if(ad_date IS NULL, 'no_date', NULL),
                if(mended_cost < 0, 'negative_cost', NULL),
                if(ad_date > DATE '2026-01-01', 'future_date', NULL)
            ) AS remaining
        FROM bad
    )
    SELECT platform, id AS raw_id, synced_timestamp,
        md5(coalesce(campaign_id, '_dbt_utils_surrogate_key_null_') || '-' || platform)
            AS campaign_sk,
        mended_cost AS ad_cost, ad_date,
        if(is_superseded, 'superseded', if(remaining = '', 'released', 'held')) AS outcome,
        if(outcome = 'held', remaining, NULL) AS reasons
    FROM retested
""")
