"""DuckDB SQL reference implementations of the audits, used to verify results in tests."""

from __future__ import annotations

from spendmart.models.sql import with_model_ctes


def json_type_sql(duckdb_type: str) -> str:
    """Return a SQL expression that maps a DuckDB ``json_type`` result to its JSON type name."""
    return f"""CASE
        WHEN {duckdb_type} = 'VARCHAR' THEN 'string'
        WHEN {duckdb_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower({duckdb_type})
    END"""


PREVIEW_LIMIT = with_model_ctes("""
    SELECT platform,
        row_number() OVER (
            PARTITION BY platform
            ORDER BY synced_timestamp DESC NULLS LAST, raw_id DESC NULLS LAST,
                campaign_id DESC NULLS LAST, campaign_name DESC NULLS LAST,
                ad_cost DESC NULLS LAST, ad_date DESC NULLS LAST
        ) AS position,
        raw_id, synced_timestamp, campaign_id, campaign_name, ad_cost, ad_date
    FROM spend
    QUALIFY position <= 5
""")

COLUMN_PROFILE = with_model_ctes(
    " UNION ALL ".join(
        f"""
        SELECT platform, '{column}' AS column_name, sum(n)::BIGINT AS n_rows,
            sum(if(value IS NULL, n, 0))::BIGINT AS n_null, count(value) AS n_distinct,
            min(value)::VARCHAR AS min_value, max(value)::VARCHAR AS max_value,
            (first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL))::VARCHAR AS top_value,
            max(if(value IS NULL, 0, n)) AS top_count
        FROM (SELECT platform, {column} AS value, count(*) AS n FROM spend GROUP BY ALL)
        GROUP BY platform
        """
        for column in ("raw_id", "campaign_id", "campaign_name", "ad_cost", "ad_date")
    )
)

CAMPAIGN_ID_COLLISIONS = with_model_ctes("""
    SELECT campaign_id, count(DISTINCT platform) AS n_platforms,
        string_agg(DISTINCT platform, ',' ORDER BY platform) AS platforms,
        count(*) AS n_rows, sum(ad_cost) AS total_ad_cost
    FROM spend WHERE campaign_id IS NOT NULL
    GROUP BY campaign_id HAVING n_platforms > 1
""")

STRICT_CAST_FAILURES = with_model_ctes(f"""
    WITH fields AS (
        SELECT platform, id, synced_timestamp,
            unnest(['campaign_id', 'ad_cost', 'ad_date']) AS column_name,
            unnest([campaign_id IS NULL, ad_cost IS NULL, ad_date IS NULL]) AS is_unread,
            json_type(payload, unnest([id_key, cost_key, date_key])) AS found
        FROM typed
    )
    SELECT platform, id, synced_timestamp, column_name, {json_type_sql("found")} AS found_type
    FROM fields WHERE is_unread AND found <> 'NULL'
    UNION ALL
    SELECT platform, id, synced_timestamp, 'raw_payload', 'malformed'
    FROM typed WHERE raw_payload IS NOT NULL AND payload IS NULL
""")

PAYLOAD_SCHEMA_DRIFT = with_model_ctes(f"""
    WITH entries AS (
        SELECT *, unnest(json_keys(payload)) AS payload_key,
            unnest(json_type(payload, '$.*')) AS found
        FROM parsed
    )
    SELECT platform, payload_key, {json_type_sql("found")} AS json_type, count(*) AS n_rows,
        min(synced_timestamp) AS first_synced, max(synced_timestamp) AS last_synced,
        payload_key IN (id_key, name_key, cost_key, date_key) AS is_mapped
    FROM entries GROUP BY ALL
""")

LATE_ARRIVALS = with_model_ctes("""
    SELECT platform, date_trunc('month', ad_date)::DATE AS month, count(*) AS n_rows,
        list(lag ORDER BY lag)[(50 * n_rows + 99) // 100] AS median_lag,
        list(lag ORDER BY lag)[(95 * n_rows + 99) // 100] AS p95_lag,
        list(lag ORDER BY lag)[(99 * n_rows + 99) // 100] AS p99_lag,
        max(lag) AS max_lag, count(*) FILTER (lag > 7) AS late_rows,
        coalesce(sum(ad_cost) FILTER (lag > 7), 0) AS late_cost
    FROM (SELECT *, synced_timestamp::DATE - ad_date AS lag FROM spend)
    WHERE lag >= 0
    GROUP BY platform, month
""")

MONTH_CLOSE_RESTATEMENT = with_model_ctes("""
    WITH marked AS (
        SELECT *, date_trunc('month', ad_date)::DATE AS month,
            coalesce(synced_timestamp >= last_day(ad_date) + 3, false) AS is_late
        FROM spend WHERE ad_date IS NOT NULL
    )
    SELECT campaign_sk, month, coalesce(sum(ad_cost) FILTER (NOT is_late), 0) AS closed_cost,
        coalesce(sum(ad_cost), 0) AS final_cost, final_cost - closed_cost AS restated_by,
        count(*) FILTER (is_late) AS late_rows,
        max(synced_timestamp) FILTER (is_late) AS last_synced
    FROM marked GROUP BY campaign_sk, month HAVING late_rows > 0
""")

SYNC_OUTAGES = with_model_ctes("""
    WITH gaps AS (
        SELECT platform,
            lag(synced_timestamp) OVER (PARTITION BY platform ORDER BY synced_timestamp)
                AS gap_start,
            synced_timestamp AS gap_end
        FROM raw_rows WHERE synced_timestamp IS NOT NULL
        QUALIFY gap_end > gap_start + INTERVAL 36 HOUR
    )
    SELECT platform, gap_start, gap_end,
        (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000 AS gap_hours,
        count(*) AS catch_up_rows
    FROM gaps JOIN raw_rows USING (platform)
    WHERE synced_timestamp >= gap_end AND synced_timestamp < gap_end + INTERVAL 24 HOUR
    GROUP BY ALL
""")

RESYNC_OVERCOUNT = with_model_ctes("""
    WITH copies AS (
        SELECT *, row_number() OVER (PARTITION BY campaign_sk, ad_date, ad_cost) AS copy
        FROM spend WHERE campaign_id IS NOT NULL AND ad_date IS NOT NULL AND ad_cost IS NOT NULL
    )
    SELECT platform, date_trunc('month', ad_date)::DATE AS month, count(*) AS n_rows,
        count(*) FILTER (copy = 1) AS n_charges, sum(ad_cost) AS summed_cost,
        sum(ad_cost) FILTER (copy = 1) AS once_cost, summed_cost - once_cost AS overcount,
        count(DISTINCT campaign_sk) FILTER (copy > 1) AS affected_campaigns
    FROM copies GROUP BY platform, month
""")

AUDIT_SAMPLE = with_model_ctes("""
    WITH drawn AS (
        SELECT campaign_sk, full_date, platform, month, total_ad_cost,
            count(*) OVER (PARTITION BY platform, month) AS stratum_rows
        FROM fact
        QUALIFY row_number() OVER (
            PARTITION BY platform, month ORDER BY md5(campaign_sk || '-' || date_sk), campaign_sk
        ) <= 10
    )
    SELECT *, stratum_rows / count(*) OVER (PARTITION BY platform, month) AS weight FROM drawn
""")

SPEND_RECONCILIATION = with_model_ctes("""
    WITH placed AS (
        SELECT *,
            CASE
                WHEN ad_date IS NULL THEN 'undated'
                WHEN ad_date > (SELECT max(full_date) FROM calendar) THEN 'dropped'
                ELSE 'inside'
            END AS place
        FROM spend
    )
    SELECT platform, count(place) AS raw_rows, coalesce(sum(ad_cost), 0) AS staged_cost,
        count(raw_id) FILTER (place = 'inside') AS fact_records,
        coalesce(sum(ad_cost) FILTER (place = 'inside'), 0) AS fact_cost,
        count(*) FILTER (place = 'inside' AND raw_id IS NULL) AS uncounted_rows,
        count(*) FILTER (place = 'undated') AS no_date_rows,
        coalesce(sum(ad_cost) FILTER (place = 'undated'), 0) AS no_date_cost,
        count(*) FILTER (place = 'dropped') AS dropped_rows,
        coalesce(sum(ad_cost) FILTER (place = 'dropped'), 0) AS dropped_cost
    FROM platforms LEFT JOIN placed USING (platform)
    GROUP BY platform
""")

CONFLICTING_ROW_VERSIONS = with_model_ctes("""
    SELECT platform, raw_id, count(*) AS n_rows,
        concat_ws(',',
            if(count(DISTINCT [campaign_id]) > 1, 'campaign_id', NULL),
            if(count(DISTINCT [campaign_name]) > 1, 'campaign_name', NULL),
            if(count(DISTINCT [ad_cost]) > 1, 'ad_cost', NULL),
            if(count(DISTINCT [ad_date]) > 1, 'ad_date', NULL)
        ) AS disputed_fields,
        min(ad_cost) AS lowest_cost, max(ad_cost) AS highest_cost, sum(ad_cost) AS summed_cost
    FROM spend WHERE raw_id IS NOT NULL
    GROUP BY platform, raw_id HAVING disputed_fields <> ''
""")

# LIFO matching: charges push and credits pop, so matched pairs are adjacent at one stack depth.
CREDIT_MATCHES = with_model_ctes("""
    WITH events AS (
        SELECT campaign_sk, abs(ad_cost) AS amount, ad_date, ad_cost > 0 AS is_charge,
            row_number() OVER history AS number,
            sum(sign(ad_cost)) OVER (history ROWS UNBOUNDED PRECEDING) + (ad_cost < 0)::INT AS depth
        FROM spend
        WHERE ad_cost < 0 OR ad_cost > 0 AND campaign_id IS NOT NULL AND ad_date IS NOT NULL
        WINDOW history AS (
            PARTITION BY campaign_sk, abs(ad_cost) ORDER BY ad_date NULLS FIRST, ad_cost DESC
        )
    ),
    paired AS (
        SELECT *,
            lag(if(is_charge, ad_date, NULL))
                OVER (PARTITION BY campaign_sk, amount, depth ORDER BY number) AS charge_date
        FROM events
    )
    SELECT campaign_sk, ad_date AS credit_date, amount, count(*) AS n_credits, charge_date,
        ad_date - charge_date AS days_to_credit
    FROM paired WHERE NOT is_charge GROUP BY ALL
""")

SKIPPED_SPEND_DAYS = with_model_ctes("""
    WITH running AS (
        SELECT platform, campaign_sk,
            unnest(range(min(full_date) + 1, max(full_date), INTERVAL 1 DAY))::DATE AS day
        FROM fact WHERE campaign_id IS NOT NULL GROUP BY platform, campaign_sk
    ),
    gaps AS (
        SELECT running.platform, day, later.full_date - earlier.full_date - 1 AS gap_days,
            count(*) OVER (PARTITION BY running.platform, day) AS running_campaigns
        FROM running
        ASOF JOIN fact AS earlier
            ON earlier.campaign_sk = running.campaign_sk AND day >= earlier.full_date
        ASOF JOIN fact AS later
            ON later.campaign_sk = running.campaign_sk AND day <= later.full_date
    )
    SELECT platform, day AS full_date, gap_days, running_campaigns, count(*) AS skipped_campaigns,
        count(*) / running_campaigns AS skipped_share
    FROM gaps WHERE gap_days > 0 GROUP BY platform, day, gap_days, running_campaigns
""")
