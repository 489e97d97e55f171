"""DuckDB reference queries for each streaming job's expected output after it has processed its entire feed."""

from grainbook.functions.duckdb_sql import (
    ACCOUNT_COLUMN_NAMES,
    BUSHELS,
    MERGED_HARVESTS,
    DISTINCT_CHANGES,
    LATEST_CHANGES,
)
from grainbook.plans.audit.duckdb_sql import ALL_AUDIT_ENTRIES
from grainbook.plans.migration.duckdb_sql import TARGET_VALUES
from grainbook.plans.production.duckdb_sql import productivity_view_sql

HARVEST_AUDIT_STREAM_SQL = ALL_AUDIT_ENTRIES

REPLICATE_HARVESTS_STREAM_SQL = f"""
SELECT harvest_id, last_change_id, false AS is_deleted, {TARGET_VALUES} FROM {LATEST_CHANGES} WHERE field_id IS NOT NULL
UNION ALL BY NAME
SELECT harvest_id, last_change_id, true AS is_deleted FROM {LATEST_CHANGES} WHERE field_id IS NULL"""

HARVEST_INTEGRITY_STREAM_SQL = f"""
SELECT change_id, harvest_id, member_id,
    CASE WHEN new_crop_type_id IS NULL OR new_harvest_date IS NULL OR quantity IS NULL OR unit_type IS NULL
            THEN 'missing'
        WHEN length(unit_type) > 20 OR length(new_grade_code) > 10 THEN 'too_long'
        WHEN abs({BUSHELS}) >= 10000000000 THEN 'overflow'
        WHEN field_id IS NULL THEN 'no_field'
        WHEN new_crop_type_id NOT IN (SELECT crop_type_id FROM crop_types) THEN 'no_crop'
        ELSE 'accepted' END AS verdict
FROM (SELECT *, new_quantity AS quantity, new_unit_type AS unit_type FROM {DISTINCT_CHANGES})
LEFT JOIN farm_fields ON field_id = new_field_id WHERE new_field_id IS NOT NULL"""

FIELD_PRODUCTIVITY_STREAM_SQL = f"""
SELECT field_id, total_yield, yield_per_acre, harvest_count, last_harvest_date
FROM ({productivity_view_sql(f"(SELECT *, {BUSHELS} AS yield_bushels FROM {MERGED_HARVESTS})")})"""

CHANGE_ACTIVITY_STREAM_SQL = f"""
SELECT date_trunc('hour', changed_at) AS window_start, count(new_field_id) FILTER (old_field_id IS NULL) AS inserts,
    count(new_field_id) FILTER (old_field_id IS NOT NULL) AS updates, count(*) - count(new_field_id) AS deletes,
    count(*) FILTER (lag_ms > 3600000) AS late_changes, max(lag_ms) AS max_lag_ms
FROM (
    SELECT *, epoch_us(captured_at) - epoch_us(changed_at) AS lag_us,
        lag_us // 1000 - if(lag_us % 1000 < 0, 1, 0) AS lag_ms
    FROM {DISTINCT_CHANGES})
GROUP BY ALL"""

EDIT_SESSIONS_STREAM_SQL = f"""
WITH paused AS (
    SELECT *, changed_at > lag(changed_at) OVER (PARTITION BY changed_by ORDER BY changed_at) + INTERVAL 30 MINUTE
        AS follows_pause
    FROM {DISTINCT_CHANGES}),
numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY changed_by ORDER BY changed_at) AS number FROM paused)
SELECT changed_by, min(changed_at) AS session_start, max(changed_at) AS session_end, count(*) AS change_count,
    count(DISTINCT harvest_id) AS harvest_count, count(*) - count(new_field_id) AS delete_count
FROM numbered GROUP BY changed_by, number"""

_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN u.{name} IS DISTINCT FROM p.{name} THEN '{name}' END"
    for name in ACCOUNT_COLUMN_NAMES
)

MEMBER_AUDIT_STREAM_SQL = f"""
WITH updates AS (
    SELECT *, lag(update_id) OVER (PARTITION BY member_id ORDER BY update_id) AS previous_id
    FROM (SELECT DISTINCT * FROM member_updates WHERE member_id IS NOT NULL))
SELECT u.update_id, u.member_id,
    CASE WHEN u.is_deleted THEN 'DELETE' WHEN p.update_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS change_type,
    p.update_id AS previous_update_id, p.status AS old_status, if(u.is_deleted, NULL, u.status) AS new_status,
    CASE WHEN change_type = 'UPDATE' THEN concat_ws(',', {_CHANGED_COLUMNS}) END AS changed_columns
FROM updates u LEFT JOIN updates p ON p.update_id = u.previous_id AND NOT p.is_deleted
WHERE NOT u.is_deleted OR p.update_id IS NOT NULL"""

LATEST_PRICES_STREAM_SQL = """
SELECT crop_type_id, market_name, market_date, price_id, price_per_bushel, lag(market_date) OVER days AS previous_date,
    lag(price_per_bushel) OVER days AS previous_price,
    CAST(price_per_bushel - previous_price AS DECIMAL(20,4)) AS price_change
FROM (
    SELECT * FROM commodity_prices
    QUALIFY price_id = max(price_id) OVER (PARTITION BY crop_type_id, market_name, market_date))
WINDOW days AS (PARTITION BY crop_type_id, market_name ORDER BY market_date)
QUALIFY lead(market_date) OVER days IS NULL"""
