"""DuckDB SQL equivalents of the migration jobs."""

from grainbook.functions.duckdb_sql import (
    ACCOUNT_LENGTHS,
    MERGED_HARVESTS,
    PARSED_LOG,
    STORED_YIELD,
    VALUE_COLUMN_NAMES,
    any_differs,
)
from grainbook.plans.validation.duckdb_sql import SOURCE_KEYS

TARGET_VALUES = f"""field_id, crop_type_id, harvest_date, quantity, unit_type, {STORED_YIELD} AS yield_bushels,
    moisture_content, grade_code, created_date"""

_OVERLONG_CASES = (
    f"WHEN length({name}) > {limit} THEN '{name}'"
    for name, limit in ACCOUNT_LENGTHS.items()
)
OVERLONG_ACCOUNT_COLUMN = f"CASE {' '.join(_OVERLONG_CASES)} END"

MIGRATE_MEMBER_ACCOUNTS_SQL = f"""
WITH accounts AS (SELECT *, {OVERLONG_ACCOUNT_COLUMN} AS overlong FROM member_accounts)
SELECT * EXCLUDE (overlong) REPLACE (coalesce(status, 'Active') AS status),
    CASE WHEN overlong IS NOT NULL THEN 'too_long'
        WHEN member_id > min(member_id) FILTER (overlong IS NULL) OVER (PARTITION BY member_number) THEN 'duplicate'
        ELSE 'loaded' END AS outcome,
    if(outcome = 'duplicate', 'member_number', overlong) AS failed_column
FROM accounts"""

MIGRATE_HARVESTS_SQL = f"""
SELECT harvest_id, {TARGET_VALUES},
    CASE WHEN length(unit_type) > 20 OR length(grade_code) > 10 THEN 'too_long'
        WHEN yield_bushels IS NULL THEN 'overflow'
        WHEN field_id NOT IN (SELECT field_id FROM farm_fields) THEN 'no_field'
        WHEN crop_type_id NOT IN (SELECT crop_type_id FROM crop_types) THEN 'no_crop' ELSE 'loaded' END AS outcome
FROM harvests"""

MIGRATE_COMMODITY_PRICES_SQL = """
SELECT *,
    CASE WHEN length(market_name) > 100 THEN 'too_long'
        WHEN crop_type_id NOT IN (SELECT crop_type_id FROM crop_types) THEN 'no_crop' ELSE 'loaded' END AS outcome
FROM commodity_prices"""

MIGRATE_FERTILIZER_STOCK_SQL = """
SELECT *,
    if(length(product_name) > 100 OR length(manufacturer_name) > 100 OR length(unit) > 20, 'too_long', 'loaded')
        AS outcome
FROM fertilizer_stock"""

IDENTITY_RESEED_SQL = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, count(*) AS row_count, min(id) AS min_id, max(id) AS max_id,
    coalesce(max(id) + 1, 1) AS next_id, count(*) FILTER (gap > 0) AS gap_count, coalesce(max(gap), 0) AS largest_gap,
    first(id + 1 ORDER BY gap DESC, id) FILTER (gap > 0) AS largest_gap_start
FROM (SELECT {key} AS id, lead({key}) OVER (ORDER BY {key}) - {key} - 1 AS gap FROM {table})"""
    for table, key in SOURCE_KEYS.items()
)

APPLY_HARVEST_CHANGES_SQL = (
    f"SELECT harvest_id, {TARGET_VALUES}, last_change_id FROM {MERGED_HARVESTS}"
)

REPAIR_MIGRATED_HARVESTS_SQL = f"""
SELECT coalesce(s.harvest_id, t.harvest_id) AS harvest_id,
    CASE WHEN t.harvest_id IS NULL THEN 'insert' WHEN s.harvest_id IS NULL THEN 'delete' ELSE 'replace' END AS action,
    count(t.harvest_id) AS rows_removed, s.* EXCLUDE (harvest_id)
FROM (SELECT harvest_id, {TARGET_VALUES} FROM harvests) s FULL JOIN migrated_harvests t ON s.harvest_id = t.harvest_id
GROUP BY ALL
HAVING count(t.harvest_id) > 1 OR bool_or({any_differs("s.", "t.", ["harvest_id", "yield_bushels", *VALUE_COLUMN_NAMES])})"""

ROLLBACK_HARVESTS_SQL = f"""
WITH deciding AS (
    SELECT * FROM {PARSED_LOG} WHERE change_date > TIMESTAMP '2024-10-01'
    QUALIFY audit_id = min(audit_id) OVER (PARTITION BY harvest_id))
SELECT *, 'unchanged' AS outcome, CAST(NULL AS BIGINT) AS audit_id FROM harvests ANTI JOIN deciding USING (harvest_id)
UNION ALL
SELECT harvest_id, {", ".join(f"old_{name}" for name in VALUE_COLUMN_NAMES)}, if(old_state = 'ok', 'restored', 'unrecoverable'),
    audit_id
FROM deciding WHERE old_state != 'absent'"""
