"""DuckDB reference queries for the reconciliation jobs."""

from grainbook.functions.duckdb_sql import (
    BUSHELS,
    DISTINCT_CHANGES,
    VALUE_LIST,
    VALUE_COLUMN_NAMES,
    bushels,
)
from grainbook.plans.production.duckdb_sql import (
    FIELD_PRODUCTIVITY_SQL,
    productivity_view_sql,
)
from grainbook.plans.rotation.duckdb_sql import PRICED_CROPS
from grainbook.plans.settlement.duckdb_sql import MEMBER_SETTLEMENT_SQL, settlements

RECONCILE_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', harvest_date) AS DATE) AS month_start, crop_type_id,
    count(source_id) AS source_rows, count(target_id) AS target_rows,
    CAST(coalesce(sum(bushels), 0) AS DECIMAL(22,2)) AS source_bushels,
    CAST(coalesce(sum(yield_bushels), 0) AS DECIMAL(22,2)) AS target_bushels,
    if(source_rows = target_rows, 'PASS', 'FAIL') AS rows_status,
    if(source_bushels = target_bushels, 'PASS', 'FAIL') AS bushels_status
FROM (
    SELECT *, harvest_id AS source_id, {BUSHELS} AS bushels FROM harvests
    UNION ALL BY NAME SELECT *, harvest_id AS target_id FROM migrated_harvests)
GROUP BY month_start, crop_type_id"""

RECONCILE_ROWS_SQL = f"""
SELECT harvest_id, {VALUE_LIST},
    count(*) FILTER (side = 1) AS source_copies, count(*) FILTER (side = 2) AS target_copies
FROM (SELECT *, 1 AS side FROM harvests UNION ALL BY NAME SELECT *, 2 AS side FROM migrated_harvests)
GROUP BY ALL HAVING source_copies != target_copies"""

RECONCILE_COLUMNS_SQL = " UNION ALL ".join(
    f"""
SELECT '{name}' AS column_name, count(*) AS compared,
    count(s.{name}) FILTER (t.{name} IS NULL) AS became_null,
    count(t.{name}) FILTER (s.{name} IS NULL) AS became_filled,
    count(*) FILTER (s.{name} != t.{name}) AS changed,
    min(harvest_id) FILTER (s.{name} IS DISTINCT FROM t.{name}) AS first_harvest_id
FROM harvests s JOIN migrated_harvests t USING (harvest_id)"""
    for name in VALUE_COLUMN_NAMES
)

RECONCILE_PRODUCTIVITY_SQL = f"""
SELECT field_id, s.total_yield AS source_yield, t.total_yield AS target_yield, s.harvest_count AS source_count,
    t.harvest_count AS target_count, s.last_harvest_date AS source_last_date, t.last_harvest_date AS target_last_date
FROM ({FIELD_PRODUCTIVITY_SQL}) s JOIN ({productivity_view_sql("migrated_harvests")}) t USING (field_id)
WHERE source_yield IS DISTINCT FROM target_yield OR source_count != target_count
    OR source_last_date IS DISTINCT FROM target_last_date"""

_PAYABLE_MIGRATED = "(SELECT * FROM migrated_harvests WHERE crop_type_id IS NOT NULL AND harvest_date IS NOT NULL)"

RECONCILE_SETTLEMENT_SQL = f"""
SELECT member_id, settlement_year, s.total_payment AS source_payment, t.total_payment AS target_payment,
    CAST(coalesce(target_payment, 0) - coalesce(source_payment, 0) AS DECIMAL(20,4)) AS difference,
    CASE WHEN t.top_crop_id IS NULL THEN 'source_only' WHEN s.top_crop_id IS NULL THEN 'target_only'
        WHEN s.top_crop_id != t.top_crop_id THEN 'top_crop'
        WHEN s.quality_multiplier != t.quality_multiplier THEN 'multiplier' ELSE 'yield' END AS cause
FROM ({MEMBER_SETTLEMENT_SQL}) s
FULL JOIN ({settlements(_PAYABLE_MIGRATED, "coalesce(yield_bushels, 0)")}) t USING (member_id, settlement_year)
WHERE cause LIKE '%only' OR source_payment IS DISTINCT FROM target_payment"""

RECONCILE_ROTATION_SQL = f"""
SELECT current_crop_id, count(DISTINCT field_id) AS field_count,
    first(crop_type_id ORDER BY current_price DESC NULLS LAST, crop_type_id) AS source_crop_id,
    first(crop_type_id ORDER BY current_price DESC NULLS FIRST, crop_type_id) AS target_crop_id,
    if(source_crop_id = target_crop_id, 'PASS', 'FAIL') AS status
FROM farm_fields JOIN {PRICED_CROPS} ON crop_type_id != current_crop_id GROUP BY current_crop_id"""

RECONCILE_AUDIT_SQL = f"""
SELECT CAST(changed_at AS DATE) AS change_day, changed_by, count(*) FILTER (fired) AS source_entries,
    count(*) AS target_entries,
    CAST(coalesce(sum({bushels("old_quantity", "old_unit_type")}) FILTER (NOT fired AND old_field_id IS NOT NULL), 0)
        AS DECIMAL(22,2)) AS unlogged_bushels,
    if(bool_and(fired), 'PASS', 'FAIL') AS status
FROM (SELECT *, count(new_field_id) OVER (PARTITION BY statement_id) > 0 AS fired FROM {DISTINCT_CHANGES})
GROUP BY ALL"""
