"""DuckDB reference queries for the settlement jobs."""

from grainbook.functions.duckdb_sql import BUSHELS, MERGED_HARVESTS, GRADE, ratio, whole
from grainbook.plans.prices.duckdb_sql import YEAR_END_PRICES_SQL

_QUALITY_AGGREGATES = f"""CAST(sum(bushels) AS DECIMAL(22,2)) AS total_yield,
    {ratio(whole("sum(grade)", 2), "100 * nullif(count(grade), 0)", 5, 2)} AS average_grade,
    CAST(CASE WHEN average_grade >= 90 THEN 1.15 WHEN average_grade >= 80 THEN 1.10
        WHEN average_grade >= 70 THEN 1.05 ELSE 1 END AS DECIMAL(5,3)) AS quality_multiplier"""
_PAYMENT = "TRY_CAST(round(total_yield * price_per_bushel * quality_multiplier, 4) AS DECIMAL(19,4))"


def _deliveries_sql(
    harvests_table: str = "harvests", bushels_sql: str = BUSHELS
) -> str:
    return f"""(
SELECT member_id, field_id, crop_type_id, CAST(year(harvest_date) AS INT) AS settlement_year, grade_code,
    {bushels_sql} AS bushels, {GRADE} AS grade
FROM {harvests_table} JOIN farm_fields USING (field_id))"""


def settlements(harvests_table: str = "harvests", bushels_sql: str = BUSHELS) -> str:
    return f"""
WITH loads AS {_deliveries_sql(harvests_table, bushels_sql)},
years AS (SELECT member_id, settlement_year, {_QUALITY_AGGREGATES} FROM loads GROUP BY member_id, settlement_year),
top_crops AS (
    SELECT member_id, crop_type_id AS top_crop_id FROM loads GROUP BY member_id, crop_type_id
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY sum(bushels) DESC, crop_type_id) = 1),
quotes AS (
    SELECT year(market_date) AS settlement_year, crop_type_id AS top_crop_id, price_per_bushel FROM commodity_prices
    WHERE market_date IN (SELECT max(market_date) FROM commodity_prices GROUP BY year(market_date))
    QUALIFY price_id = max(price_id) OVER (PARTITION BY crop_type_id, market_date))
SELECT years.*, top_crop_id, price_per_bushel, {_PAYMENT} AS total_payment
FROM years JOIN top_crops USING (member_id) LEFT JOIN quotes USING (settlement_year, top_crop_id)"""


MEMBER_SETTLEMENT_SQL = settlements()

SETTLEMENT_YEAR_CLOSE_SQL = f"""
WITH counts AS (
    SELECT member_id, count(field_id) AS harvest_count, count(grade_code) FILTER (grade IS NULL) AS bad_grades
    FROM member_accounts LEFT JOIN (SELECT * FROM {_deliveries_sql()} WHERE settlement_year = 2024) USING (member_id)
    GROUP BY member_id)
SELECT member_id, 2024 AS settlement_year, harvest_count, bad_grades, total_yield,
    CASE WHEN harvest_count = 0 THEN 'no_harvests' WHEN abs(total_yield) >= 10000000000 THEN 'overflow'
        WHEN bad_grades > 0 THEN 'bad_grade' WHEN price_per_bushel IS NULL THEN 'no_price'
        WHEN total_payment IS NULL THEN 'payment_overflow' ELSE 'paid' END AS outcome,
    CASE WHEN outcome = 'paid' THEN total_payment END AS total_payment
FROM counts LEFT JOIN (SELECT * FROM ({MEMBER_SETTLEMENT_SQL}) WHERE settlement_year = 2024) USING (member_id)"""

_PAYABLE_AFTER_CHANGES = f"""(
SELECT * FROM {MERGED_HARVESTS}
WHERE crop_type_id IS NOT NULL AND harvest_date IS NOT NULL AND quantity IS NOT NULL)"""

SETTLEMENT_ADJUSTMENTS_SQL = f"""
SELECT member_id, settlement_year, b.top_crop_id AS old_top_crop_id, a.top_crop_id AS new_top_crop_id,
    b.total_payment AS old_payment, a.total_payment AS new_payment,
    CAST(coalesce(new_payment, 0) - coalesce(old_payment, 0) AS DECIMAL(20,4)) AS adjustment
FROM ({MEMBER_SETTLEMENT_SQL}) b FULL JOIN ({settlements(_PAYABLE_AFTER_CHANGES)}) a USING (member_id, settlement_year)
WHERE b.total_payment IS DISTINCT FROM a.total_payment"""

SETTLEMENT_BY_CROP_SQL = f"""
SELECT crops.*, price_date, price_per_bushel, {_PAYMENT} AS payment
FROM (
    SELECT member_id, settlement_year, crop_type_id, {_QUALITY_AGGREGATES}
    FROM {_deliveries_sql()} GROUP BY member_id, settlement_year, crop_type_id) crops
LEFT JOIN ({YEAR_END_PRICES_SQL}) USING (settlement_year, crop_type_id)"""

_RUNNING_AMOUNT = ratio(
    f"{whole('total_payment', 4)} * {whole('so_far', 2)}",
    whole("total_yield", 6),
    30,
    4,
)

SETTLEMENT_PRO_RATA_SQL = f"""
WITH fields AS (
    SELECT field_id, settlement_year, member_id, CAST(sum(bushels) AS DECIMAL(22,2)) AS field_yield,
        sum(sum(bushels)) OVER (PARTITION BY member_id, settlement_year ORDER BY field_id) AS so_far
    FROM {_deliveries_sql()} GROUP BY field_id, settlement_year, member_id),
running AS (
    SELECT *, {_RUNNING_AMOUNT} AS amount
    FROM fields JOIN ({MEMBER_SETTLEMENT_SQL}) USING (member_id, settlement_year)
    WHERE total_payment IS NOT NULL AND total_yield != 0)
SELECT field_id, settlement_year, member_id, field_yield,
    TRY_CAST(amount - lag(amount, 1, 0) OVER (PARTITION BY member_id, settlement_year ORDER BY field_id)
        AS DECIMAL(19,4)) AS field_payment
FROM running"""

MEMBER_TOP_CROP_SQL = f"""
SELECT member_id, crop_type_id AS top_crop_id, count(*) OVER member AS crop_count,
    CAST(sum(bushels) AS DECIMAL(22,2)) AS top_crop_yield,
    CAST(sum(sum(bushels)) OVER member AS DECIMAL(22,2)) AS total_yield,
    CAST(top_crop_yield AS DOUBLE) / CAST(nullif(total_yield, 0) AS DOUBLE) AS top_crop_share
FROM {_deliveries_sql()} GROUP BY member_id, crop_type_id WINDOW member AS (PARTITION BY member_id)
QUALIFY row_number() OVER (member ORDER BY sum(bushels) DESC, crop_type_id) = 1"""
