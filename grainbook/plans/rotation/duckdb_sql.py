"""DuckDB reference queries for the rotation jobs."""

from grainbook.plans.prices.duckdb_sql import CURRENT_CROP_PRICES_SQL

PRICED_CROPS = f"(SELECT * FROM crop_types LEFT JOIN ({CURRENT_CROP_PRICES_SQL}) USING (crop_type_id))"
_DEFAULT_SCORE = "CASE current_crop_id WHEN 1 THEN 10 WHEN 2 THEN 5 ELSE 7 END"
_TOTAL_SCORE = (
    "CAST(rotation_score * 0.6 + current_price * 0.04 AS DECIMAL(22,6)) AS total_score"
)
_QUALIFY_TOP_SCORE = "QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY total_score DESC NULLS LAST, crop_type_id) = 1"

ROTATION_RECOMMENDATION_SQL = f"""
SELECT field_id, crop_type_id, name AS crop_name, {_DEFAULT_SCORE} AS rotation_score, current_price, {_TOTAL_SCORE}
FROM farm_fields JOIN {PRICED_CROPS} ON crop_type_id != current_crop_id {_QUALIFY_TOP_SCORE}"""

_CANDIDATES = f"""(
    SELECT field_id, crop_type_id, rule_id, coalesce(score, {_DEFAULT_SCORE}) AS rotation_score, current_price
    FROM farm_fields f JOIN {PRICED_CROPS} ON crop_type_id != current_crop_id
    LEFT JOIN rotation_rules r ON last_crop_id = current_crop_id AND next_crop_id = crop_type_id
        AND (r.soil_type = f.soil_type OR r.soil_type IS NULL)
    QUALIFY row_number() OVER (PARTITION BY field_id, crop_type_id ORDER BY r.soil_type IS NULL, rule_id DESC) = 1)"""

ROTATION_BY_SOIL_RULES_SQL = (
    f"SELECT *, {_TOTAL_SCORE} FROM {_CANDIDATES} {_QUALIFY_TOP_SCORE}"
)

ROTATION_BY_CROP_HISTORY_SQL = f"""
WITH grown AS (
    SELECT field_id, crop_type_id, CAST(max(year(harvest_date)) AS INT) AS last_grown_year
    FROM harvests WHERE year(harvest_date) < 2025 GROUP BY ALL),
by_rules AS (SELECT field_id, crop_type_id AS ruled_crop_id FROM ({ROTATION_BY_SOIL_RULES_SQL}))
SELECT field_id, crop_type_id, rotation_score, current_price, {_TOTAL_SCORE}, last_grown_year,
    coalesce(last_grown_year < 2022, true) AS is_rested, nullif(ruled_crop_id, crop_type_id) AS passed_over_crop_id
FROM {_CANDIDATES} LEFT JOIN grown USING (field_id, crop_type_id) JOIN by_rules USING (field_id)
QUALIFY row_number() OVER (
    PARTITION BY field_id ORDER BY current_price IS NULL, is_rested DESC, total_score DESC, crop_type_id) = 1"""
