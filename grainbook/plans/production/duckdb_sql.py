"""DuckDB SQL equivalents of the production jobs."""

from grainbook.functions.duckdb_sql import BUSHELS, bushels, factor, ratio, whole


def productivity_view_sql(harvests_sql: str) -> str:
    return f"""
SELECT f.field_id, f.field_name, m.member_number, m.first_name || ' ' || m.last_name AS member_name, f.acreage,
    c.name AS current_crop, CAST(sum(h.yield_bushels) AS DECIMAL(22,2)) AS total_yield,
    CAST(sum(h.yield_bushels) AS DOUBLE) / CAST(nullif(f.acreage, 0) AS DOUBLE) AS yield_per_acre,
    count(h.harvest_id) AS harvest_count, max(h.harvest_date) AS last_harvest_date
FROM farm_fields f
JOIN member_accounts m ON m.member_id = f.member_id
LEFT JOIN crop_types c ON c.crop_type_id = f.current_crop_id
LEFT JOIN {harvests_sql} h ON h.field_id = f.field_id
GROUP BY f.field_id, f.field_name, m.member_number, m.first_name, m.last_name, f.acreage, c.name"""


FIELD_PRODUCTIVITY_SQL = productivity_view_sql(
    f"(SELECT *, {BUSHELS} AS yield_bushels FROM harvests)"
)

CONVERT_YIELD_UNITS_SQL = f"""
SELECT harvest_id, unit_type IN ('bushels', 'tonnes', 'hundredweight', 'kilograms') AS known_unit, bushels,
    {ratio(whole("bushels", 7), "367437000", 16, 2)} AS tonnes,
    {ratio(whole("bushels", 7), "16670000", 16, 2)} AS hundredweight,
    {ratio(whole("bushels", 7), "367437", 16, 2)} AS kilograms
FROM (SELECT *, {BUSHELS} AS bushels FROM harvests)"""

_BUSHELS_BY_CROP_WEIGHT = ratio(
    f"60 * {whole('quantity', 2)} * {whole(factor(), 7)}",
    whole("pounds_per_bushel", 9),
    22,
    2,
)

YIELD_BY_CROP_FACTOR_SQL = f"""
WITH loads AS (
    SELECT crop_type_id, CAST(year(harvest_date) AS INT) AS harvest_year, {BUSHELS} AS standard,
        CASE WHEN unit_type IN ('tonnes', 'hundredweight', 'kilograms') AND pounds_per_bushel > 0
            THEN {_BUSHELS_BY_CROP_WEIGHT} END AS adjusted
    FROM harvests LEFT JOIN crop_types USING (crop_type_id))
SELECT crop_type_id, harvest_year, count(*) AS harvest_count, count(adjusted) AS adjusted_count,
    CAST(sum(standard) AS DECIMAL(22,2)) AS standard_bushels,
    CAST(sum(coalesce(adjusted, standard)) AS DECIMAL(22,2)) AS crop_bushels,
    CAST(crop_bushels - standard_bushels AS DECIMAL(22,2)) AS difference
FROM loads GROUP BY crop_type_id, harvest_year"""

COLLATION_IMPACT_SQL = f"""
SELECT unit_type,
    CASE WHEN unit_type IN ('bushels', 'tonnes', 'hundredweight', 'kilograms') THEN 'both'
        WHEN loose IN ('bushels', 'tonnes', 'hundredweight', 'kilograms') THEN 'source_only'
        ELSE 'neither' END AS recognised,
    count(*) AS harvest_count, CAST(sum({bushels(unit="loose")}) AS DECIMAL(22,2)) AS source_bushels,
    CAST(sum({BUSHELS}) AS DECIMAL(22,2)) AS target_bushels,
    CAST(target_bushels - source_bushels AS DECIMAL(22,2)) AS difference
FROM (SELECT *, lower(regexp_extract(unit_type, '^([A-Za-z]*) *$', 1)) AS loose FROM harvests)
GROUP BY unit_type, loose"""

STANDARDIZE_HARVEST_UNITS_SQL = f"""
SELECT harvest_id, field_id, quantity, unit_type AS old_unit_type, new_unit_type,
    if(new_unit_type = unit_type, 'unknown', 'corrected') AS outcome,
    {BUSHELS} AS old_bushels, {bushels(unit="new_unit_type")} AS new_bushels
FROM (
    SELECT *, lower(regexp_extract(unit_type, '^([A-Za-z]*) *$', 1)) AS loose,
        if(loose IN ('bushels', 'tonnes', 'hundredweight', 'kilograms'), loose, unit_type) AS new_unit_type
    FROM harvests WHERE unit_type NOT IN ('bushels', 'tonnes', 'hundredweight', 'kilograms'))"""

PRODUCTION_ROLLUP_SQL = f"""
SELECT CAST(3 - bit_count(grouping(harvest_year, state, crop_type_id)) AS INT) AS level,
    harvest_year, state, crop_type_id, count(*) AS harvest_count, count(DISTINCT field_id) AS field_count,
    count(DISTINCT member_id) AS member_count, CAST(sum({BUSHELS}) AS DECIMAL(22,2)) AS total_yield,
    CAST(sum(moisture_content) AS DOUBLE) / count(moisture_content) AS average_moisture
FROM (SELECT *, CAST(year(harvest_date) AS INT) AS harvest_year FROM harvests)
JOIN farm_fields USING (field_id) JOIN member_accounts USING (member_id)
GROUP BY ROLLUP (harvest_year, state, crop_type_id) HAVING count(*) > 0"""

CROP_YIELDS = f"""(
SELECT field_id, crop_type_id, CAST(year(harvest_date) AS INT) AS harvest_year,
    CAST(sum({BUSHELS}) AS DECIMAL(22,2)) AS crop_yield
FROM harvests GROUP BY ALL)"""

_YIELDS_PER_ACRE = f"""(
SELECT *, {ratio(whole("crop_yield", 2), whole("acreage", 2), 28, 6)} AS yield_per_acre
FROM {CROP_YIELDS} JOIN farm_fields USING (field_id) WHERE acreage > 0)"""

TOP_FIELDS_BY_CROP_SQL = f"""
SELECT crop_type_id, harvest_year, place, field_id, member_id, yield_per_acre,
    {ratio(whole("all_bushels", 2), whole("all_acres", 2), 28, 6)} AS average_per_acre
FROM (
    SELECT *, sum(crop_yield) OVER crop_year AS all_bushels, sum(acreage) OVER crop_year AS all_acres,
        CAST(row_number() OVER (crop_year ORDER BY yield_per_acre DESC, field_id) AS INT) AS place
    FROM {_YIELDS_PER_ACRE} WINDOW crop_year AS (PARTITION BY crop_type_id, harvest_year))
WHERE place <= 10"""

MAIN_CROPS = f"""(
SELECT field_id, harvest_year, crop_type_id AS main_crop_id, crop_yield AS main_crop_yield FROM {CROP_YIELDS}
QUALIFY row_number() OVER (PARTITION BY field_id, harvest_year ORDER BY crop_yield DESC, crop_type_id) = 1)"""

FIELD_CROP_HISTORY_SQL = f"""
WITH years AS (
    SELECT *, harvest_year - row_number() OVER (PARTITION BY field_id, main_crop_id ORDER BY harvest_year) AS run
    FROM {MAIN_CROPS})
SELECT field_id, harvest_year, main_crop_id, main_crop_yield,
    (SELECT main_crop_id FROM years p WHERE p.field_id = y.field_id AND p.harvest_year = y.harvest_year - 1)
        AS previous_crop_id,
    CAST(row_number() OVER (PARTITION BY field_id, main_crop_id, run ORDER BY harvest_year) AS INT) AS years_in_a_row,
    harvest_year - (SELECT max(p.harvest_year) FROM years p WHERE p.field_id = y.field_id
        AND p.main_crop_id = y.main_crop_id AND p.harvest_year < y.harvest_year) AS years_since_grown
FROM years y"""

DUPLICATE_HARVESTS_SQL = f"""
SELECT harvest_id, min(harvest_id) OVER same AS original_id, field_id, count(*) OVER same AS copy_count,
    {BUSHELS} AS excess_bushels
FROM harvests
WINDOW same AS (PARTITION BY field_id, crop_type_id, harvest_date, quantity, unit_type, moisture_content, grade_code)
QUALIFY harvest_id > original_id"""

YIELD_OUTLIERS_SQL = f"""
WITH yields AS {_YIELDS_PER_ACRE},
quartiles AS (
    SELECT crop_type_id, harvest_year,
        list_sort(list(yield_per_acre))[CAST(ceil(count(*) / 4) AS INT)] AS lower_quartile,
        list_sort(list(yield_per_acre))[CAST(ceil(3 * count(*) / 4) AS INT)] AS upper_quartile
    FROM yields GROUP BY ALL)
SELECT field_id, crop_type_id, harvest_year, yield_per_acre, lower_quartile, upper_quartile,
    CASE WHEN yield_per_acre > upper_quartile + 3 * (upper_quartile - lower_quartile) THEN 'high'
        WHEN yield_per_acre < lower_quartile - 3 * (upper_quartile - lower_quartile) THEN 'low' END AS direction
FROM yields JOIN quartiles USING (crop_type_id, harvest_year) WHERE direction IS NOT NULL"""

PLANTING_SEASON_CHECK_SQL = """
SELECT harvest_id, field_id, crop_type_id, harvest_date - days_to_maturity AS planting_date,
    ['Winter', 'Spring', 'Summer', 'Fall'][month(planting_date) % 12 // 3 + 1] AS planting_season, growing_season
FROM harvests JOIN crop_types USING (crop_type_id)
WHERE NOT regexp_matches(growing_season, '(^|/) *' || planting_season || ' *(/|$)', 'i')"""
