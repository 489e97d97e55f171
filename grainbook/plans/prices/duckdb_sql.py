"""DuckDB SQL equivalents of the price jobs."""

from grainbook.functions.duckdb_sql import BUSHELS

YEAR_END_PRICES_SQL = """
SELECT CAST(year(market_date) AS INT) AS settlement_year, crop_type_id, market_date AS price_date, price_per_bushel,
    market_date IN (SELECT max(market_date) FROM commodity_prices GROUP BY year(market_date)) AS is_year_end
FROM commodity_prices
QUALIFY row_number() OVER (PARTITION BY crop_type_id, year(market_date) ORDER BY market_date DESC, price_id DESC) = 1"""

CURRENT_CROP_PRICES_SQL = """
SELECT crop_type_id, market_date AS price_date, price_per_bushel AS current_price FROM commodity_prices
QUALIFY row_number() OVER (PARTITION BY crop_type_id ORDER BY market_date DESC, price_per_bushel DESC) = 1"""

HARVEST_MARKET_VALUE_SQL = f"""
WITH closing AS (
    SELECT * FROM commodity_prices QUALIFY price_id = max(price_id) OVER (PARTITION BY crop_type_id, market_date))
SELECT harvest_id, {BUSHELS} AS bushels, price_id, price_per_bushel,
    CAST(harvest_date - market_date AS INT) AS price_age_days,
    CAST(round(bushels * price_per_bushel, 4) AS DECIMAL(31,4)) AS market_value
FROM harvests h ASOF LEFT JOIN closing p ON h.crop_type_id = p.crop_type_id AND h.harvest_date >= p.market_date"""

PRICE_MOVING_AVERAGE_SQL = """
WITH days AS (
    SELECT crop_type_id,
        CAST(unnest(generate_series(min(market_date), max(market_date), INTERVAL 1 DAY)) AS DATE) AS market_date
    FROM commodity_prices GROUP BY crop_type_id),
quoted AS (
    SELECT crop_type_id, market_date, count(price_id) AS quote_count, min(price_per_bushel) AS low_price,
        max(price_per_bushel) AS high_price, CAST(sum(price_per_bushel) AS DOUBLE) / count(price_id) AS mean
    FROM days LEFT JOIN commodity_prices USING (crop_type_id, market_date) GROUP BY ALL),
carried AS (
    SELECT * EXCLUDE (mean),
        last_value(mean IGNORE NULLS) OVER (PARTITION BY crop_type_id ORDER BY market_date) AS daily_price
    FROM quoted)
SELECT *, avg(daily_price) OVER (PARTITION BY crop_type_id ORDER BY market_date ROWS 29 PRECEDING) AS moving_average
FROM carried"""

MONTHLY_MEDIANS = """(
SELECT crop_type_id, CAST(date_trunc('month', market_date) AS DATE) AS month_start,
    median(CAST(price_per_bushel * 10000 AS DOUBLE)) / 10000 AS monthly_price
FROM commodity_prices GROUP BY ALL)"""

PRICE_CORRELATION_SQL = f"""
WITH monthly AS {MONTHLY_MEDIANS}
SELECT a.crop_type_id AS crop_a, b.crop_type_id AS crop_b, count(*) AS month_count,
    CASE WHEN count(DISTINCT a.monthly_price) > 1 AND count(DISTINCT b.monthly_price) > 1
        THEN corr(a.monthly_price, b.monthly_price) END AS correlation
FROM monthly a JOIN monthly b ON a.month_start = b.month_start AND a.crop_type_id < b.crop_type_id
GROUP BY crop_a, crop_b HAVING count(*) >= 3"""
