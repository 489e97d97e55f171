"""DuckDB reference queries for the expected output of the inventory jobs."""

REORDER_ALERTS_SQL = """
SELECT stock_id, product_name, manufacturer_name, unit, quantity_on_hand, reorder_level,
    CAST(reorder_level - quantity_on_hand AS DECIMAL(13,2)) AS shortfall,
    CAST(round(shortfall * cost_per_unit, 4) AS DECIMAL(30,4)) AS reorder_cost
FROM fertilizer_stock WHERE quantity_on_hand <= reorder_level"""

STOCK_EXPIRY_VALUE_SQL = """
SELECT lower(trim(product_name, ' ')) AS product, unit, count(*) AS lot_count,
    CAST(coalesce(sum(quantity_on_hand) FILTER (days_left >= 0 OR days_left IS NULL), 0) AS DECIMAL(22,2))
        AS usable_quantity,
    sum(lot_value) AS stock_value,
    coalesce(sum(lot_value) FILTER (days_left < 0), 0) AS expired_value,
    coalesce(sum(lot_value) FILTER (days_left BETWEEN 0 AND 89), 0) AS expiring_value,
    min(expiration_date) FILTER (days_left >= 0) AS next_expiry
FROM (
    SELECT *, quantity_on_hand * cost_per_unit AS lot_value, expiration_date - DATE '2025-01-01' AS days_left
    FROM fertilizer_stock)
GROUP BY ALL"""
