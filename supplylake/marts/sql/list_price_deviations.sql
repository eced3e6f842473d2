WITH lists AS (
    SELECT product_id, ingestion_timestamp::DATE AS listed_on, currency, base_price FROM product_ranks
    QUALIFY age = min(age) OVER (PARTITION BY product_id, listed_on)
)
SELECT sales_id, l.product_id, order_date, sale_currency, unit_price, base_price AS list_price,
    unit_price::DOUBLE / base_price::DOUBLE - 1 AS deviation
FROM demand_lines l ASOF JOIN lists p ON l.product_id = p.product_id AND order_date >= listed_on
WHERE currency = sale_currency AND base_price > 0
    AND abs(unit_price::DECIMAL(28, 3) - base_price) * 100 > base_price::DECIMAL(28, 3) * 10
