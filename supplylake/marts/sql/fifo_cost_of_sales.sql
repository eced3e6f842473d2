WITH lots AS (
    SELECT product_id, purch_currency, unit_cost, sum(qty_received) OVER (
        PARTITION BY product_id, purch_currency ORDER BY receipt_date, po_line_id NULLS FIRST)::BIGINT AS lot_end,
        lot_end - qty_received AS lot_start
    FROM receipts WHERE qty_received > 0 AND unit_cost IS NOT NULL
),
issues AS (
    SELECT *, sum(qty) OVER (
        PARTITION BY product_id, sale_currency ORDER BY order_date, sales_id NULLS FIRST)::BIGINT AS sale_end,
        sale_end - qty AS sale_start
    FROM demand_lines WHERE sale_currency IS NOT NULL
)
SELECT sales_id, product_id, sale_currency, qty, coalesce(sum(units), 0)::BIGINT AS costed_units,
    count(units) AS lots_used, coalesce(sum(units * unit_cost), 0) AS cost
FROM (
    SELECT i.*, unit_cost,
        if(lot_end IS NULL, NULL, least(sale_end, lot_end) - greatest(sale_start, lot_start)) AS units
    FROM issues i LEFT JOIN lots l
        ON l.product_id = i.product_id AND purch_currency = sale_currency
            AND lot_start < sale_end AND lot_end > sale_start
)
GROUP BY ALL
