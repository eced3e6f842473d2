WITH priced AS (
    SELECT l.*, CASE WHEN p.currency = sale_currency THEN base_cost END AS standard_cost,
        (SELECT unit_cost FROM receipts r
            WHERE r.product_id = l.product_id AND purch_currency = sale_currency AND unit_cost IS NOT NULL
                AND receipt_date <= l.order_date
            ORDER BY receipt_date DESC, po_line_id DESC LIMIT 1) AS last_cost
    FROM demand_lines l LEFT JOIN products p USING (product_id)
)
SELECT sales_id, product_id, order_date, sale_currency, net_revenue, coalesce(last_cost, standard_cost) AS unit_cost,
    CASE WHEN last_cost IS NOT NULL THEN 'receipt' WHEN standard_cost IS NOT NULL THEN 'standard'
        ELSE 'none' END AS cost_source,
    net_revenue - (qty * unit_cost::DECIMAL(29, 3))::DECIMAL(38, 6) AS margin
FROM priced
