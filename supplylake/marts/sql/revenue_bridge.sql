WITH monthly AS (
    SELECT product_id, sale_currency, date_trunc('month', order_date)::DATE AS order_month,
        sum(qty)::BIGINT AS units, sum(net_revenue) AS revenue
    FROM demand_lines WHERE net_revenue IS NOT NULL AND sale_currency IS NOT NULL GROUP BY ALL
), shifted AS (
    SELECT product_id, sale_currency, (order_month + INTERVAL 1 MONTH)::DATE AS order_month,
        units AS old_units, revenue AS old_revenue
    FROM monthly
)
SELECT category, sale_currency, order_month,
    coalesce(sum(old_revenue), 0) AS previous_revenue,
    coalesce(sum((old_revenue * units - old_revenue * old_units)::DOUBLE / old_units), 0) AS volume_effect,
    coalesce(sum((revenue * old_units - old_revenue * units)::DOUBLE / old_units), 0) AS price_effect,
    coalesce(sum(revenue) FILTER (old_units IS NULL), 0) AS gained_revenue,
    coalesce(sum(old_revenue) FILTER (units IS NULL), 0) AS lost_revenue,
    coalesce(sum(revenue), 0) AS net_revenue
FROM monthly FULL JOIN shifted USING (product_id, sale_currency, order_month) LEFT JOIN products USING (product_id)
WHERE order_month BETWEEN DATE '2025-02-01' AND DATE '2025-12-01' GROUP BY ALL
