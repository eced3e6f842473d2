SELECT category, order_month, sale_currency,
    (row_number() OVER (peers ORDER BY revenue DESC, product_id))::INT AS place,
    product_id, revenue AS net_revenue, revenue / sum(revenue) OVER peers AS revenue_share
FROM (
    SELECT category, date_trunc('month', order_date)::DATE AS order_month, sale_currency, product_id,
        sum(net_revenue) AS revenue
    FROM demand_lines LEFT JOIN products USING (product_id) GROUP BY ALL HAVING revenue > 0
)
WINDOW peers AS (PARTITION BY category, order_month, sale_currency)
QUALIFY place <= 5
