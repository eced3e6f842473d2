WITH months AS (
    SELECT DISTINCT date_trunc('month', order_date)::DATE AS order_month FROM sales_ranks WHERE order_date IS NOT NULL
),
at_close AS (
    FROM months JOIN sales_ranks ON ingestion_timestamp < order_month + INTERVAL 1 MONTH + INTERVAL 7 DAY
    QUALIFY age = min(age) OVER (PARTITION BY order_month, sales_id)
),
both_states AS (
    SELECT order_month, sale_currency, net_revenue, true AS closed
    FROM at_close WHERE product_id IS NOT NULL AND date_trunc('month', order_date) = order_month
    UNION ALL
    SELECT date_trunc('month', order_date)::DATE, sale_currency, net_revenue, false
    FROM sales WHERE order_date IS NOT NULL
)
SELECT order_month, sale_currency,
    count(*) FILTER (closed) AS closed_lines, count(*) FILTER (NOT closed) AS final_lines,
    coalesce(sum(net_revenue) FILTER (closed), 0) AS closed_revenue,
    coalesce(sum(net_revenue) FILTER (NOT closed), 0) AS final_revenue, final_revenue - closed_revenue AS restated_by
FROM both_states GROUP BY order_month, sale_currency
