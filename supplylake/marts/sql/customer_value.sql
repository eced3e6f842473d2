SELECT *,
    (1 + 5 * (rank() OVER (peers ORDER BY recency_days DESC) - 1) // count(*) OVER peers)::INT AS recency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY order_days) - 1) // count(*) OVER peers)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (peers ORDER BY net_revenue) - 1) // count(*) OVER peers)::INT AS value_score
FROM (
    SELECT sale_currency, customer_id, (DATE '2025-12-31' - max(order_date))::INT AS recency_days,
        count(DISTINCT order_date)::INT AS order_days, sum(net_revenue) AS net_revenue
    FROM demand_lines WHERE customer_id IS NOT NULL AND sale_currency IS NOT NULL AND net_revenue IS NOT NULL
    GROUP BY ALL
)
WINDOW peers AS (PARTITION BY sale_currency)
