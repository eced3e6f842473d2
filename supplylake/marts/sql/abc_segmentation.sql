WITH ranked AS (
    SELECT *, row_number() OVER in_order AS place, sum(revenue) OVER in_order AS so_far,
        sum(revenue) OVER (PARTITION BY sale_currency) AS total
    FROM (SELECT sale_currency, product_id, sum(net_revenue) AS revenue FROM demand_lines GROUP BY ALL)
    WHERE sale_currency IS NOT NULL AND revenue > 0
    WINDOW in_order AS (PARTITION BY sale_currency ORDER BY revenue DESC, product_id)
)
SELECT sale_currency, product_id, revenue AS net_revenue, place, so_far / total AS cumulative_share,
    CASE WHEN (so_far - revenue) * 5 < total * 4 THEN 'A' WHEN (so_far - revenue) * 20 < total * 19 THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked
