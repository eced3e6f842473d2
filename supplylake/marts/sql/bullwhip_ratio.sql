WITH ordered AS (
    SELECT product_id, date_trunc('week', order_date)::DATE AS week_start, sum(qty_ordered) AS qty
    FROM purchases WHERE qty_ordered > 0 GROUP BY ALL
)
SELECT product_id, sum(units)::BIGINT AS units_sold, sum(qty)::BIGINT AS units_ordered,
    var_pop(units) AS demand_variance, var_pop(coalesce(qty, 0)) AS order_variance,
    order_variance / nullif(demand_variance, 0) AS ratio
FROM weekly_demand LEFT JOIN ordered USING (product_id, week_start)
GROUP BY product_id HAVING units_sold > 0 AND units_ordered > 0
