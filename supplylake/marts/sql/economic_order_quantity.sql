SELECT product_id, currency, annual_units, sqrt(2 * annual_units * 50 / h) AS best_qty, actual_qty,
    50 * annual_units / best_qty + h * best_qty / 2 AS best_cost,
    50 * annual_units / actual_qty + h * actual_qty / 2 AS actual_cost
FROM (SELECT *, base_cost::DOUBLE * holding_cost_rate AS h FROM products WHERE base_cost > 0 AND holding_cost_rate > 0)
JOIN (SELECT product_id, sum(qty)::BIGINT AS annual_units FROM demand_lines GROUP BY ALL) USING (product_id)
LEFT JOIN (
    SELECT product_id, avg(qty_ordered) AS actual_qty FROM purchases WHERE qty_ordered > 0 GROUP BY ALL
) USING (product_id)
