SELECT product_id, stock_month, currency, counted_days, mean_on_hand, mean_on_hand * base_cost AS stock_value,
    stock_value * holding_cost_rate * day(last_day(stock_month)) / 365 AS holding_cost,
    coalesce(sold, 0)::BIGINT AS units_sold, units_sold / nullif(mean_on_hand, 0) AS turns
FROM (
    SELECT product_id, date_trunc('month', date_day)::DATE AS stock_month, count(*)::INT AS counted_days,
        avg(greatest(on_hand_qty, 0)) AS mean_on_hand
    FROM stock_counts GROUP BY ALL
)
LEFT JOIN (
    SELECT product_id, date_trunc('month', order_date)::DATE AS stock_month, sum(qty) AS sold
    FROM demand_lines GROUP BY ALL
) USING (product_id, stock_month)
LEFT JOIN products USING (product_id)
