SELECT product_id, currency, (count(*) FILTER (on_hand_qty <= 0))::INT AS out_days,
    (count(*) FILTER (on_hand_qty > 0))::INT AS stocked_days,
    avg(coalesce(units, 0)) FILTER (on_hand_qty > 0) AS normal_rate,
    (sum(coalesce(units, 0)) FILTER (on_hand_qty <= 0))::BIGINT AS units_while_out,
    greatest(normal_rate * out_days - units_while_out, 0) AS lost_units, lost_units * base_price AS lost_revenue
FROM stock_counts LEFT JOIN daily_demand USING (product_id, date_day) LEFT JOIN products USING (product_id)
GROUP BY product_id, currency, base_price HAVING out_days > 0 AND stocked_days > 0
