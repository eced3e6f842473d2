WITH latest AS (FROM stock_counts QUALIFY date_day = max(date_day) OVER (PARTITION BY product_id)),
lots AS (
    SELECT product_id, date_day - receipt_date AS age, greatest(least(qty_received,
        on_hand_qty::BIGINT + qty_received
        - sum(qty_received) OVER (PARTITION BY product_id ORDER BY receipt_date DESC ROWS UNBOUNDED PRECEDING)), 0)
        AS left_over
    FROM latest JOIN receipts USING (product_id) WHERE qty_received > 0 AND receipt_date <= date_day
)
SELECT product_id, date_day AS count_date, on_hand_qty,
    coalesce(sum(left_over) FILTER (age <= 30), 0)::BIGINT AS units_to_30_days,
    coalesce(sum(left_over) FILTER (age BETWEEN 31 AND 90), 0)::BIGINT AS units_to_90_days,
    coalesce(sum(left_over) FILTER (age BETWEEN 91 AND 180), 0)::BIGINT AS units_to_180_days,
    (on_hand_qty - coalesce(sum(left_over) FILTER (age <= 180), 0))::BIGINT AS older_units,
    currency, (older_units::INT * base_cost::DECIMAL(28, 3))::DECIMAL(38, 3) AS older_value
FROM latest LEFT JOIN lots USING (product_id) LEFT JOIN products USING (product_id)
WHERE on_hand_qty > 0 GROUP BY product_id, date_day, on_hand_qty, currency, base_cost
