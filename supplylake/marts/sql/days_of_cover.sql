WITH positions AS (
    SELECT product_id, date_day AS count_date, on_hand_qty::BIGINT - coalesce(reserved_qty, 0) AS available,
        (SELECT coalesce(sum(qty), 0)::BIGINT FROM demand_lines l
            WHERE l.product_id = c.product_id AND order_date > date_day - 90 AND order_date <= date_day) AS recent_units
    FROM (FROM stock_counts QUALIFY date_day = max(date_day) OVER (PARTITION BY product_id)) c
)
SELECT positions.*, greatest(available, 0) * 90 / nullif(recent_units, 0) AS cover_days,
    CASE WHEN available <= 0 THEN 'out' WHEN recent_units = 0 THEN 'dead' WHEN cover_days < 7 THEN 'short'
        WHEN cover_days > 90 THEN 'excess' ELSE 'normal' END AS status,
    currency, (greatest(available, 0) * base_cost)::DECIMAL(38, 3) AS tied_up_value
FROM positions LEFT JOIN products USING (product_id)
