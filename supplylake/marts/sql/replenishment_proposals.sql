SELECT product_id, date_day AS count_date,
    on_hand_qty::BIGINT + coalesce(in_transit_qty, 0) - coalesce(reserved_qty, 0) AS stock_position,
    m * l + 1.645 * s * sqrt(l) AS reorder_point,
    ceil(round(reorder_point + 28 * m - stock_position, 9))::BIGINT AS order_qty, supplier_id
FROM products
JOIN (SELECT product_id, avg(units) AS m, stddev_samp(units) AS s FROM daily_demand GROUP BY ALL) USING (product_id)
JOIN (
    SELECT product_id, avg(lead_days) AS l,
        first(supplier_id ORDER BY receipt_date DESC, supplier_id) FILTER (supplier_id IS NOT NULL) AS supplier_id
    FROM receipts GROUP BY ALL
) USING (product_id)
JOIN (FROM stock_counts QUALIFY date_day = max(date_day) OVER (PARTITION BY product_id)) USING (product_id)
WHERE is_active AND stock_position <= round(reorder_point, 9)
