SELECT 'negative_qty' AS rule_name, sales_id AS row_id, order_date AS row_date, qty::DECIMAL(38, 3) AS amount
FROM sales WHERE qty < 0
UNION ALL SELECT 'negative_price', sales_id, order_date, unit_price FROM sales WHERE unit_price < 0
UNION ALL SELECT 'over_receipt', po_line_id, order_date, qty_received::BIGINT - qty_ordered
    FROM purchases WHERE qty_received > qty_ordered
UNION ALL SELECT 'receipt_before_order', po_line_id, order_date, order_date - receipt_date
    FROM purchases WHERE receipt_date < order_date
UNION ALL SELECT 'negative_stock', product_id, date_day, on_hand_qty FROM stock WHERE on_hand_qty < 0
UNION ALL SELECT 'negative_views', video_id, published_at::DATE, view_count FROM videos WHERE view_count < 0
