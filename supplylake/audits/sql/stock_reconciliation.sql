SELECT *, closing_qty - (opening_qty + received - sold) AS difference
FROM (
    SELECT c.product_id, c.date_day, o.on_hand_qty AS opening_qty,
        (SELECT coalesce(sum(qty_received), 0)::BIGINT FROM purchases p
            WHERE p.product_id = c.product_id AND p.receipt_date = c.date_day) AS received,
        (SELECT coalesce(sum(qty), 0)::BIGINT FROM sales s
            WHERE s.product_id = c.product_id AND s.order_date = c.date_day) AS sold,
        c.on_hand_qty AS closing_qty
    FROM stock_counts c JOIN stock_counts o ON o.product_id = c.product_id AND o.date_day = c.date_day - 1
)
WHERE difference <> 0
