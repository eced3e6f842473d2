SELECT c.product_id, date_day, in_transit_qty, count(qty_ordered) AS open_lines,
    coalesce(sum(qty_ordered), 0)::BIGINT AS open_qty, in_transit_qty - open_qty AS difference
FROM stock_counts c
LEFT JOIN purchases p ON p.product_id = c.product_id AND qty_ordered > 0 AND order_date <= date_day
    AND coalesce(receipt_date, DATE '9999-12-31') > date_day
WHERE in_transit_qty IS NOT NULL
GROUP BY c.product_id, date_day, in_transit_qty HAVING difference <> 0
