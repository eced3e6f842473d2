SELECT g.product_id, g.date_day, on_hand_qty, in_transit_qty, reserved_qty, (g.date_day - c.date_day)::INT AS stale_days
FROM (FROM (SELECT DISTINCT product_id FROM stock_counts) JOIN days ON true) g
ASOF JOIN stock_counts c ON c.product_id = g.product_id AND g.date_day >= c.date_day
