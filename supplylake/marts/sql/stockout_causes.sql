WITH episodes AS (
    SELECT product_id, min(date_day) AS start_date, count(*)::INT AS days
    FROM (SELECT *, date_day - row_number() OVER (PARTITION BY product_id ORDER BY date_day)::INT AS episode
        FROM stock WHERE date_day IS NOT NULL AND on_hand_qty <= 0)
    GROUP BY product_id, episode
),
open_orders AS (
    SELECT product_id, start_date, order_date, supplier_id, start_date - order_date > mean_lead AS late
    FROM episodes JOIN purchases USING (product_id)
    LEFT JOIN (SELECT product_id, avg(lead_days) AS mean_lead FROM receipts GROUP BY ALL) USING (product_id)
    WHERE qty_ordered > 0 AND order_date < start_date AND (receipt_date IS NULL OR receipt_date > start_date)
),
supply AS (
    SELECT product_id, start_date, days, count(order_date) AS open_lines, count(*) FILTER (late) AS late_lines,
        first(supplier_id ORDER BY order_date, supplier_id) FILTER (late AND supplier_id IS NOT NULL)
            AS late_supplier_id
    FROM episodes LEFT JOIN open_orders USING (product_id, start_date) GROUP BY ALL
),
demand AS (
    SELECT product_id, start_date,
        coalesce(sum(qty) FILTER (start_date - order_date BETWEEN 0 AND 13), 0)::BIGINT AS recent_units,
        coalesce(sum(qty) FILTER (start_date - order_date BETWEEN 14 AND 69), 0)::BIGINT AS earlier_units
    FROM episodes LEFT JOIN demand_lines USING (product_id) GROUP BY ALL
)
SELECT *, CASE WHEN open_lines = 0 THEN 'not_ordered' WHEN late_lines > 0 THEN 'supplier_late'
    WHEN 8 * recent_units > 3 * earlier_units THEN 'demand_surge' ELSE 'ordered_late' END AS cause
FROM supply JOIN demand USING (product_id, start_date)
