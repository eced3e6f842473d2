-- Limits are in tenths of a percent of one row, which keeps the comparisons exact.
WITH counted (check_name, table_name, checked_rows, failures, warn_over, fail_over) AS (
    SELECT 'order_in_calendar', 'fact_sales', count(*), count(*) FILTER (year(order_date) NOT BETWEEN 2025 AND 2027),
        0, 10 * count(*) FROM sales
    UNION ALL SELECT 'receipt_in_calendar', 'fact_purchasing', count(*),
        count(*) FILTER (year(receipt_date) NOT BETWEEN 2025 AND 2027), 0, 0 FROM purchases
    UNION ALL SELECT 'customer_missing', 'fact_sales', count(*), count(*) - count(customer_id),
        10 * count(*), 50 * count(*) FROM sales
    UNION ALL SELECT 'code_shared', 'dim_product', count(*), count(*) FILTER (holders > 1), 0, 0
        FROM (SELECT count(product_code) OVER (PARTITION BY product_code) AS holders FROM products)
    UNION ALL SELECT 'over_reserved', 'fact_daily_stock', count(*), count(*) FILTER (reserved_qty > on_hand_qty),
        10000, 5 * count(*) FROM stock
    UNION ALL SELECT 'sold_below_cost', 'fact_sales', count(*),
        count(*) FILTER (sale_currency = currency AND unit_price < base_cost), 100000, 20 * count(*)
        FROM sales LEFT JOIN products USING (product_id)
    UNION ALL SELECT 'comment_before_video', 'fact_comments', count(*),
        count(*) FILTER (c.published_at < v.published_at), 0, 10000 FROM comments c LEFT JOIN videos v USING (video_id)
),
graded AS (
    SELECT *, CASE WHEN 1000 * failures > fail_over THEN 2 WHEN 1000 * failures > warn_over THEN 1 ELSE 0 END AS grade
    FROM counted
)
SELECT check_name, table_name, checked_rows, failures, ['pass', 'warn', 'fail'][grade + 1] AS outcome,
    max(grade) OVER () AS gate
FROM graded
