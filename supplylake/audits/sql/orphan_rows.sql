SELECT 'fact_sales' AS table_name, sales_id AS row_id, order_date AS row_date, product_id AS missing_key
FROM sales ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'fact_purchasing', po_line_id, order_date, product_id FROM purchases ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'fact_daily_stock', product_id, date_day, product_id FROM stock ANTI JOIN products USING (product_id)
UNION ALL
SELECT 'fact_comments', comment_id, published_at::DATE, video_id FROM comments ANTI JOIN videos USING (video_id)
WHERE video_id IS NOT NULL
