WITH primary_keys(table_name, column_name, ids) AS (
    SELECT 'dim_product', 'product_id', list(product_id) FROM products
    UNION ALL SELECT 'dim_date', 'date_day', list((DATE '2025-01-01' + range::INT)::VARCHAR) FROM range(1095)
    UNION ALL SELECT 'fact_sales', 'sales_id', list(sales_id) FROM sales
    UNION ALL SELECT 'fact_purchasing', 'po_line_id', list(po_line_id) FROM purchases
    UNION ALL SELECT 'fact_videos', 'video_id', list(video_id) FROM videos
    UNION ALL SELECT 'fact_comments', 'comment_id', list(comment_id) FROM comments
),
foreign_keys(table_name, column_name, ids) AS (
    SELECT 'fact_sales', 'product_id', list(product_id) FROM sales
    UNION ALL SELECT 'fact_purchasing', 'product_id', list(product_id) FROM purchases
    UNION ALL SELECT 'fact_daily_stock', 'product_id', list(product_id) FROM stock
    UNION ALL SELECT 'fact_comments', 'video_id', list(video_id) FROM comments
),
required AS (
    FROM primary_keys UNION ALL FROM foreign_keys
    UNION ALL SELECT 'fact_daily_stock', 'date_day', list(date_day::VARCHAR) FROM stock
    UNION ALL SELECT 'bronze_product', 'source_record_id', list(record_id) FROM product_cells WHERE standing
    UNION ALL SELECT 'bronze_purchasing', 'source_record_id', list(record_id) FROM purchasing_cells WHERE standing
    UNION ALL SELECT 'bronze_sales', 'source_record_id', list(record_id) FROM sales_cells WHERE standing
    UNION ALL SELECT 'bronze_daily_stock', 'source_record_id', list(record_id) FROM stock_cells WHERE standing
    UNION ALL SELECT 'bronze_videos', 'source_record_id', list(record_id) FROM video_cells
    UNION ALL SELECT 'bronze_comments', 'source_record_id', list(record_id) FROM comment_cells
),
tests AS (
    SELECT *, 'not_null' AS test_name FROM required
    UNION ALL SELECT *, 'unique' FROM primary_keys
    UNION ALL SELECT *, 'relationship' FROM foreign_keys
),
tested AS (SELECT table_name, test_name, column_name, unnest(ids) AS id FROM tests),
failing AS (
    FROM tested WHERE test_name = 'not_null' AND id IS NULL
    UNION ALL SELECT * FROM tested WHERE test_name = 'unique' GROUP BY ALL HAVING count(id) > 1
    UNION ALL FROM tested ANTI JOIN (FROM tested WHERE test_name = 'unique') parents USING (column_name, id)
    WHERE test_name = 'relationship' AND id IS NOT NULL
)
SELECT table_name, test_name, column_name, count(failing.test_name) AS failures,
    if(failures = 0, 'pass', 'fail') AS outcome
FROM tests LEFT JOIN failing USING (table_name, test_name, column_name) GROUP BY 1, 2, 3
