WITH counted(table_name, check_name, column_name, failures) AS (
    SELECT 'dim_product', 'missing', 'product_id', count(*) FROM products WHERE product_id IS NULL
    UNION ALL SELECT 'fact_sales', 'missing', 'product_id', count(*) FROM sales WHERE product_id IS NULL
    UNION ALL SELECT 'fact_purchasing', 'missing', 'product_id', count(*) FROM purchases WHERE product_id IS NULL
    UNION ALL SELECT 'fact_daily_stock', 'missing', 'product_id', count(*) FROM stock WHERE product_id IS NULL
    UNION ALL SELECT 'fact_comments', 'missing', 'comment_text', count(*) FROM comments WHERE comment_text IS NULL
    UNION ALL SELECT 'dim_product', 'duplicate', 'product_id', count(*)
        FROM (SELECT 1 FROM products GROUP BY product_id HAVING count(product_id) > 1)
    UNION ALL SELECT 'fact_sales', 'duplicate', 'sales_id', count(*)
        FROM (SELECT 1 FROM sales GROUP BY sales_id HAVING count(sales_id) > 1)
    UNION ALL SELECT 'fact_purchasing', 'duplicate', 'po_line_id', count(*)
        FROM (SELECT 1 FROM purchases GROUP BY po_line_id HAVING count(po_line_id) > 1)
    UNION ALL SELECT 'fact_videos', 'duplicate', 'video_id', count(*)
        FROM (SELECT 1 FROM videos GROUP BY video_id HAVING count(video_id) > 1)
    UNION ALL SELECT 'fact_comments', 'duplicate', 'comment_id', count(*)
        FROM (SELECT 1 FROM comments GROUP BY comment_id HAVING count(comment_id) > 1)
    UNION ALL SELECT 'fact_sales', 'negative', 'qty', count(*) FROM sales WHERE qty < 0
    UNION ALL SELECT 'fact_sales', 'negative', 'unit_price', count(*) FROM sales WHERE unit_price < 0
    UNION ALL SELECT 'fact_daily_stock', 'negative', 'on_hand_qty', count(*) FROM stock WHERE on_hand_qty < 0
    UNION ALL SELECT 'fact_videos', 'negative', 'view_count', count(*) FROM videos WHERE view_count < 0
    UNION ALL SELECT 'fact_purchasing', 'over_receipt', 'qty_received', count(*)
        FROM purchases WHERE qty_received > qty_ordered
    UNION ALL SELECT 'fact_purchasing', 'before_order', 'receipt_date', count(*)
        FROM purchases WHERE receipt_date < order_date
)
SELECT *, if(failures = 0, 'pass', 'fail') AS outcome, if(max(failures) OVER () > 0, 2, 0) AS gate FROM counted
