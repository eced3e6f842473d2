WITH contents(source_name, partition_date, record_id, content) AS (
    SELECT 'product', partition_date, record_id, json_array(product_code, product_name, category, uom, is_active,
        currency, base_price::VARCHAR, base_cost::VARCHAR, holding_cost_rate::VARCHAR)
    FROM product_versions WHERE standing
    UNION ALL
    SELECT 'purchasing', partition_date, record_id, json_array(product_id, supplier_id, route_id, order_date,
        receipt_date, qty_ordered, qty_received, unit_cost::VARCHAR, purch_currency)
    FROM purchasing_versions WHERE standing
    UNION ALL
    SELECT 'sales', partition_date, record_id, json_array(product_id, customer_id, channel_id, order_date, qty,
        unit_price::VARCHAR, discount_rate::VARCHAR, sale_currency)
    FROM sales_versions WHERE standing
    UNION ALL
    SELECT 'daily_stock', partition_date, record_id,
        json_array(product_id, date_day, on_hand_qty, in_transit_qty, reserved_qty)
    FROM stock_versions WHERE standing
    UNION ALL
    SELECT 'videos', partition_date, record_id, json_array(payload_id, topic_id, query, channel_title, title,
        published_at, view_count, like_count, comment_count)
    FROM video_versions
    UNION ALL
    SELECT 'comments', partition_date, record_id,
        json_array(payload_id, video_id, topic_id, text, like_count, published_at)
    FROM comment_versions
)
SELECT source_name, partition_date, record_id, count(*) AS copies, count(DISTINCT content) AS variants
FROM contents WHERE record_id IS NOT NULL GROUP BY ALL HAVING count(*) > 1
