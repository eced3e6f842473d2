WITH sightings(source_name, key, record_id, partition_date, batch_id, ingestion_timestamp, is_live, place) AS (
    SELECT 'product', [product_id], record_id, partition_date, batch_id, ingestion_timestamp, true,
        rank() OVER (PARTITION BY product_id ORDER BY ingestion_timestamp DESC, product_code DESC, product_name DESC,
            category DESC, uom DESC, is_active DESC, currency DESC, base_price DESC, base_cost DESC,
            holding_cost_rate DESC)
    FROM product_ranks WHERE standing
    UNION ALL
    SELECT 'purchasing', [po_line_id], record_id, partition_date, batch_id, ingestion_timestamp, product_id IS NOT NULL,
        rank() OVER (PARTITION BY po_line_id ORDER BY ingestion_timestamp DESC, product_id DESC, supplier_id DESC,
            route_id DESC, order_date DESC, receipt_date DESC, qty_ordered DESC, qty_received DESC, unit_cost DESC,
            purch_currency DESC)
    FROM purchasing_ranks WHERE standing
    UNION ALL
    SELECT 'sales', [sales_id], record_id, partition_date, batch_id, ingestion_timestamp, product_id IS NOT NULL,
        rank() OVER (PARTITION BY sales_id ORDER BY ingestion_timestamp DESC, product_id DESC, customer_id DESC,
            channel_id DESC, order_date DESC, qty DESC, unit_price DESC, discount_rate DESC, sale_currency DESC)
    FROM sales_ranks WHERE standing
    UNION ALL
    SELECT 'daily_stock', [product_id, date_day::VARCHAR], record_id, partition_date, batch_id, ingestion_timestamp,
        true, rank() OVER (PARTITION BY product_id, date_day ORDER BY ingestion_timestamp DESC, on_hand_qty DESC,
            in_transit_qty DESC, reserved_qty DESC)
    FROM stock_ranks WHERE standing
    UNION ALL
    SELECT 'videos', [video_id], record_id, partition_date, batch_id, ingestion_timestamp, true,
        rank() OVER (PARTITION BY video_id ORDER BY ingestion_timestamp DESC, topic_id DESC, query DESC,
            channel_title DESC, title DESC, published_at DESC, view_count DESC, like_count DESC, comment_count DESC)
    FROM video_ranks
    UNION ALL
    SELECT 'comments', [comment_id], record_id, partition_date, batch_id, ingestion_timestamp,
        coalesce(NOT regexp_full_match(text, '\p{Zs}*'), false),
        rank() OVER (PARTITION BY comment_id ORDER BY ingestion_timestamp DESC, video_id DESC, topic_id DESC, text DESC,
            like_count DESC, published_at DESC)
    FROM comment_ranks
)
SELECT source_name, record_id, partition_date, batch_id, ingestion_timestamp,
    min(ingestion_timestamp) OVER record AS first_ingestion, count(*) OVER record AS versions, is_live
FROM sightings
WINDOW record AS (PARTITION BY source_name, key)
QUALIFY row_number() OVER (record ORDER BY place, partition_date DESC, batch_id DESC, record_id DESC) = 1
