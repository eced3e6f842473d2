WITH typed_cells AS (
    SELECT 'product' AS source_name,
        unnest(['is_active', 'base_price', 'base_cost', 'holding_cost_rate']) AS column_name,
        unnest([is_active::INT::VARCHAR, base_price::VARCHAR, base_cost::VARCHAR, holding_cost_rate::VARCHAR]) AS cell
    FROM product_versions WHERE standing
    UNION ALL
    SELECT 'purchasing', unnest(['order_date', 'receipt_date', 'qty_ordered', 'qty_received', 'unit_cost']),
        unnest([order_date::VARCHAR, receipt_date::VARCHAR, qty_ordered::VARCHAR, qty_received::VARCHAR,
            unit_cost::VARCHAR])
    FROM purchasing_versions WHERE standing
    UNION ALL
    SELECT 'sales', unnest(['order_date', 'qty', 'unit_price', 'discount_rate']),
        unnest([order_date::VARCHAR, qty::VARCHAR, unit_price::VARCHAR, discount_rate::VARCHAR])
    FROM sales_versions WHERE standing
    UNION ALL
    SELECT 'daily_stock', unnest(['stock_date', 'on_hand_qty', 'in_transit_qty', 'reserved_qty']),
        unnest([date_day::VARCHAR, on_hand_qty::VARCHAR, in_transit_qty::VARCHAR, reserved_qty::VARCHAR])
    FROM stock_versions WHERE standing
    UNION ALL
    SELECT 'videos', unnest(['published_at', 'view_count', 'like_count', 'comment_count']),
        unnest([published_at::VARCHAR, view_count::VARCHAR, like_count::VARCHAR, comment_count::VARCHAR])
    FROM video_versions
    UNION ALL
    SELECT 'comments', unnest(['like_count', 'published_at']), unnest([like_count::VARCHAR, published_at::VARCHAR])
    FROM comment_versions
), typed_columns(source_name, column_name) AS (
    SELECT 'product', unnest(['is_active', 'base_price', 'base_cost', 'holding_cost_rate'])
    UNION ALL SELECT 'purchasing', unnest(['order_date', 'receipt_date', 'qty_ordered', 'qty_received', 'unit_cost'])
    UNION ALL SELECT 'sales', unnest(['order_date', 'qty', 'unit_price', 'discount_rate'])
    UNION ALL SELECT 'daily_stock', unnest(['stock_date', 'on_hand_qty', 'in_transit_qty', 'reserved_qty'])
    UNION ALL SELECT 'videos', unnest(['published_at', 'view_count', 'like_count', 'comment_count'])
    UNION ALL SELECT 'comments', unnest(['like_count', 'published_at'])
)
SELECT source_name, column_name, count(typed_cells.column_name) AS row_count, row_count - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_values, sum(try_cast(cell AS DECIMAL(38, 3))) AS total
FROM typed_columns LEFT JOIN typed_cells USING (source_name, column_name) GROUP BY 1, 2
