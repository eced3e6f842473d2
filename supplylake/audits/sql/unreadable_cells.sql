WITH marked(source_name, partition_date, ingestion_timestamp, record_id, column_name, cell) AS (
    SELECT 'product', partition_date, ingestion_timestamp, record_id, name, value
    FROM (UNPIVOT product_cells ON is_active, base_price, base_cost, holding_cost_rate)
    UNION ALL
    SELECT 'purchasing', partition_date, ingestion_timestamp, record_id, name, value
    FROM (UNPIVOT purchasing_cells ON order_date, receipt_date, qty_ordered, qty_received, unit_cost)
    UNION ALL
    SELECT 'sales', partition_date, ingestion_timestamp, record_id, name, value
    FROM (UNPIVOT sales_cells ON order_date, qty, unit_price, discount_rate)
    UNION ALL
    SELECT 'daily_stock', partition_date, ingestion_timestamp, record_id, name, value
    FROM (UNPIVOT stock_cells ON date, on_hand_qty, in_transit_qty, reserved_qty)
    UNION ALL
    SELECT 'videos', partition_date, ingestion_timestamp, record_id, name, value
    FROM (UNPIVOT video_cells ON published_at, view_count, like_count, comment_count)
    UNION ALL
    SELECT 'comments', partition_date, ingestion_timestamp, record_id, name, value
    FROM (UNPIVOT comment_cells ON like_count, published_at)
)
SELECT * EXCLUDE (digits), column_name NOT LIKE '%count' AS is_strict
FROM (SELECT *, regexp_extract(cell, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS digits FROM marked)
WHERE CASE
    WHEN column_name = 'is_active' THEN NOT regexp_full_match(lower(cell), ' *(true|t|yes|y|1|false|f|no|n|0) *')
    WHEN column_name LIKE '%date' THEN try_cast(regexp_extract(cell, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NULL
    WHEN column_name = 'published_at' THEN try_cast(regexp_extract(cell,
        '^ *(\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)? *$', 1) AS TIMESTAMP) IS NULL
    WHEN column_name LIKE '%qty%' THEN try_cast(try_cast(digits AS DECIMAL(10, 0)) AS INT) IS NULL
    WHEN column_name LIKE '%count' THEN try_cast(try_cast(digits AS DECIMAL(19, 0)) AS BIGINT) IS NULL
    ELSE try_cast(digits AS DECIMAL(18, 3)) IS NULL END
