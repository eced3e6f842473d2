WITH contents(source_name, record_id, ingestion_timestamp, age, business_day, content) AS (
    SELECT 'product', record_id, ingestion_timestamp, age, NULL::DATE, json_array(product_code, product_name, category,
        uom, is_active, currency, base_price::VARCHAR, base_cost::VARCHAR, holding_cost_rate::VARCHAR)
    FROM product_ranks WHERE standing
    UNION ALL
    SELECT 'purchasing', record_id, ingestion_timestamp, age, order_date, json_array(product_id, supplier_id, route_id,
        order_date, receipt_date, qty_ordered, qty_received, unit_cost::VARCHAR, purch_currency)
    FROM purchasing_ranks WHERE standing
    UNION ALL
    SELECT 'sales', record_id, ingestion_timestamp, age, order_date, json_array(product_id, customer_id, channel_id,
        order_date, qty, unit_price::VARCHAR, discount_rate::VARCHAR, sale_currency)
    FROM sales_ranks WHERE standing
    UNION ALL
    SELECT 'daily_stock', record_id, ingestion_timestamp, age, date_day,
        json_array(on_hand_qty, in_transit_qty, reserved_qty)
    FROM stock_ranks WHERE standing
),
compared AS (
    SELECT *, lag(content) OVER (PARTITION BY source_name, record_id ORDER BY ingestion_timestamp) AS previous
    FROM (FROM contents WHERE record_id IS NOT NULL
        QUALIFY age = min(age) OVER (PARTITION BY source_name, record_id, ingestion_timestamp))
)
SELECT source_name, ingestion_timestamp, count(*) FILTER (previous IS NULL) AS new_keys,
    count(*) FILTER (previous <> content) AS changed_keys, count(*) FILTER (previous = content) AS unchanged_keys,
    count(*) FILTER (previous IS NULL AND ingestion_timestamp::DATE - business_day > 7) AS late_keys
FROM compared GROUP BY ALL
