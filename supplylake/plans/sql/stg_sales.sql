SELECT sales_id, batch_id, ingestion_timestamp, order_date::TIMESTAMP AS record_timestamp, product_id, customer_id,
    channel_id, order_date, qty, unit_price, discount_rate, sale_currency
FROM sales_versions WHERE standing
