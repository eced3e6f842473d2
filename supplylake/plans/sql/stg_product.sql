SELECT product_id, batch_id, ingestion_timestamp, ingestion_timestamp AS record_timestamp, product_code, product_name,
    category, uom, is_active, currency, base_price, base_cost, holding_cost_rate
FROM product_versions WHERE standing
