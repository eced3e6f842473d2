WITH versions AS (
    SELECT *, json_array(product_code, product_name, category, uom, is_active, currency, base_price::VARCHAR,
        base_cost::VARCHAR, holding_cost_rate::VARCHAR) AS content
    FROM product_ranks QUALIFY age = min(age) OVER (PARTITION BY product_id, ingestion_timestamp)
)
SELECT product_id, ingestion_timestamp AS valid_from,
    lead(ingestion_timestamp) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp) AS valid_to,
    product_code, product_name, category, uom, is_active, currency, base_price, base_cost, holding_cost_rate
FROM (FROM versions
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY product_id ORDER BY ingestion_timestamp))
