WITH ingested(source_name, ingested_at) AS (
    SELECT 'product', ingestion_timestamp FROM product_feed
    UNION ALL SELECT 'purchasing', ingestion_timestamp FROM purchasing_feed
    UNION ALL SELECT 'sales', ingestion_timestamp FROM sales_feed
    UNION ALL SELECT 'daily_stock', ingestion_timestamp FROM stock_feed
    UNION ALL SELECT source_name, ingestion_timestamp FROM market_bronze
)
SELECT source_name, max(ingested_at) AS last_ingestion, count(ingested_at) AS last_rows,
    date_diff('microsecond', last_ingestion, TIMESTAMP '2026-01-13') / 3600e6 AS age_hours,
    CASE WHEN age_hours <= 168 THEN 'pass' WHEN age_hours <= 336 THEN 'warn' ELSE 'fail' END AS outcome
FROM unnest(['product', 'purchasing', 'sales', 'daily_stock', 'videos', 'comments']) sources(source_name)
LEFT JOIN (FROM ingested QUALIFY ingested_at = max(ingested_at) OVER (PARTITION BY source_name)) USING (source_name)
GROUP BY source_name
