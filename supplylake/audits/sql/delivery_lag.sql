WITH arrivals AS (
    SELECT source_name, day, (min(ingestion_timestamp)::DATE - day)::INT AS lag
    FROM (
        SELECT 'sales' AS source_name, record_id, order_date AS day, ingestion_timestamp FROM sales_versions
        UNION ALL SELECT 'purchasing', record_id, order_date, ingestion_timestamp FROM purchasing_versions
        UNION ALL SELECT 'daily_stock', record_id, date_day, ingestion_timestamp FROM stock_versions
    ) WHERE record_id IS NOT NULL AND day IS NOT NULL GROUP BY source_name, record_id, day
)
SELECT source_name, date_trunc('month', day)::DATE AS business_month, count(*) AS records,
    list_sort(list(lag))[(count(*) + 1) // 2] AS p50_days,
    list_sort(list(lag))[(19 * count(*) + 19) // 20] AS p95_days, max(lag) AS max_days
FROM arrivals GROUP BY ALL
