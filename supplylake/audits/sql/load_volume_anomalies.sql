WITH volumes(source_name, partition_date, row_count) AS (
    SELECT 'product', partition_date::DATE, count(*) FROM product_cells WHERE standing GROUP BY ALL
    UNION ALL SELECT 'purchasing', partition_date::DATE, count(*) FROM purchasing_cells WHERE standing GROUP BY ALL
    UNION ALL SELECT 'sales', partition_date::DATE, count(*) FROM sales_cells WHERE standing GROUP BY ALL
    UNION ALL SELECT 'daily_stock', partition_date::DATE, count(*) FROM stock_cells WHERE standing GROUP BY ALL
)
SELECT *, CASE WHEN count(*) OVER earlier >= 4 THEN avg(row_count) OVER earlier END AS baseline,
    CASE WHEN baseline IS NULL THEN 'unknown' WHEN row_count < 0.5 * baseline THEN 'low'
        WHEN row_count > 2 * baseline THEN 'high' ELSE 'normal' END AS outcome
FROM volumes
WINDOW earlier AS (PARTITION BY source_name ORDER BY partition_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING)
