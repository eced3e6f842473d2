WITH missing AS (
    SELECT product_id AS missing_key, count(*) AS orphans
    FROM (SELECT product_id FROM sales UNION ALL SELECT product_id FROM purchases
        UNION ALL SELECT product_id FROM stock)
    ANTI JOIN products USING (product_id) GROUP BY ALL
)
SELECT missing_key, orphans, count(product_id) AS candidates,
    CASE WHEN count(product_id) = 1 THEN min(product_id) END AS likely_key
FROM missing
LEFT JOIN products ON ltrim(upper(trim(product_id, ' ')), '0') = ltrim(upper(trim(missing_key, ' ')), '0')
GROUP BY missing_key, orphans
