SELECT date_trunc('week', day)::DATE AS week_start, isoyear(day) AS iso_year, week(day) AS iso_week, category,
    sale_currency, count(DISTINCT product_id) AS products, count(*) AS lines, sum(qty)::BIGINT AS units,
    sum(net_revenue) AS net_revenue
FROM (SELECT *, CASE WHEN year(order_date) BETWEEN 2025 AND 2027 THEN order_date END AS day FROM sales)
LEFT JOIN products USING (product_id)
GROUP BY ALL
