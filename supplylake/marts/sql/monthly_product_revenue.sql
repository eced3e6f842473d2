SELECT product_id, date_trunc('month', order_date)::DATE AS order_month, sale_currency, product_name, category,
    count(*) AS lines, sum(qty)::BIGINT AS units, sum(qty * unit_price::DECIMAL(29, 3)) AS gross_revenue,
    sum(net_revenue) AS net_revenue
FROM sales LEFT JOIN products USING (product_id) GROUP BY ALL
