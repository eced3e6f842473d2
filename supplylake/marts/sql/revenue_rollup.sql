SELECT sale_currency, grouping(category, channel_id, order_month)::INT AS rolled_up, category, channel_id, order_month,
    count(*) AS lines, count(DISTINCT customer_id) AS customers, sum(net_revenue) AS net_revenue
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM sales LEFT JOIN products USING (product_id))
GROUP BY sale_currency, CUBE (category, channel_id, order_month)
