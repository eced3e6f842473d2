SELECT supplier_id, date_trunc('month', order_date)::DATE AS order_month, purch_currency, count(*) AS lines,
    sum(total_cost) AS spend, count(base_cost) FILTER (currency = purch_currency) AS compared_lines,
    sum(qty_ordered * base_cost::DECIMAL(29, 3)) FILTER (currency = purch_currency) AS standard_cost,
    sum(qty_ordered * (unit_cost::DECIMAL(29, 3) - base_cost)) FILTER (currency = purch_currency) AS price_variance
FROM purchases LEFT JOIN products USING (product_id) WHERE total_cost IS NOT NULL GROUP BY ALL
