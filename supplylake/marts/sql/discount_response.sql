SELECT category, sale_currency, count(*) AS lines, count(*) FILTER (rate > 0) AS discounted_lines,
    avg(qty) FILTER (rate > 0) AS mean_qty_discounted, avg(qty) FILTER (rate <= 0) AS mean_qty_other,
    sum(qty * unit_price::DECIMAL(29, 3) * rate) AS discount_given,
    CASE WHEN count(DISTINCT rate) > 1 AND count(DISTINCT qty) > 1 THEN corr(rate, qty) END AS correlation
FROM (SELECT *, coalesce(discount_rate, 0) AS rate FROM demand_lines LEFT JOIN products USING (product_id))
GROUP BY ALL
