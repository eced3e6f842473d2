SELECT product_id, sale_currency, count(*)::INT AS weeks,
    if(min(units) = max(units), 0, regr_slope(ln(units), ln(price))) AS elasticity,
    regr_intercept(ln(units), ln(price)) AS intercept,
    if(min(units) = max(units), NULL, corr(ln(units), ln(price)) ** 2) AS r_squared
FROM (
    SELECT product_id, sale_currency, week, sum(qty) AS units, sum(net_revenue) / sum(qty) AS price
    FROM demand_lines JOIN weeks ON week_start = date_trunc('week', order_date)
    WHERE net_revenue > 0 AND sale_currency IS NOT NULL GROUP BY ALL
)
GROUP BY ALL HAVING count(*) >= 8 AND max(price) / min(price) - 1.01 > 1e-12
