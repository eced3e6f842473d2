WITH category_days AS (
    SELECT category, date_day, sum(units)::BIGINT AS units, count(*) FILTER (units * 365 > annual) AS busy_products
    FROM (SELECT *, sum(units) OVER (PARTITION BY product_id) AS annual FROM daily_demand)
    LEFT JOIN products USING (product_id) GROUP BY ALL
),
compared AS (
    SELECT *, median(units) OVER around AS usual_units, median(busy_products) OVER around AS usual_busy_products,
        (busy_products - usual_busy_products)
            / greatest(1.4826 * mad(busy_products::DOUBLE) OVER around, sqrt(usual_busy_products), 1) AS breadth
    FROM category_days
    WINDOW around AS (PARTITION BY category, dayofweek(date_day) ORDER BY date_day
        ROWS BETWEEN 4 PRECEDING AND 4 FOLLOWING)
)
SELECT category, date_day, units, usual_units, busy_products, usual_busy_products,
    if(breadth > 0, 'peak', 'dip') AS event
FROM compared
WHERE usual_units >= 10
    AND (breadth >= 4 AND units >= 1.5 * usual_units OR breadth <= -4 AND 1.5 * units <= usual_units)
