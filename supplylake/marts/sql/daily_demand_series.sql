SELECT product_id, date_day, units,
    CASE WHEN dayofyear(date_day) >= 7 THEN avg(units) OVER (in_order ROWS 6 PRECEDING) END AS mean_7,
    CASE WHEN dayofyear(date_day) >= 28 THEN avg(units) OVER (in_order ROWS 27 PRECEDING) END AS mean_28,
    (date_day - max(if(units > 0, date_day, NULL)) OVER in_order)::INT AS days_since_sale
FROM daily_demand WINDOW in_order AS (PARTITION BY product_id ORDER BY date_day)
