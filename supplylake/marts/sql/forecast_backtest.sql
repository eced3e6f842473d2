WITH forecasts AS (
    SELECT product_id, week, units, (lag(units) OVER in_order)::DOUBLE AS last_week,
        avg(units) OVER (in_order ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS mean_4,
        avg(units) OVER (in_order ROWS BETWEEN 13 PRECEDING AND 1 PRECEDING) AS mean_13
    FROM weekly_demand WINDOW in_order AS (PARTITION BY product_id ORDER BY week)
)
SELECT product_id, name AS method, sum(units)::BIGINT AS actual_units, avg(value - units) AS bias,
    avg(abs(value - units)) AS mae, sqrt(avg((value - units) ** 2)) AS rmse,
    sum(abs(value - units)) / nullif(sum(units), 0) AS wape
FROM (UNPIVOT forecasts ON last_week, mean_4, mean_13) WHERE week >= 14 GROUP BY ALL
