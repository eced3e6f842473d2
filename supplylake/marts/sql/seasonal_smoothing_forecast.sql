WITH RECURSIVE series AS (
    SELECT product_id, list(units::DOUBLE ORDER BY date_day) AS y FROM daily_demand GROUP BY ALL
),
-- The effects rotate, so that the first is always that of the next day.
smoothed(product_id, day, level, trend, effects) AS (
    SELECT product_id, 7, list_avg(y[1:7]), 0::DOUBLE, [units - list_avg(y[1:7]) FOR units IN y[1:7]] FROM series
    UNION ALL
    SELECT product_id, day + 1, level + trend + 0.1 * e, trend + 0.002 * e, effects[2:7] || [effects[1] + 0.05 * e]
    FROM (SELECT *, y[day + 1] - (level + trend + effects[1]) AS e FROM smoothed JOIN series USING (product_id))
    WHERE day < 365
)
SELECT product_id, DATE '2025-12-31' + h::INT AS forecast_date,
    greatest(level + h * trend + effects[(h - 1) % 7 + 1], 0) AS forecast_units
FROM (SELECT *, unnest(range(1, 15)) AS h FROM smoothed WHERE day = 365)
