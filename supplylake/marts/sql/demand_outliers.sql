WITH centred AS (SELECT *, (median(units) OVER (PARTITION BY product_id))::BIGINT AS median_units FROM weekly_demand)
SELECT product_id, week_start, units, median_units,
    (median(abs(units - median_units)) OVER (PARTITION BY product_id))::BIGINT AS spread,
    median_units + sign(units - median_units) * 5 * spread AS capped_units
FROM centred QUALIFY spread > 0 AND abs(units - median_units) > 5 * spread
