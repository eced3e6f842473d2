SELECT category, cycle, slot, sum(units)::BIGINT AS units,
    sum(units) / count(DISTINCT date_day)
        / (sum(sum(units)) OVER (PARTITION BY category, cycle) / 365) AS seasonal_index
FROM (
    SELECT category, date_day, units, unnest(['weekday', 'month']) AS cycle,
        unnest([dayofweek(date_day), month(date_day)])::INT AS slot
    FROM daily_demand LEFT JOIN products USING (product_id)
)
GROUP BY category, cycle, slot
