SELECT product_id, count(*)::INT AS demand_days,
    list_reduce(list(units::DOUBLE ORDER BY date_day), lambda before, today: 0.9 * before + 0.1 * today)
        AS smoothed_size,
    list_reduce(list(gap::DOUBLE ORDER BY date_day), lambda before, today: 0.9 * before + 0.1 * today) AS smoothed_gap,
    0.95 * smoothed_size / smoothed_gap AS daily_rate
FROM (
    SELECT *, date_day - lag(date_day, 1, DATE '2024-12-31') OVER (PARTITION BY product_id ORDER BY date_day) AS gap
    FROM daily_demand WHERE units > 0
)
GROUP BY product_id
