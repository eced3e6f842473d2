SELECT product_id, active_weeks, mean_interval, cv_squared,
    CASE WHEN mean_interval < 1.32 AND steady THEN 'smooth' WHEN mean_interval < 1.32 THEN 'erratic'
        WHEN steady THEN 'intermittent' ELSE 'lumpy' END AS pattern
FROM (
    SELECT product_id, count(*)::INT AS active_weeks, 51 / count(*) AS mean_interval,
        var_pop(units) / avg(units) ** 2 AS cv_squared,
        100 * count(*) * sum(units::HUGEINT * units) < 149 * sum(units) * sum(units) AS steady
    FROM weekly_demand WHERE units > 0 GROUP BY ALL
)
