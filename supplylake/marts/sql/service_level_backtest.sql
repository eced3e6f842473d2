WITH plans AS (
    SELECT product_id, mean * lead + 1.645 * deviation * sqrt(lead) AS reorder_point,
        least(greatest(ceil(lead), 1), 365)::INT AS lead_days
    FROM (SELECT product_id, avg(units) AS mean, stddev_samp(units) AS deviation FROM daily_demand GROUP BY ALL)
    JOIN (SELECT product_id, avg(lead_days) AS lead FROM receipts GROUP BY ALL) USING (product_id)
), periods AS (
    SELECT *, sum(units) OVER (
        PARTITION BY product_id ORDER BY date_day ROWS BETWEEN CURRENT ROW AND lead_days - 1 FOLLOWING) AS demand
    FROM plans JOIN daily_demand USING (product_id)
    QUALIFY date_day + lead_days - 1 <= DATE '2025-12-31'
)
SELECT product_id, reorder_point, lead_days, count(*)::INT AS periods,
    count(*) FILTER (demand > reorder_point + 1e-9)::INT AS short_periods, max(demand)::BIGINT AS peak_units,
    avg((demand <= reorder_point + 1e-9)::INT) AS service_level
FROM periods GROUP BY product_id, reorder_point, lead_days
