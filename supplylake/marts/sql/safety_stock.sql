SELECT *, 1.645 * sd_demand * sqrt(mean_lead_days) AS safety_stock,
    mean_demand * mean_lead_days + safety_stock AS reorder_point
FROM (SELECT product_id, avg(units) AS mean_demand, stddev_samp(units) AS sd_demand FROM daily_demand GROUP BY ALL)
JOIN (SELECT product_id, avg(lead_days) AS mean_lead_days FROM receipts GROUP BY ALL) USING (product_id)
