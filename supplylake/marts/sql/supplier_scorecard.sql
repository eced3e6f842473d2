WITH lines AS (
    SELECT *, CASE WHEN receipt_date >= order_date THEN (receipt_date - order_date)::INT END AS lead_days,
        receipt_date >= order_date AND qty_ordered > 0 AND qty_received >= 0 AS rated
    FROM purchases
)
SELECT supplier_id, route_id, count(*) AS lines, count(*) - count(receipt_date) AS open_lines,
    count(lead_days) AS receipts, avg(lead_days) AS mean_lead_days,
    list(lead_days ORDER BY lead_days)[(9 * count(lead_days) + 9) // 10] AS p90_lead_days,
    sum(least(qty_received, qty_ordered)) FILTER (rated) / sum(qty_ordered) FILTER (rated) AS fill_rate,
    avg((qty_received >= qty_ordered)::INT) FILTER (rated) AS in_full_rate
FROM lines GROUP BY ALL
