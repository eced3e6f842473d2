WITH offers AS (
    SELECT product_id, purch_currency, supplier_id, count(*) AS lines, sum(qty_ordered)::BIGINT AS units,
        sum(total_cost)::DOUBLE / sum(qty_ordered) AS mean_unit_cost,
        avg(receipt_date - order_date) FILTER (receipt_date >= order_date) AS mean_lead_days
    FROM purchases WHERE supplier_id IS NOT NULL AND purch_currency IS NOT NULL AND qty_ordered > 0 AND unit_cost > 0
    GROUP BY ALL
)
SELECT *, units / sum(units) OVER product AS unit_share,
    mean_unit_cost / min(mean_unit_cost) OVER product - 1 AS cost_premium,
    row_number() OVER (product ORDER BY units DESC, supplier_id) = 1 AS is_main
FROM offers WINDOW product AS (PARTITION BY product_id, purch_currency)
