WITH latest AS (FROM stock_counts QUALIFY date_day = max(date_day) OVER (PARTITION BY product_id)),
due AS (
    SELECT *, order_date + ceil(lead)::INT AS due_date
    FROM purchases JOIN (SELECT product_id, avg(lead_days) AS lead FROM receipts GROUP BY ALL) USING (product_id)
    WHERE qty_ordered > 0
), future AS (
    SELECT c.product_id, c.date_day + ahead::INT AS date_day, ahead::INT AS days_ahead,
        (SELECT coalesce(sum(qty_ordered), 0) FROM due d
            WHERE d.product_id = c.product_id AND order_date <= c.date_day
                AND coalesce(receipt_date > c.date_day, true) AND due_date <= c.date_day + ahead::INT
        )::BIGINT AS arrived_units,
        (SELECT coalesce(sum(qty), 0) FROM demand_lines l
            WHERE l.product_id = c.product_id AND order_date BETWEEN c.date_day - 27 AND c.date_day
        )::BIGINT * ahead / 28 AS demanded_units,
        on_hand_qty::BIGINT - coalesce(reserved_qty, 0) AS available
    FROM (SELECT *, unnest(range(1, 29)) AS ahead FROM latest) c
)
SELECT * EXCLUDE (available), available + arrived_units - demanded_units AS projected_qty FROM future
