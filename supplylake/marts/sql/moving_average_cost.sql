WITH RECURSIVE arrivals AS (
    SELECT product_id, purch_currency AS currency, receipt_date, sum(qty_received)::BIGINT AS received,
        sum(qty_received * unit_cost::DECIMAL(29, 3))::DOUBLE AS paid,
        row_number() OVER in_order AS step, lag(receipt_date, 1, DATE '0001-01-01') OVER in_order AS previous_date
    FROM receipts WHERE qty_received > 0 AND unit_cost IS NOT NULL AND purch_currency IS NOT NULL
    GROUP BY product_id, purch_currency, receipt_date
    WINDOW in_order AS (PARTITION BY product_id, purch_currency ORDER BY receipt_date)
),
steps AS MATERIALIZED (
    SELECT *, (SELECT coalesce(sum(qty), 0)::BIGINT FROM demand_lines l
        WHERE l.product_id = a.product_id AND sale_currency = currency
            AND order_date >= previous_date AND order_date < receipt_date) AS sold_since
    FROM arrivals a
),
ledger(product_id, currency, receipt_date, held_before, received, average_cost, step) AS (
    SELECT product_id, currency, receipt_date, 0::BIGINT, received, paid / received, step FROM steps WHERE step = 1
    UNION ALL
    SELECT s.product_id, s.currency, s.receipt_date, greatest(l.held_before + l.received - sold_since, 0) AS held,
        s.received, (held * l.average_cost + paid) / (held + s.received), s.step
    FROM ledger l JOIN steps s ON s.product_id = l.product_id AND s.currency = l.currency AND s.step = l.step + 1
)
SELECT * EXCLUDE (step) FROM ledger
