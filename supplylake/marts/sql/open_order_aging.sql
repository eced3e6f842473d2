SELECT date_day AS month_end, supplier_id, purch_currency, count(*) AS open_lines,
    count(*) FILTER (date_day - order_date > 30) AS overdue_lines, max(date_day - order_date)::INT AS oldest_days,
    sum(total_cost) AS open_value
FROM days JOIN purchases ON order_date <= date_day AND (receipt_date IS NULL OR receipt_date > date_day)
WHERE date_day = last_day(date_day) GROUP BY ALL
