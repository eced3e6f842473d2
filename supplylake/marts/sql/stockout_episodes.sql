WITH out_days AS (
    SELECT *, date_day - 1 IS DISTINCT FROM lag(date_day) OVER (PARTITION BY product_id ORDER BY date_day) AS starts
    FROM stock WHERE date_day IS NOT NULL AND on_hand_qty <= 0
),
episodes AS (
    SELECT product_id, min(date_day) AS start_date, max(date_day) AS end_date, count(*)::INT AS days,
        min(on_hand_qty) AS lowest_qty
    FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY product_id ORDER BY date_day) AS episode FROM out_days)
    GROUP BY product_id, episode
)
SELECT e.*, coalesce(s.on_hand_qty > 0, false) AS recovered
FROM episodes e LEFT JOIN stock s ON s.product_id = e.product_id AND s.date_day = e.end_date + 1
