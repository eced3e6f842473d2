WITH visits AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM (SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS order_month FROM demand_lines)
    WHERE customer_id IS NOT NULL
), grid AS (
    SELECT *, unnest(range(13 - month(cohort_month)))::INT AS months_since
    FROM (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_customers FROM visits GROUP BY ALL)
)
SELECT cohort_month, months_since, cohort_customers, count(customer_id) AS active_customers,
    active_customers / cohort_customers AS retention
FROM grid LEFT JOIN (SELECT *, month(order_month) - month(cohort_month) AS months_since FROM visits)
    USING (cohort_month, months_since)
GROUP BY cohort_month, months_since, cohort_customers
