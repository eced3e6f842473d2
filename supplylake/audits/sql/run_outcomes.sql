WITH attempts AS (
    SELECT *, min(start_time) OVER task AS task_start,
        row_number() OVER (task ORDER BY end_time DESC, status DESC, error_message DESC, records_processed DESC) = 1
            AS is_last
    FROM (SELECT DISTINCT * FROM run_log)
    WINDOW task AS (PARTITION BY job_name, run_id, task_id)
)
SELECT job_name, run_id,
    CASE WHEN bool_or(is_last AND status = 'failed') THEN 'failed'
        WHEN count(DISTINCT task_id) FILTER (task_id IN ('ingest_product', 'ingest_purchasing', 'ingest_sales',
            'ingest_daily_stock', 'ingest_market', 'bronze_to_silver', 'silver_to_gold', 'quality_checks'))
            NOT IN (0, 8) THEN 'incomplete'
        WHEN bool_or(status = 'failed') THEN 'recovered' ELSE 'success' END AS outcome,
    count(DISTINCT task_id) AS tasks, count(*) FILTER (NOT is_last) AS retries,
    coalesce(sum(records_processed) FILTER (is_last AND status = 'success'), 0)::BIGINT AS records_processed,
    min(start_time) AS started_at, max(end_time) AS ended_at,
    first(task_id ORDER BY epoch_us(end_time) - epoch_us(task_start) DESC, task_id DESC)
        FILTER (is_last AND task_start <= end_time) AS slowest_task
FROM attempts GROUP BY job_name, run_id
