SELECT job_name, run_id, task_id, count(*) OVER (PARTITION BY job_name, run_id, task_id) AS attempts,
    end_time AS failed_at, right(error_message, 2000) AS error_tail
FROM (SELECT DISTINCT * FROM run_log)
QUALIFY status = 'failed' AND row_number() OVER (
    PARTITION BY job_name, run_id, task_id ORDER BY end_time DESC, status DESC, error_message DESC) = 1
