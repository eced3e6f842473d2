SELECT job_name, task_id, count(DISTINCT run_id) AS runs, count(*) AS attempts,
    count(*) FILTER (status = 'failed') / count(*) AS failure_rate,
    coalesce(sum(records_processed) FILTER (status = 'success'), 0)::BIGINT AS records_processed,
    median(seconds) FILTER (status = 'success' AND seconds >= 0) AS median_seconds,
    max(seconds) FILTER (status = 'success' AND seconds >= 0) AS max_seconds
FROM (SELECT DISTINCT *, date_diff('microsecond', start_time, end_time) / 1e6 AS seconds FROM run_log)
GROUP BY ALL
