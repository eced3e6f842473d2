WITH volumes AS (
    SELECT topic_id, week, count(*) AS volume
    FROM comments JOIN weeks ON week_start = date_trunc('week', published_at) WHERE topic_id IS NOT NULL GROUP BY ALL
),
grid AS (
    SELECT topic_id, week, coalesce(volume, 0) AS x, unnest([0, 1, 2, 3, 4]) AS lag_weeks
    FROM (SELECT DISTINCT topic_id FROM volumes) JOIN weeks ON true LEFT JOIN volumes USING (topic_id, week)
),
totals AS (
    SELECT week AS later_week, coalesce(sum(units), 0) AS y FROM weeks LEFT JOIN weekly_demand USING (week) GROUP BY ALL
)
SELECT topic_id, lag_weeks, count(*)::INT AS weeks, sum(x)::BIGINT AS comments,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(x, y) END AS correlation
FROM grid JOIN totals ON later_week = week + lag_weeks GROUP BY ALL
