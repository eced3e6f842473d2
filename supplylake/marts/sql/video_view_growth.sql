SELECT video_id, observed_at, lag(observed_at) OVER in_order AS previous_at, view_count,
    view_count - lag(view_count) OVER in_order AS views_gained,
    views_gained / (date_diff('microsecond', previous_at, observed_at) / 86400e6) AS views_per_day
FROM (
    SELECT video_id, ingestion_timestamp AS observed_at, max(view_count) AS view_count
    FROM video_ranks WHERE view_count >= 0 GROUP BY ALL
)
WINDOW in_order AS (PARTITION BY video_id ORDER BY observed_at)
QUALIFY previous_at IS NOT NULL
