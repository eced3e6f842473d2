WITH last_responses AS (
    SELECT partition_date, video_id, error, len(items) AS offered, count(*) OVER video AS requests
    FROM comment_responses
    WINDOW video AS (PARTITION BY partition_date, video_id)
    QUALIFY response_id = max(response_id) OVER video
)
SELECT partition_date, video_id, topic_id,
    CASE WHEN requests IS NULL THEN 'not_requested' WHEN error IS NOT NULL THEN 'failed' WHEN offered > 20 THEN 'capped'
        WHEN landed IS NULL THEN 'empty' ELSE 'complete' END AS outcome,
    error, coalesce(requests, 0) AS requests, coalesce(landed, 0)::INT AS comments_landed
FROM landed_videos
LEFT JOIN last_responses USING (partition_date, video_id)
LEFT JOIN (SELECT partition_date, video_id, count(*) AS landed FROM landed_comments GROUP BY ALL)
    USING (partition_date, video_id)
