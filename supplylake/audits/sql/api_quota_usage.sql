WITH requests AS (
    SELECT partition_date, 'search' AS kind, 100 AS units, false AS failed,
        coalesce(topic_id IN (SELECT topic_id FROM search_topics), false)
            AND response_id = max(response_id) OVER (PARTITION BY partition_date, topic_id) AS used
    FROM search_responses
    UNION ALL SELECT partition_date, 'detail', 1, false, true FROM video_responses
    UNION ALL SELECT partition_date, 'comment', 1, error IS NOT NULL,
        response_id = max(response_id) OVER (PARTITION BY partition_date, video_id)
    FROM comment_responses
)
SELECT partition_date, count(*) FILTER (kind = 'search') AS searches,
    count(*) FILTER (kind = 'detail') AS detail_requests, count(*) FILTER (kind = 'comment') AS comment_requests,
    count(*) FILTER (failed) AS failed_requests, sum(units)::BIGINT AS quota_units,
    coalesce(sum(units) FILTER (NOT used), 0)::BIGINT AS wasted_units
FROM requests GROUP BY ALL
