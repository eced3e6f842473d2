-- Holds where each feed's extract has exactly the declared columns, so that only the market payloads drift.
WITH shapes AS (
    SELECT source_name, partition_date,
        CASE WHEN json_type(fields) = 'OBJECT' THEN list_distinct(json_keys(fields)) END AS names,
        CASE source_name
            WHEN 'videos' THEN ['video_id', 'topic_id', 'query', 'channel_title', 'title', 'published_at',
                'view_count', 'like_count', 'comment_count']
            ELSE ['comment_id', 'video_id', 'topic_id', 'text', 'like_count', 'published_at'] END AS declared
    FROM market_payloads WHERE source_name IN ('videos', 'comments')
),
findings(source_name, partition_date, drift, field_name) AS (
    SELECT source_name, partition_date, 'malformed', NULL FROM shapes WHERE names IS NULL
    UNION ALL
    SELECT source_name, partition_date, 'absent', name
    FROM (SELECT *, unnest(declared) AS name FROM shapes) WHERE NOT list_contains(names, name)
    UNION ALL
    SELECT source_name, partition_date, 'extra', name
    FROM (SELECT *, unnest(names) AS name FROM shapes) WHERE NOT list_contains(declared, name)
)
SELECT *, count(*) AS row_count FROM findings GROUP BY ALL
