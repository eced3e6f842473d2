SELECT video_id, batch_id, ingestion_timestamp, record_timestamp, topic_id, query AS search_query, channel_title,
    title AS video_title, published_at, view_count, like_count, comment_count
FROM video_versions
