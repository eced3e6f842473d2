SELECT comment_id, batch_id, ingestion_timestamp, record_timestamp, video_id, topic_id, text AS comment_text,
    like_count, published_at
FROM comment_versions
