SELECT topic_id, date_trunc('month', published_at)::DATE AS publish_month, count(*) AS videos,
    try_cast(sum(seen) AS BIGINT) AS views,
    sum(liked) FILTER (seen IS NOT NULL) / nullif(sum(seen) FILTER (liked IS NOT NULL), 0) AS like_rate,
    sum(held)::BIGINT AS comments_held, first(video_id ORDER BY seen DESC, video_id) AS top_video_id
FROM (
    SELECT *, if(view_count >= 0, view_count, NULL) AS seen, if(like_count >= 0, like_count, NULL) AS liked,
        (SELECT count(*) FROM comments c WHERE c.video_id = v.video_id) AS held
    FROM videos v
)
GROUP BY ALL
