WITH claims AS (
    SELECT DISTINCT h.partition_date, h.topic_id, h.video_id, o.topic_id AS rival
    FROM search_hits h JOIN video_owners o USING (partition_date, video_id)
    WHERE h.hit_position <= 10 AND o.topic_id != h.topic_id
), counted AS (
    SELECT topic_id,
        (SELECT count(*) FROM search_hits h WHERE h.topic_id = t.topic_id AND hit_position <= 10) AS top_hits,
        (SELECT count(*) FROM landed_videos v WHERE v.topic_id = t.topic_id) AS landed,
        (SELECT count(*) FROM claims c WHERE c.topic_id = t.topic_id) AS taken
    FROM (SELECT DISTINCT topic_id FROM search_topics WHERE topic_id IS NOT NULL) t
), rivals AS (
    SELECT topic_id, rival AS main_rival FROM claims GROUP BY topic_id, rival
    QUALIFY row_number() OVER (PARTITION BY topic_id ORDER BY count(*) DESC, rival) = 1
)
SELECT counted.*, landed / nullif(top_hits, 0) AS landed_share, main_rival
FROM counted LEFT JOIN rivals USING (topic_id)
