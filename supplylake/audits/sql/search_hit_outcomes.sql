SELECT h.partition_date, h.topic_id, h.hit_position, h.video_id, o.topic_id AS owner_topic_id,
    CASE WHEN h.hit_position > 10 THEN 'over_cap'
        WHEN h.video_id IS NULL THEN 'no_id'
        WHEN h.hit_position > min(h.hit_position) OVER (PARTITION BY h.partition_date, h.topic_id, h.video_id)
            THEN 'repeated'
        WHEN o.topic_id <> h.topic_id THEN 'taken'
        WHEN d.video_id IS NULL THEN 'no_details'
        ELSE 'landed' END AS outcome
FROM search_hits h
LEFT JOIN video_owners o ON o.partition_date = h.partition_date AND o.video_id = h.video_id
LEFT JOIN video_details d ON d.partition_date = h.partition_date AND d.video_id = h.video_id
