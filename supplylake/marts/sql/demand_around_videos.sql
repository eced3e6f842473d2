SELECT video_id, topic_id, publish_date,
    coalesce(sum(units) FILTER (order_date < publish_date), 0)::BIGINT AS units_before,
    coalesce(sum(units) FILTER (order_date > publish_date), 0)::BIGINT AS units_after,
    (units_after - units_before) / nullif(units_before, 0) AS uplift
FROM (SELECT *, published_at::DATE AS publish_date FROM videos)
LEFT JOIN (SELECT order_date, sum(qty) AS units FROM demand_lines GROUP BY ALL)
    ON order_date BETWEEN publish_date - 7 AND publish_date + 7
WHERE publish_date BETWEEN DATE '2025-01-08' AND DATE '2025-12-24'
GROUP BY video_id, topic_id, publish_date
