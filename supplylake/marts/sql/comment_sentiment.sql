WITH scores AS (
    SELECT comment_id, sum(score) AS score
    FROM (SELECT comment_id, lower(unnest(regexp_extract_all(comment_text, '[\p{L}\p{Nd}]+'))) AS word FROM comments)
    JOIN (SELECT lower(word) AS word, max(score) AS score FROM sentiment_lexicon GROUP BY 1) USING (word)
    GROUP BY ALL
)
SELECT topic_id, date_trunc('month', published_at)::DATE AS publish_month, count(*) AS comments,
    count(*) FILTER (score > 0) AS positive, count(*) FILTER (score < 0) AS negative,
    avg(coalesce(score, 0)) AS mean_score, sum(coalesce(score, 0) * voices) / sum(voices) AS weighted_score
FROM (SELECT *, 1 + if(like_count > 0, like_count, 0)::HUGEINT AS voices FROM comments)
LEFT JOIN scores USING (comment_id) GROUP BY ALL
