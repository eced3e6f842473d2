WITH usage AS (
    SELECT topic_id, word, count(DISTINCT comment_id) AS holding, count(*) OVER (PARTITION BY word) AS topics
    FROM (SELECT *, lower(unnest(regexp_extract_all(comment_text, '[\p{L}\p{Nd}]+'))) AS word FROM comments)
    WHERE topic_id IS NOT NULL AND regexp_matches(word, '\pL') GROUP BY topic_id, word
),
scored AS (SELECT *, holding * ln((SELECT count(DISTINCT topic_id) FROM comments) / topics) AS score FROM usage)
SELECT topic_id, (row_number() OVER (PARTITION BY topic_id ORDER BY round(score, 6) DESC, word))::INT AS place, word,
    holding AS comments, score
FROM scored WHERE score > 0 QUALIFY place <= 10
