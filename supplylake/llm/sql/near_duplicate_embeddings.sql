WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS embedding FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding]) AND list_bool_or([x != 0 FOR x IN embedding])
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.embedding, b.embedding) >= 0.93
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links, min(other) AS component_id,
    vec_id = min(other) AS kept
FROM reached r GROUP BY vec_id
