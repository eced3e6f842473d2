-- A text is cut at its numbers; the piece before and the piece after a number may hold its currency marker.
WITH cut AS (
    SELECT comment_id, topic_id, regexp_extract_all(comment_text, '\d+(?:[.,]\d+)*') AS numbers,
        regexp_split_to_array(comment_text, '\d+(?:[.,]\d+)*') AS pieces
    FROM comments
),
marked AS (
    SELECT comment_id, topic_id, replace(number, ',', '.')::DECIMAL(18, 3) AS price, upper(coalesce(
        nullif(regexp_extract(pieces[place], '([€$₺]) ?$', 1), ''),
        nullif(regexp_extract(pieces[place], '(?:^|\PL)((?i:EUR|USD|TRY)) ?$', 1), ''),
        nullif(regexp_extract(pieces[place + 1], '^ ?([€$₺])', 1), ''),
        nullif(regexp_extract(pieces[place + 1], '^ ?((?i:EUR|USD|TRY))(?:$|\PL)', 1), ''))) AS marker
    FROM (SELECT *, unnest(numbers) AS number, generate_subscripts(numbers, 1) AS place FROM cut)
    WHERE regexp_full_match(number, '\d{1,9}([.,]\d{1,2})?')
)
SELECT topic_id,
    CASE marker WHEN '€' THEN 'EUR' WHEN '$' THEN 'USD' WHEN '₺' THEN 'TRY' ELSE marker END AS currency,
    count(*) AS mentions, count(DISTINCT comment_id) AS comments, min(price) AS min_price,
    median(price)::DECIMAL(18, 3) AS median_price, max(price) AS max_price
FROM marked WHERE marker IS NOT NULL GROUP BY ALL
