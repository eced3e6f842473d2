-- Holds where no page links to another host, so that a host's standing is just its own seed.
WITH rules (verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), located AS (
    SELECT page_id, coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path,
        translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages
), ruled AS (
    SELECT page_id, l.host, l.path, r.host || r.path AS rule, r.verdict
    FROM located l LEFT JOIN rules r ON ends_with('.' || l.host, '.' || r.host) AND starts_with(l.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
), seeded AS (
    SELECT *, (count(*) FILTER (verdict = 'allow') OVER site * 2 > count(*) OVER site)::DOUBLE AS trust,
        (count(*) FILTER (verdict = 'block') OVER site * 2 > count(*) OVER site)::DOUBLE AS distrust
    FROM ruled WINDOW site AS (PARTITION BY host)
)
SELECT page_id, host, path, rule, coalesce(verdict, if(distrust > trust, 'block', 'allow')) AS verdict, trust, distrust
FROM seeded
