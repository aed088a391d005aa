WITH rules (verdict, host, path) AS (
    VALUES
        ('allow', 'org', '/'),
        ('block', 'example.org', '/es/'),
        ('block', 'example.org', '/en/1'),
        ('allow', 'com', '/fr/'),
        ('block', 'com', '/de/')
), places AS (
    SELECT
        page_id,
        translate(
            regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
            'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT
    p.page_id,
    p.host,
    p.path,
    arg_max(r.host || r.path, length(r.host || r.path)) AS rule,
    coalesce(arg_max(r.verdict, length(r.host || r.path)), 'allow') AS verdict
FROM places AS p
LEFT JOIN rules AS r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
GROUP BY ALL
