WITH names AS (
    SELECT lower(regexp_replace(host, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS domain,
           lower(regexp_replace(company_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name, count(*) AS n
    FROM (SELECT company_name, regexp_extract(hr_email, '@([^@]*)$', 1) AS host FROM companies)
    WHERE domain <> '' AND name <> '' GROUP BY ALL
), shortened AS (
    SELECT domain, name, place, substr(name, 1, place - 1) || substr(name, place + 1) AS rest
    FROM (SELECT *, unnest(generate_series(1, length(name))) AS place FROM names)
), pairs AS (
    SELECT domain, a.name AS name_a, b.name AS name_b
    FROM shortened AS a JOIN shortened AS b USING (domain, place, rest) WHERE a.name < b.name
    UNION
    SELECT a.domain, least(a.name, b.name), greatest(a.name, b.name)
    FROM shortened AS a JOIN names AS b ON a.domain = b.domain AND a.rest = b.name
)
SELECT pairs.*, a.n AS rows_a, b.n AS rows_b
FROM pairs
JOIN names AS a ON a.domain = pairs.domain AND a.name = name_a
JOIN names AS b ON b.domain = pairs.domain AND b.name = name_b
