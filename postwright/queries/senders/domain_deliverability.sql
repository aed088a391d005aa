WITH domains AS (
    SELECT regexp_extract(sender_email, '@([^@]*)$', 1) AS origin,
           regexp_extract(recipient_email, '@([^@]*)$', 1) AS target, status
    FROM send_log WHERE status IN ('success', 'failed')
), routes AS (
    SELECT lower(regexp_replace(origin, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS sender_domain,
           lower(regexp_replace(target, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS recipient_domain,
           count(*) AS sends, count(*) FILTER (status = 'failed') AS failed
    FROM domains WHERE sender_domain <> '' AND recipient_domain <> '' GROUP BY ALL
)
SELECT *, failed / sends * 100 AS failure_rate,
       (sum(failed) OVER received - failed) / nullif(sum(sends) OVER received - sends, 0) * 100 AS others_failure_rate
FROM routes WINDOW received AS (PARTITION BY recipient_domain)
