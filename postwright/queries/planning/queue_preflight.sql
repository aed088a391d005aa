WITH queue AS (
    SELECT id, company_name, hr_email,
           lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address
    FROM companies WHERE sent_timestamp IS NULL
), history AS (
    SELECT status, lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address
    FROM sent_emails
)
SELECT id AS company_id, company_name, hr_email,
       CASE WHEN regexp_matches(address, '^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') IS NOT true
                 THEN 'invalid_address'
            WHEN address IN (SELECT address FROM history WHERE status = 'sent') THEN 'already_reached'
            WHEN address IN (SELECT address FROM history WHERE status = 'failed') THEN 'only_failed'
            WHEN id > min(id) OVER (PARTITION BY address) THEN 'repeated_in_queue'
            ELSE 'ok' END AS verdict
FROM queue
