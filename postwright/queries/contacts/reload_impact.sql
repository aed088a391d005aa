WITH sheets AS (
    SELECT company_name, lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address,
           count(*) AS n
    FROM raw_contacts WHERE company_name IS NOT NULL AND hr_email IS NOT NULL GROUP BY ALL
), stored AS (
    SELECT company_name, lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address,
           count(*) AS n, min(id) AS stored_id, count(sent_timestamp) AS attempts
    FROM companies WHERE hr_email IS NOT NULL GROUP BY ALL
)
SELECT company_name, address AS hr_email, coalesce(sheets.n, 0) AS sheet_rows,
       coalesce(stored.n, 0) AS stored_rows, stored_id,
       CASE WHEN stored.n IS NULL THEN 'added' WHEN sheets.n IS NULL THEN 'dropped'
            WHEN attempts > 0 THEN 'requeued' ELSE 'kept' END AS effect
FROM sheets FULL JOIN stored USING (company_name, address)
