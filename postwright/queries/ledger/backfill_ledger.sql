WITH recorded AS (
    SELECT lower(regexp_replace(company_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name,
           lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address
    FROM sent_emails
)
SELECT *, false AS added FROM sent_emails
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sent_emails) + row_number() OVER (ORDER BY id), NULL, id,
       company_name, hr_email, NULL, sent_timestamp, status, error_message, false, true
FROM companies ANTI JOIN recorded
  ON name IS NOT DISTINCT FROM lower(regexp_replace(company_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
 AND address IS NOT DISTINCT FROM lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
WHERE sent_timestamp IS NOT NULL
