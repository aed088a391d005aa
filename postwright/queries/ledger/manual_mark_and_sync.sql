WITH recorded AS (
    SELECT DISTINCT lower(regexp_replace(company_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS name,
           lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address, true AS found
    FROM sent_emails
), judged AS (
    SELECT *,
           coalesce(2 * id::HUGEINT <= (SELECT min(id)::HUGEINT + max(id) FROM companies) AND email_sent = 0
                    AND timezone('UTC', sent_timestamp)::DATE IS DISTINCT FROM DATE '2024-01-30', false) AS marked
    FROM companies
)
SELECT id, CASE WHEN marked THEN 1 ELSE email_sent END AS email_sent,
       CASE WHEN marked THEN TIMESTAMPTZ '2024-01-30 23:59:59+00' ELSE sent_timestamp END AS sent_timestamp,
       CASE WHEN marked THEN 'sent' ELSE status END AS status, error_message, marked,
       (marked OR judged.sent_timestamp IS NOT NULL) AND found IS NULL AS backfilled
FROM judged LEFT JOIN recorded
  ON name IS NOT DISTINCT FROM lower(regexp_replace(company_name, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
 AND address IS NOT DISTINCT FROM lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'))
