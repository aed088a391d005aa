WITH mailed AS (
    SELECT lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address,
           count(*) AS first_mails, count(DISTINCT campaign_id) AS campaign_count,
           min(sent_date) AS first_sent, max(sent_date) AS last_sent
    FROM sent_emails WHERE status = 'sent' AND is_followup IS NOT true GROUP BY 1
), waiting AS (
    SELECT lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address, count(*) AS n
    FROM companies WHERE sent_timestamp IS NULL GROUP BY 1
)
SELECT mailed.*, coalesce(n, 0) AS still_queued
FROM mailed LEFT JOIN waiting USING (address)
WHERE address <> '' AND (first_mails >= 2 OR n > 0)
