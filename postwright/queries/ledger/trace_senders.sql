WITH sends AS (
    SELECT *, lower(regexp_replace(hr_email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS address
    FROM sent_emails
), records AS (
    SELECT *, lower(regexp_replace(recipient_email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS address
    FROM send_log
    WHERE sender_email IS NOT NULL
), candidates AS (
    SELECT s.id, r.sender_email, r.date_sent, abs(epoch_us(r.date_sent) - epoch_us(s.sent_date)) AS distance
    FROM sends AS s
    JOIN records AS r USING (address)
    WHERE address <> '' AND distance <= 60000000
)
SELECT
    id,
    campaign_id,
    company_id,
    first(sender_email ORDER BY distance, date_sent DESC, sender_email) AS sender_email,
    first(date_sent ORDER BY distance, date_sent DESC) AS logged_at,
    count(DISTINCT sender_email) AS candidate_senders
FROM sent_emails
LEFT JOIN candidates USING (id)
GROUP BY id, campaign_id, company_id
