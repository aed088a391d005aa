SELECT 'sent_emails' AS table_name, id, sent_date AS dated, status FROM sent_emails
WHERE (sent_date < TIMESTAMPTZ '2023-12-31 00:00:00+00') IS NOT true
UNION ALL
SELECT 'campaigns', id, end_date, status FROM campaigns
WHERE (status = 'completed' AND end_date < TIMESTAMPTZ '2023-12-01 00:00:00+00') IS NOT true
