SELECT (SELECT coalesce(max(id), 0) FROM sent_emails) + row_number() OVER (ORDER BY ts, message_id) AS id,
       (SELECT coalesce(min(id) FILTER (name = 'january_close'), max(id) + 1, 1) FROM campaigns) AS campaign_id,
       company_id, company_name, hr_email, ts AS sent_date,
       CASE WHEN success THEN 'sent' ELSE 'failed' END AS status,
       CASE WHEN NOT success THEN error END AS error_message,
       count(*) FILTER (success) OVER () AS total_sent, count(*) FILTER (NOT success) OVER () AS total_failed,
       total_sent / count(*) OVER () * 100 AS success_rate
FROM (SELECT DISTINCT * FROM send_outcomes) JOIN companies ON companies.id = company_id
WHERE NOT exhausted
