WITH sends AS (
    SELECT company_name, recipient_email AS hr_email,
           coalesce(date_sent, TIMESTAMPTZ '2024-01-31 09:00:00+00') AS sent_date,
           CASE status WHEN 'success' THEN 'sent' ELSE status END AS status
    FROM send_log
    WHERE company_name IS NOT NULL AND recipient_email IS NOT NULL AND send_log.status IS NOT NULL
)
SELECT (SELECT coalesce(max(id), 0) FROM sent_emails)
           + row_number() OVER (ORDER BY sent_date, hr_email, company_name, status) AS id,
       (SELECT coalesce(min(id) FILTER (name = 'outside_mailing'), max(id) + 1, 1) FROM campaigns) AS campaign_id,
       NULL::BIGINT AS company_id, company_name, hr_email, 'default' AS template_used, sent_date, status,
       'completed' AS campaign_status, 1200::BIGINT AS total_sent, 34::BIGINT AS total_failed,
       97.5::DOUBLE AS success_rate
FROM sends
