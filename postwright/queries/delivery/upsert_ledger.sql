WITH usable AS (
    SELECT outcome.*, company_name, hr_email, row_number() OVER (ORDER BY ts, message_id) AS serial
    FROM send_outcomes AS outcome JOIN companies ON id = company_id WHERE NOT exhausted
), last AS (
    SELECT company_id, company_name, hr_email, ts, CASE WHEN success THEN 'sent' ELSE 'failed' END AS status,
           CASE WHEN NOT success THEN error END AS error_message,
           min(serial) OVER (PARTITION BY company_id) AS first_serial
    FROM usable QUALIFY serial = max(serial) OVER (PARTITION BY company_id)
)
SELECT *, 'kept' AS action FROM sent_emails ANTI JOIN last USING (company_id)
UNION ALL
SELECT id, campaign_id, company_id, last.company_name, last.hr_email, template_used, ts, last.status,
       last.error_message, is_followup, 'updated'
FROM sent_emails JOIN last USING (company_id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM sent_emails) + row_number() OVER (ORDER BY first_serial), NULL,
       company_id, company_name, hr_email, NULL, ts, status, error_message, false, 'inserted'
FROM last ANTI JOIN sent_emails USING (company_id)
