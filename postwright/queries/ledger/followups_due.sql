WITH latest AS (
    SELECT * FROM sent_emails
    WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY sent_date DESC NULLS LAST, id DESC) = 1
)
SELECT company_id, id AS original_id, campaign_id, company_name, hr_email, sent_date,
       (epoch_us(TIMESTAMPTZ '2024-01-30 23:59:59+00') - epoch_us(sent_date)) // 86400000000 AS days_waited
FROM latest
WHERE status = 'sent' AND is_followup IS NOT true AND sent_date <= TIMESTAMPTZ '2024-01-23 23:59:59+00'
