WITH first AS (
    SELECT id AS company_id, company_name, hr_email FROM companies
    QUALIFY row_number() OVER (PARTITION BY company_name ORDER BY id) = 1
)
SELECT (SELECT coalesce(max(id), 0) FROM sent_emails) + row_number() OVER (ORDER BY company_id) AS id,
       NULL::BIGINT AS campaign_id, company_id, company_name, hr_email, NULL::VARCHAR AS template_used,
       TIMESTAMPTZ '2024-01-30 23:59:59+00' AS sent_date, 'success' AS status,
       NULL::VARCHAR AS error_message, false AS is_followup
FROM send_log JOIN first USING (company_name) WHERE send_log.status = 'success'
