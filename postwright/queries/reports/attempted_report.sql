SELECT id, row_number() OVER (ORDER BY sent_timestamp DESC, id DESC) AS place, company_name, hr_email,
       sent_timestamp AS sent_at, status, error_message
FROM companies WHERE sent_timestamp IS NOT NULL
