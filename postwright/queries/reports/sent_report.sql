SELECT id, company_name, hr_email, sent_timestamp, status, error_message
FROM companies WHERE status = 'sent' AND timezone('UTC', sent_timestamp)::DATE = DATE '2024-01-30'
ORDER BY sent_timestamp DESC, id DESC
