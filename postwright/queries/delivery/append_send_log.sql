WITH records AS (
    SELECT sender_email, recipient_email, date_sent, status, company_name FROM send_log
    UNION ALL
    SELECT sender_email, hr_email, ts, CASE WHEN success THEN 'success' ELSE 'failed' END, company_name
    FROM (SELECT DISTINCT * FROM send_outcomes) JOIN companies ON id = company_id WHERE NOT exhausted
)
SELECT nullif(sender_email, '') AS sender_email, nullif(recipient_email, '') AS recipient_email,
       date_trunc('second', date_sent) AS date_sent, nullif(status, '') AS status,
       nullif(company_name, '') AS company_name
FROM records
