WITH last AS (
    SELECT * FROM send_outcomes WHERE NOT exhausted
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY ts DESC, message_id DESC) = 1
)
SELECT id, email_sent, coalesce(ts, sent_timestamp) AS sent_timestamp,
       CASE WHEN ts IS NULL THEN status WHEN success THEN 'sent' ELSE 'failed' END AS status,
       CASE WHEN ts IS NULL THEN error_message WHEN NOT success THEN error END AS error_message,
       ts IS NOT NULL AS updated
FROM companies LEFT JOIN last ON company_id = id
