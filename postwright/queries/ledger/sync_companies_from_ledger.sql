WITH latest AS (
    SELECT * FROM sent_emails WHERE sent_date IS NOT NULL AND status IN ('sent', 'failed')
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY sent_date DESC, id DESC) = 1
)
SELECT c.id, coalesce(l.sent_date, c.sent_timestamp) AS sent_timestamp, coalesce(l.status, c.status) AS status,
       CASE WHEN l.id IS NULL THEN c.error_message ELSE l.error_message END AS error_message,
       l.id AS source_ledger_id
FROM companies AS c LEFT JOIN latest AS l
  ON l.company_id = c.id AND l.sent_date > coalesce(c.sent_timestamp, '-infinity')
