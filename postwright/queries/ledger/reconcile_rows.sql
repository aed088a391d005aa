WITH latest AS (
    SELECT *, count(*) OVER (PARTITION BY company_id) AS n FROM sent_emails WHERE company_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY sent_date DESC NULLS LAST, id DESC) = 1
)
SELECT coalesce(c.id, l.company_id) AS company_id, c.status AS company_status, c.sent_timestamp AS company_time,
       l.status AS ledger_status, l.sent_date AS ledger_time, coalesce(n, 0) AS ledger_rows,
       CASE WHEN c.id IS NULL THEN 'unknown_company' WHEN n IS NULL THEN 'missing_in_ledger'
            WHEN c.sent_timestamp IS NULL THEN 'still_queued'
            WHEN c.status IS DISTINCT FROM l.status THEN 'status_differs'
            WHEN c.sent_timestamp IS DISTINCT FROM l.sent_date THEN 'time_differs' ELSE 'match' END AS verdict
FROM companies AS c FULL JOIN latest AS l ON l.company_id = c.id
WHERE c.sent_timestamp IS NOT NULL OR n IS NOT NULL
