WITH owners AS (
    SELECT
        company_name,
        lower(regexp_replace(hr_email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS address,
        min(id) AS company_id
    FROM companies
    GROUP BY ALL
), records AS (
    SELECT DISTINCT
        *, lower(regexp_replace(recipient_email, '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g')) AS address
    FROM send_log
    WHERE date_sent IS NOT NULL AND status IN ('success', 'failed')
), ledger AS (
    SELECT
        row_number() OVER (ORDER BY date_sent, company_id, records.status) AS id,
        company_id,
        date_sent,
        if(records.status = 'success', 'sent', 'failed') AS status
    FROM records
    JOIN owners USING (company_name, address)
)
SELECT
    c.id,
    arg_max(l.date_sent, l.id) AS sent_timestamp,
    coalesce(arg_max(l.status, l.id), 'pending') AS status,
    count(l.id) AS ledger_rows,
    count(*) FILTER (l.status = 'failed') AS ledger_failed,
    max(l.id) AS last_ledger_id
FROM companies AS c
LEFT JOIN ledger AS l ON l.company_id = c.id
GROUP BY c.id
