WITH logged AS (
    SELECT lower(regexp_replace(recipient_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address,
           timezone('UTC', date_sent)::DATE AS day, count(*) AS n, count(*) FILTER (status = 'failed') AS failed
    FROM send_log WHERE recipient_email IS NOT NULL AND date_sent IS NOT NULL GROUP BY ALL
), recorded AS (
    SELECT lower(regexp_replace(hr_email, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS address,
           timezone('UTC', sent_date)::DATE AS day, count(*) AS n, count(*) FILTER (status = 'failed') AS failed
    FROM sent_emails WHERE is_followup IS NOT true AND hr_email IS NOT NULL AND sent_date IS NOT NULL GROUP BY ALL
)
SELECT address, day, coalesce(logged.n, 0) AS log_rows, coalesce(recorded.n, 0) AS ledger_rows,
       coalesce(logged.failed, 0) AS log_failed, coalesce(recorded.failed, 0) AS ledger_failed,
       CASE WHEN recorded.n IS NULL THEN 'only_in_log' WHEN logged.n IS NULL THEN 'only_in_ledger'
            WHEN logged.n <> recorded.n THEN 'count_differs' ELSE 'status_differs' END AS finding
FROM logged FULL JOIN recorded USING (address, day)
WHERE log_rows <> ledger_rows OR log_failed <> ledger_failed
