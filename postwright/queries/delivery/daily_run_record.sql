WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, attempt_id) AS try_no,
           error_text IS NULL AS success,
           regexp_matches(lower(coalesce(error_text, '')),
                          'user limit exceeded|quota|daily limit|550|rate limit|suspicious activity') AS exhausted
    FROM (SELECT DISTINCT * FROM delivery_attempts)
), deciding AS (
    SELECT * FROM tries WHERE try_no <= 2
    QUALIFY try_no = coalesce(min(try_no) FILTER (success OR exhausted) OVER (PARTITION BY message_id),
                              max(try_no) OVER (PARTITION BY message_id))
), last AS (
    SELECT * FROM deciding WHERE NOT exhausted
    QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY ts DESC, message_id DESC) = 1
), counts AS (
    SELECT company_id AS id, count(*) AS n, count(*) FILTER (status = 'failed') AS failed FROM sent_emails GROUP BY 1
)
SELECT id, coalesce(ts, sent_timestamp) AS sent_timestamp,
       CASE WHEN ts IS NULL THEN status WHEN success THEN 'sent' ELSE 'failed' END AS status,
       CASE WHEN ts IS NULL THEN error_message WHEN NOT success THEN 'Failed' END AS error_message,
       coalesce(n, (ts IS NOT NULL)::BIGINT) AS ledger_rows,
       CASE WHEN ts IS NULL THEN coalesce(failed, 0) WHEN success THEN 0 ELSE ledger_rows END AS ledger_failed
FROM companies LEFT JOIN counts USING (id) LEFT JOIN last ON company_id = id
