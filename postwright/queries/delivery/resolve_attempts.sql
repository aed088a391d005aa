WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, attempt_id) AS try_no,
           error_text IS NULL AS success,
           regexp_matches(lower(coalesce(error_text, '')),
                          'user limit exceeded|quota|daily limit|550|rate limit|suspicious activity') AS exhausted
    FROM (SELECT DISTINCT * FROM delivery_attempts)
), limits AS (
    SELECT message_id, greatest(coalesce(max_retries, 2), 1) AS try_limit
    FROM tries LEFT JOIN (
        SELECT * FROM sender_accounts QUALIFY row_number() OVER (PARTITION BY sender_email ORDER BY pos) = 1
    ) USING (sender_email)
    WHERE try_no = 1
)
SELECT message_id, company_id, sender_email, ts, try_no::INT AS tries_used, success, exhausted,
       CASE WHEN exhausted THEN 'Exhausted' WHEN NOT success THEN 'Failed' END AS error
FROM tries JOIN limits USING (message_id)
WHERE try_no <= try_limit
QUALIFY try_no = coalesce(min(try_no) FILTER (success OR exhausted) OVER (PARTITION BY message_id),
                          max(try_no) OVER (PARTITION BY message_id))
