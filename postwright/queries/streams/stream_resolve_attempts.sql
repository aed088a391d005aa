WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, attempt_id) AS try_no,
           error_text IS NULL AS success,
           regexp_matches(lower(coalesce(error_text, '')),
                          'user limit exceeded|quota|daily limit|550|rate limit|suspicious activity') AS exhausted
    FROM (SELECT DISTINCT * FROM delivery_attempts)
)
SELECT message_id, attempt_id, company_id, sender_email, ts, success, exhausted,
       CASE WHEN exhausted THEN 'Exhausted' WHEN NOT success THEN 'Failed' END AS error
FROM tries WHERE try_no <= 2
QUALIFY try_no = coalesce(min(try_no) FILTER (success OR exhausted) OVER (PARTITION BY message_id),
                          max(try_no) OVER (PARTITION BY message_id))
