WITH matched AS (
    SELECT DISTINCT attempt_id, message_id, error_text,
           list_filter(['user limit exceeded', 'quota', 'daily limit', '550', 'rate limit', 'suspicious activity'],
                       lambda phrase: contains(lower(error_text), phrase))[1] AS matched_phrase
    FROM delivery_attempts
)
SELECT attempt_id, message_id,
       CASE WHEN error_text IS NULL THEN 'success' WHEN matched_phrase IS NULL THEN 'failed'
            ELSE 'exhausted' END AS result,
       matched_phrase
FROM matched
