WITH replies AS (
    SELECT DISTINCT attempt_id, sender_email, ts,
           nullif(regexp_extract(error_text, '^[^0-9A-Za-z]*([45][0-9][0-9])([^0-9]|$)', 1), '')::INT AS reply_code,
           [phrase FOR phrase IN ['user limit exceeded', 'quota', 'daily limit', '550', 'rate limit',
                                  'suspicious activity']
            IF contains(lower(error_text), phrase)][1] AS matched_phrase
    FROM delivery_attempts WHERE error_text IS NOT NULL
)
SELECT reply_code, CASE WHEN matched_phrase IS NULL THEN 'failed' ELSE 'exhausted' END AS result, matched_phrase,
       count(*) AS tries, count(DISTINCT sender_email) AS senders, max(ts) AS last_seen
FROM replies GROUP BY reply_code, matched_phrase
