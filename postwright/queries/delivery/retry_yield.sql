WITH tries AS (
    SELECT *, row_number() OVER (PARTITION BY message_id ORDER BY ts, attempt_id) AS try_no,
           error_text IS NULL AS success,
           regexp_matches(lower(coalesce(error_text, '')),
                          'user limit exceeded|quota|daily limit|550|rate limit|suspicious activity') AS exhausted
    FROM (SELECT DISTINCT * FROM delivery_attempts)
), counted AS (
    SELECT * FROM tries
    QUALIFY try_no <= coalesce(min(try_no) FILTER (success OR exhausted) OVER (PARTITION BY message_id), try_no)
), per_try AS (
    SELECT try_no::INT AS try_no, count(*) AS tries, count(*) FILTER (success) AS succeeded,
           count(*) FILTER (exhausted) AS exhausted, count(*) FILTER (NOT success AND NOT counted.exhausted) AS failed
    FROM counted GROUP BY 1
)
SELECT *, succeeded / tries * 100 AS success_rate,
       sum(succeeded) OVER (ORDER BY try_no) / (SELECT count(DISTINCT message_id) FROM delivery_attempts) * 100
           AS delivered_so_far
FROM per_try
