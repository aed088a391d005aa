WITH lines AS (
    SELECT log_file, line_no, kind, substr(line, 23) AS rest,
           CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - ')
                THEN timezone('Asia/Kolkata', try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S')) END AS ts
    FROM audit_lines
), logins AS (
    SELECT log_file, line_no, ts, regexp_replace(rest, ' - (SUCCESS|FAIL)$', '') AS username,
           ends_with(rest, 'SUCCESS') AS success
    FROM lines WHERE kind = 'login' AND ts IS NOT NULL AND regexp_matches(rest, ' - (SUCCESS|FAIL)$')
), counted AS (
    SELECT *, count(*) FILTER (success) OVER (PARTITION BY log_file, username ORDER BY line_no) AS successes_before,
           count(*) FILTER (success) OVER (PARTITION BY log_file, username) AS successes
    FROM logins
)
SELECT log_file, min(line_no) AS first_line, username, count(*) AS failures, arg_min(ts, line_no) AS first_at,
       arg_max(ts, line_no) AS last_at, successes > successes_before AS then_success
FROM counted WHERE NOT success GROUP BY log_file, username, successes_before, successes HAVING failures >= 5
