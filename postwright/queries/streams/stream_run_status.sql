WITH lines AS (
    SELECT log_file, line_no, kind, substr(line, 23) AS rest,
           CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - ')
                THEN timezone('Asia/Kolkata', try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S')) END AS ts
    FROM audit_lines
), latest AS (
    SELECT * FROM lines WHERE kind = 'run' AND ts IS NOT NULL
    QUALIFY line_no >= max(line_no) FILTER (rest = 'Campaign STARTED') OVER (PARTITION BY log_file)
)
SELECT log_file, arg_min(ts, line_no) AS started_at, arg_min(ts, line_no) FILTER (rest = 'Campaign ENDED') AS ended_at,
       arg_min(substr(rest, 17), line_no) FILTER (starts_with(rest, 'Campaign ERROR: ')) AS error,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN ended_at IS NULL THEN 'running' ELSE 'idle' END AS state
FROM latest GROUP BY 1
