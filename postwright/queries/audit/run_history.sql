WITH lines AS (
    SELECT log_file, line_no, kind, substr(line, 23) AS rest,
           CASE WHEN regexp_matches(line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d - ')
                THEN timezone('Asia/Kolkata', try_strptime(left(line, 19), '%Y-%m-%d %H:%M:%S')) END AS ts
    FROM audit_lines
), assigned AS (
    SELECT *, max(line_no) FILTER (rest = 'Campaign STARTED')
              OVER (PARTITION BY log_file ORDER BY line_no) AS start_line
    FROM lines WHERE kind = 'run' AND ts IS NOT NULL
), inside AS (
    SELECT * FROM assigned WHERE start_line IS NOT NULL
    QUALIFY line_no <= coalesce(min(line_no) FILTER (rest = 'Campaign ENDED') OVER (PARTITION BY log_file, start_line),
                                line_no)
)
SELECT log_file, start_line, arg_min(ts, line_no) AS started_at, min(ts) FILTER (rest = 'Campaign ENDED') AS ended_at,
       (epoch(ended_at) - epoch(started_at))::BIGINT AS duration_seconds,
       arg_min(substr(rest, 17), line_no) FILTER (starts_with(rest, 'Campaign ERROR: ')) AS error,
       CASE WHEN error IS NOT NULL THEN 'error' WHEN ended_at IS NULL THEN 'unfinished' ELSE 'completed' END AS result
FROM inside GROUP BY 1, 2
